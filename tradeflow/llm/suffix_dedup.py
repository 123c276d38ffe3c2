"""Exact removal of long byte strings that occur before, by interval expansion on a Burrows-Wheeler transform."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import cut_text, slices, stored, table, texts

LENGTH = 100
#: Bytes of an anchor; every string of LENGTH bytes has one inside.
GRAM = 32
#: Anchors that occur more often are resolved by string hashes, so that no task gets an unbounded group.
OFTEN = 50_000
#: Symbols indexed at once.
INDEXED = 1_000_000

#: Two random 32-bit numbers per byte value, from a hash so that every worker has the same.
BYTES = np.array([xxhash.xxh64_intdigest(bytes([b]), 2) for b in range(256)], np.uint64).view(np.uint32).reshape(-1, 2)

MULTIPLIERS = np.multiply.accumulate(np.full(GRAM, 0x85EBCA6B, np.uint32))


def gram_hashes(raw: np.ndarray, which: int) -> np.ndarray:
    """A 32-bit rolling hash of every GRAM bytes: h = 2h + number of the byte, which forgets a byte after 32 steps."""
    h = np.ascontiguousarray(BYTES[:, which])[raw]
    for shift in (1, 2, 4, 8, 16):
        h[shift:] = h[shift:] + (h[:-shift] << np.uint32(shift))
    h = h[GRAM - 1:] * np.uint32(0x9E3779B1)
    return h ^ (h >> np.uint32(15))


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours, by doubling."""
    known = 1
    while 2 * known <= width:
        values = best(values[:-known], values[known:])
        known *= 2
    return best(values[:len(values) - width + known], values[width - known:])


class Anchors:
    """The anchor of every string of ``length`` bytes in some texts: the gram in it with the smallest hash.

    Which anchor a string has depends on its own bytes only, so equal strings
    have equal anchors wherever they stand.  Consecutive strings with one
    anchor form a range: ``doc`` (index of the text), ``start`` and ``stop``
    (of the strings' first bytes), ``name`` of the anchor, and ``twice`` if the
    anchor's hash comes again within the range's bytes.  ``gram_name`` and
    ``gram_doc`` list every gram that is some string's anchor, as often as it occurs.
    """

    def __init__(self, raws: list[bytes], length: int = LENGTH):
        raw = np.frombuffer(b"".join(raws), np.uint8)
        sizes = np.array([len(r) for r in raws], np.int64)
        begin, self.doc = np.cumsum(sizes) - sizes, np.empty(0, np.int64)
        self.start = self.stop = self.name = self.gram_name = self.gram_doc = self.doc
        self.twice = self.doc.astype(bool)
        if len(raw) < length:
            return
        grams, width = gram_hashes(raw, 0), length - GRAM + 1
        least = sliding(grams, width, np.minimum)
        # Strings that cross from one text to the next are no strings; they stand between a text's last and the next's first.
        last = np.clip(begin + sizes - length + 1, begin, len(least))
        inside = np.zeros(len(least) + 1, np.int8)
        np.add.at(inside, begin[last > begin], 1)
        np.subtract.at(inside, last[last > begin], 1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        padded = np.zeros(len(least) + 2 * (width - 1), np.uint32)
        padded[width - 1:len(grams)] = least * inside
        places = np.flatnonzero(sliding(padded, width, np.maximum) == grams)
        if not len(places):
            return
        window = np.ascontiguousarray(BYTES[:, 1])[raw[places[:, None] + np.arange(GRAM)]]
        second = (window * MULTIPLIERS).sum(1, dtype=np.uint32)
        names, hashes = (grams[places].astype(np.int64) << 32) | second, grams[places]
        alike = hashes[1:] == hashes[:-1]
        turns = np.ones(len(least), bool)
        turns[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        # Different grams may share a hash; then a string has the first of them.
        clash = np.flatnonzero(alike & (names[1:] != names[:-1]))
        for more in (begin, places[clash] + 1):
            turns[more[more < len(least)]] = True
        edges = np.flatnonzero(turns)
        stop = np.concatenate([edges[1:], [len(least)]])
        start, stop = edges[inside[edges]], stop[inside[edges]]
        at = np.searchsorted(places, start)
        while len(behind := np.flatnonzero(hashes[at] != least[start])):
            at[behind] += 1
        self.doc = np.searchsorted(begin, start, side="right") - 1
        self.start, self.stop, self.name = start - begin[self.doc], stop - begin[self.doc], names[at]
        after = np.minimum(at + 1, len(places) - 1)
        self.twice = (after > at) & (hashes[after] == hashes[at]) & (places[after] < stop - 1 + width)
        self.gram_name, self.gram_doc = names, np.searchsorted(begin, places, side="right") - 1


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` symbols (9 bits each), by prefix doubling."""
    n, known = len(symbols), 7
    wide = np.r_[symbols, np.zeros(known, symbols.dtype)].astype(np.int64)
    key = np.zeros(n, np.int64)
    for k in range(known):
        key = (key << 9) | wide[k:k + n]
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.r_[1, 1 + np.cumsum(ranked[1:] != ranked[:-1])]
        key = rank * (n + 1) + np.r_[rank[known:], np.zeros(min(known, n), np.int64)][:n]
        known *= 2


def repeat_classes(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, starts): suffixes in order, and which of them begins a new class of equal first ``length`` symbols.

    Common-prefix lengths are derived by increasing value (Beller, Gog,
    Ohlebusch, Schnattinger 2013): beginning with the interval of all suffixes,
    every interval of strings of l symbols is extended backwards by each symbol
    that precedes them; an interval whose end has no value yet ends at a common
    prefix of l.  The search is breadth-first and stops at ``length``; places
    without a value by then have a longer common prefix.
    ``symbols`` must end with a zero that occurs nowhere else.
    """
    n = len(symbols)
    order = suffix_order(symbols, length + 1)
    before = symbols[order - 1]  # the transform
    by_symbol = np.argsort(before, kind="stable")
    extended = np.empty(n, np.int64)  # where the suffix one symbol longer stands
    extended[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    bounded = np.zeros(n + 1, bool)
    bounded[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - np.r_[0, np.cumsum(size)[:-1]], size)
        # The first and last place of each preceding symbol in an interval bound that symbol's interval.
        new_low = np.sort(extended[at[previous[at] < np.repeat(low, size)]])
        new_high = np.sort(extended[at[following[at] >= np.repeat(high, size)]]) + 1
        fresh = ~bounded[new_high]
        low, high = new_low[fresh], new_high[fresh]
        if not len(low):
            break
        bounded[high] = True
    return order, bounded[:n]


def _repeats(length: int):
    """Ranges of string starts that repeat an earlier place, from all strips that share an anchor."""
    def resolve(groups: list[list[dict]]) -> Iterator[tuple[int, int, int]]:
        strips: list[bytes] = []
        holders: list[tuple[int, int]] = []
        for group in groups:
            by_text: dict[bytes, list[tuple[int, int]]] = {}
            for m in group:
                by_text.setdefault(m["strip"], []).append((m["doc_id"], m["at"]))
            alone = len(by_text) == 1 and not group[0]["twice"]
            for strip, places in by_text.items():
                places = sorted(set(places))  # a repeated row has the same places, not further ones
                for doc_id, at in places[1:]:
                    yield doc_id, at, at + len(strip)
                if not alone:  # else there is nothing to compare the strip with
                    strips.append(strip)
                    holders.append(places[0])
        if not strips:
            return
        joined = np.frombuffer(b"".join(strips), np.uint8).astype(np.int16) + 1
        order, starts = repeat_classes(np.r_[joined, np.int16(0)], length)
        sizes = np.array([len(s) for s in strips])
        begin = np.cumsum(sizes) - sizes
        group_of = np.empty(len(order), np.int64)
        group_of[order] = np.cumsum(starts)
        own = np.concatenate([np.arange(b, b + s - length + 1) for b, s in zip(begin, sizes)])
        strip = np.repeat(np.arange(len(strips)), sizes - length + 1)
        doc, first_at = np.array(holders).T
        label, place = group_of[own], first_at[strip] + own - begin[strip]
        sort = np.lexsort((place, doc[strip], label))
        repeated = np.zeros(len(own), bool)
        repeated[sort[1:]] = label[sort[1:]] == label[sort[:-1]]
        edges = np.cumsum(sizes - length + 1)
        begins = np.zeros(len(own) + 1, bool)
        begins[np.r_[0, edges]] = True
        before, after = np.r_[False, repeated[:-1]], np.r_[repeated[1:], False]
        a = np.flatnonzero(repeated & (~before | begins[:-1]))
        b = np.flatnonzero(repeated & (~after | begins[1:]))
        yield from zip(doc[strip[a]].tolist(), place[a].tolist(), (place[b] + length).tolist())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def resolved(groups):
            rows = list(zip(*resolve(groups))) or [[]] * 3
            return pa.record_batch([pa.array(c, pa.int64()) for c in rows], names=["doc_id", "a", "b"])

        waiting, size = [], 0
        for part in slices(batches, 64):
            for group in part["strips"]:
                waiting.append(group)
                size += sum(len(m["strip"]) for m in group)
                if size > INDEXED:
                    yield resolved(waiting)
                    waiting, size = [], 0
        if waiting:
            yield resolved(waiting)

    return run


def _anchored(length: int):
    """The anchors of each text, and a digest by which whole copies are known."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            raws = [text.encode() for text in part["text"]]
            found = Anchors(raws, length)
            offsets = np.searchsorted(found.gram_doc, np.arange(len(raws) + 1)).astype(np.int32)
            yield pa.record_batch([pa.array(part["doc_id"], pa.int64()),
                                   pa.array([xxhash.xxh3_128_digest(r) for r in raws], pa.binary()),
                                   pa.array([len(r) for r in raws], pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.gram_name))],
                                  names=["doc_id", "digest", "n_bytes", "anchors"])

    return run


STRIP = "anchor bigint, doc_id bigint, at bigint, twice boolean, strip binary"


def _strips(length: int):
    """Text around each shared anchor: all strings that belong to it, as one strip."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            raws = [text.encode() for text in part["text"]]
            found = Anchors(raws, length)
            ids, shared = part["doc_id"], [set(s) for s in part["shared"]]
            rows = [(name, ids[d], a, twice, raws[d][a:b - 1 + length]) for d, name, a, b, twice in
                    zip(*(x.tolist() for x in (found.doc, found.name, found.start, found.stop, found.twice)))
                    if name in shared[d]]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                                  names=["anchor", "doc_id", "at", "twice", "strip"])

    return run


def _string_keys(length: int):
    """Two independent hashes of every string in a strip, with its place."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for doc_id, at, strip in zip(part["doc_id"], part["at"], part["strip"]):
                keys = [xxhash.xxh3_128_digest(strip[i:i + length]) for i in range(len(strip) - length + 1)]
                places = pa.array(np.arange(at, at + len(keys)))
                yield pa.record_batch([pa.array(keys, pa.binary()), pa.array([doc_id] * len(keys), pa.int64()), places],
                                      names=["key", "doc_id", "a"])

    return run


def repeated_strings(docs: DataFrame, length: int = LENGTH, often: int = OFTEN) -> DataFrame:
    """(doc_id, cuts): the byte ranges covered by strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one;
    matches never cross documents.  Whole copies of a document are known by
    their digest.  For the others, every string belongs to an anchor inside it
    that only depends on the string; anchors that occur once are dropped, and
    all text around one shared anchor meets in one task, where an index of the
    strips finds equal strings.  Anchors with more than ``often`` places are
    resolved by hashes of their single strings, which Spark aggregates.
    Texts shorter than ``length``, missing ones among them, lose nothing.
    Rows that repeat a doc_id must repeat its text; they count as one document.
    No documents give no rows.
    """
    source = texts(docs)
    marked = stored(source.mapInArrow(
        _anchored(length), "doc_id bigint, digest binary, n_bytes bigint, anchors array<bigint>"), "anchors")
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = (marked.select("doc_id", "digest", "n_bytes").join(first, "digest")
              .where(f"doc_id != first AND n_bytes >= {length}").select("doc_id", "n_bytes"))
    copies = stored(copies, "copies")
    places = (marked.join(copies.select("doc_id"), "doc_id", "left_anti")
              .select("doc_id", F.explode("anchors").alias("anchor")))
    shared = stored(places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    wanted = places.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    strips = source.join(wanted, "doc_id").mapInArrow(
        _strips(length), STRIP)
    hot = shared.where(F.col("n") > often)
    many = not hot.isEmpty()
    if many:
        strips = stored(strips, "strips")
    usual = strips.join(hot, "anchor", "left_anti") if many else strips
    ranges = (usual.groupBy("anchor").agg(F.collect_list(F.struct("doc_id", "at", "twice", "strip")).alias("strips"))
              .select("strips").mapInArrow(_repeats(length), "doc_id bigint, a bigint, b bigint"))
    if many:
        strings = stored(strips.join(hot, "anchor", "left_semi").mapInArrow(
            _string_keys(length), "key binary, doc_id bigint, a bigint"), "strings")
        earliest = strings.groupBy("key").agg(F.min(F.struct("doc_id", "a")).alias("first"))
        again = strings.join(earliest, "key").where("doc_id != first.doc_id OR a != first.a")
        ranges = ranges.unionAll(again.selectExpr("doc_id", "a", f"a + {length} AS b"))
    return (ranges.unionAll(copies.selectExpr("doc_id", "0L AS a", "n_bytes AS b"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("cuts")))


def string_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """What removing every repeated 100-byte string leaves of each document: sizes, spans and a checksum."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return cut_text(docs, repeated_strings(docs)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
