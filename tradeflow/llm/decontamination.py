"""Benchmark questions in training text, also with other numbers, names or units."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, stored, table

TOKEN = re.compile(r"\d[\d.,]*\d|\w+|[.!?\n%°$€£]|[-+/=×÷^](?=\d)|(?<=\d)\*(?=\d)|(?<!\S)[-+/=×÷^*<>](?!\S)")
#: Signs that count as tokens next to a number.
SIGNS = frozenset("-+/=×÷^*<>")
#: Words and signs that are taken for units next to a number.
UNITS = frozenset("""% ° $ € £ mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
kilometer kilometers kilometre kilometres g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons
ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks
month months year years mph kmh dollar dollars euro euros cent cents percent degrees watt watts volt volts""".split())
WINDOW = 8
#: Codes of the placeholders, by kind: none, name, number, unit.
SLOTS = np.array([xxhash.xxh64_intdigest(f"[{kind}]") for kind in ("", "name", "number", "unit")], np.uint64)
#: What each place of a window counts in its hash.
FACTORS = np.array([xxhash.xxh64_intdigest(str(k)) | 1 for k in range(WINDOW)], np.uint64)
#: Windows of the benchmark that a scan of the documents looks for at once.
AT_ONCE = 2_000_000


class Column:
    """A list of numbers that grows, and an array of it that takes in only what is new."""

    def __init__(self, kind: type):
        self.new: list[int] = []
        self.old = np.empty(0, kind)
        self.append = self.new.append

    def __len__(self) -> int:
        return len(self.old) + len(self.new)

    def array(self) -> np.ndarray:
        if self.new:
            self.old = np.concatenate([self.old, np.array(self.new, self.old.dtype)])
            self.new.clear()
        return self.old


class Templates:
    """Turns texts into template tokens.

    Texts are cut at blanks; how a piece splits into tokens, and what each
    token is, is worked out once and kept for the next text.
    """

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.tokens: dict[str, int] = {}
        self.names: list[str] = []
        self.pieces: dict[str, int] = {}
        self.plain = Column(np.uint64)  # hash of each token in lower case
        self.kinds = Column(np.int8)  # 0 word, 1 capitalised, 2 number, 3 unit, 4 sentence end, 5 in capitals, 6 sign
        self.parts = Column(np.int64)  # tokens of all known pieces, one piece after the other
        self.ends = Column(np.int64)
        self.ends.append(0)
        self._learn(".")

    def _learn(self, piece: str) -> int:
        for token in TOKEN.findall(piece):
            if token not in self.tokens:
                self.tokens[token] = len(self.plain)
                self.plain.append(xxhash.xxh64_intdigest(token.lower()))
                self.kinds.append(4 if token in ".!?\n" else 6 if token in SIGNS else 2 if token[0].isdigit() else 3 if token.lower() in UNITS
                                  else 5 if token.isupper() else 1 if token[0].isupper() else 0)
            self.parts.append(self.tokens[token])
        self.pieces[piece] = len(self.ends) - 1
        self.ends.append(len(self.parts))
        return len(self.ends) - 2

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lower-case hash, kind, open flag and number of all tokens, one text after the other, and where each text begins.

        Kinds are 0 for words, 1 for names (capitalised words within a sentence
        that also has small letters), 2 for numbers and 3 for units beside a
        number.  Open are the words that may be names in some other spelling:
        all with a capital, and all of a sentence without capitals.  Sentence
        ends are left out.
        """
        if len(self.pieces) > 400_000:
            self.clear()
        known, pieces, sizes = self.pieces, [], []
        for text in texts:
            found = text.split(" ")
            pieces += [known[p] if p in known else self._learn(p) for p in found]
            pieces.append(0)  # a text ends its last sentence
            sizes.append(len(found) + 1)
        ends, at = self.ends.array(), np.array(pieces, np.int64)
        length = ends[at + 1] - ends[at]
        stop = np.cumsum(length)
        token = self.parts.array()[np.arange(stop[-1] if len(stop) else 0)
                                               + np.repeat(ends[at] - stop + length, length)]
        kind = self.kinds.array()[token]
        end = np.ones(1, np.int8) * 4
        before, after = np.concatenate([end, kind[:-1]]), np.concatenate([kind[1:], end])
        capital, sentence = (kind == 1) | (kind == 5), np.cumsum(kind == 4)
        count = sentence[-1] + 1
        small = np.bincount(sentence[kind < 2], minlength=count) > 0
        large = np.bincount(sentence[capital], minlength=count) > 0
        kind = np.where((kind == 3) & (before != 2) & (after != 2), np.int8(0), kind)
        maybe = capital | (kind == 0) & ~large[sentence]
        kind = np.where(capital, (before != 4) & small[sentence], kind).astype(np.int8)
        inner = (kind != 4) & ((kind != 6) | (before == 2) | (after == 2))
        kind = np.where(kind == 6, np.int8(0), kind)
        begins = np.concatenate([[0], np.cumsum(inner)])[np.concatenate([[0], stop[np.cumsum(sizes) - 1]])]
        token = token[inner]
        return self.plain.array()[token], kind[inner], maybe[inner], token, begins

    def words(self, token: np.ndarray) -> list[str]:
        if len(self.names) != len(self.tokens):
            self.names = list(self.tokens)
        return [self.names[t].lower() for t in token.tolist()]


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` codes: their sum, each times the factor of its place."""
    out = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size):
        out += FACTORS[k] * codes[k:k + len(out)]
    return out


class Known:
    """A set of hashes; most others are told apart by their upper bits."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, bits = hashes, min(25, 6 + len(hashes).bit_length())
        self.shift = np.uint64(64 - bits)
        self.upper = np.zeros(1 << bits, bool)
        self.upper[hashes >> self.shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` of those in the set."""
        at = np.flatnonzero(self.upper[hashes >> self.shift])
        near = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        return at[self.hashes[near] == hashes[at]]


ITEMS = ("id bigint, size int, hash bigint, template bigint, at int, names int, wordy boolean, "
         "slots array<struct<at:int,item:string>>")
HITS = "id bigint, size int, hash bigint, at int, words array<string>"


def _item_windows(least_words: int):
    """All windows of each benchmark item, one row per reading; an item shorter than WINDOW is one window.

    A window is read as it is, with placeholders for numbers and units, and
    with placeholders for names too; ``names`` has a bit for each place of those.
    The hash of the last reading is also the window's ``template``.
    Windows with fewer than ``least_words`` plain words are only read as they are.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(),
                 pa.list_(pa.struct([("at", pa.int32()), ("item", pa.string())]))]
        for part in slices(batches):
            out = []
            for item, text in zip(part["id"], part["text"]):
                plain, kind, _, token, _ = templates.read([text])
                size, words = min(WINDOW, len(plain)), templates.words(token)
                readings = [window_hashes(np.where(kind > least, SLOTS[kind], plain), size).view(np.int64).tolist()
                            for least in (3, 1, 0)]
                for i, (exact, typed, named) in enumerate(zip(*readings) if size else ()):
                    inside = kind[i:i + size].tolist()
                    wordy = sum(not k and w not in SIGNS for k, w in zip(inside, words[i:i + size])) >= least_words
                    slots = [{"at": k, "item": words[i + k]} for k in range(size) if inside[k]]
                    names = sum(1 << k for k in range(size) if inside[k] == 1)
                    readings_of = {exact: 0, typed: 0, named: names} if wordy else {exact: 0}
                    out += [(item, size, h, named, i, n, wordy, slots) for h, n in readings_of.items()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 8, kinds)],
                                  names=["id", "size", "hash", "template", "at", "names", "wordy", "slots"])

    return run


def _known_windows(known: dict[int, tuple[np.ndarray, list[int]]]):
    """The windows of each document that have a known hash in some reading.

    ``known`` has the sorted hashes for each size, and the places of names that
    occur in them.  Open words are read both as words and as names there.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        sets = [(size, Known(hashes), [[k for k in range(size) if names >> k & 1] for names in masks if names])
                for size, (hashes, masks) in known.items()]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.string())]
        for part in slices(batches, 128):
            plain, kind, maybe, token, begins = templates.read([t or "" for t in part["text"]])
            codes = np.where(kind > 1, SLOTS[kind], plain)
            out = []
            for size, wanted, masks in sets:
                exact, typed = window_hashes(plain, size), window_hashes(codes, size)
                other = np.flatnonzero(exact != typed)
                readings = [(np.arange(len(exact)), exact), (other, typed[other])]
                for places in masks:
                    at = np.flatnonzero(np.logical_and.reduce([maybe[k:k + len(typed)] for k in places]))
                    readings.append((at, typed[at] + sum(FACTORS[k] * (SLOTS[1] - codes[at + k]) for k in places)))
                for at, hashes in readings:
                    found = wanted.find(hashes)
                    at, hashes = at[found], hashes[found]
                    doc = np.searchsorted(begins, at, side="right") - 1
                    inside = at + size <= begins[doc + 1]
                    out += [(part["doc_id"][d], size, h, i - begins[d], templates.words(token[i:i + size]))
                            for d, h, i in zip(doc[inside].tolist(), hashes[inside].view(np.int64).tolist(),
                                               at[inside].tolist())]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 5, kinds)],
                                  names=["id", "size", "hash", "at", "words"])

    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, run: int = 8,
                 least_words: int = 4, few: int = 10) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    Items become templates: numbers, units and names turn into typed
    placeholders.  Windows of 8 tokens (whole items if shorter) are joined by
    hash, as templates and as they are, without regard to case.  Names are
    where the item has them: a capital in a document only says that a word may
    be one, and in a sentence without capitals every word may.  So an item's
    first word is found after a colon or a quotation mark too.
    Windows at one displacement between document and item
    belong together.  A value of the item must stand for one value of the
    document; windows with a value that stands for several don't count.  An
    item is found when
    they are at least ``run`` windows or ``share`` of the item's, or of those that
    can match with other values.  ``verbatim``
    tells copies from re-parameterised questions.

    An instruction that many items open with finds none of them: at least one
    of the windows must have a template that no more than ``few`` items share,
    or no more than share the item's rarest one.

    Windows with fewer than ``least_words`` plain words, as in sums and lists of
    names, match only where every value is the item's own.  An item of one word
    is found wherever the word stands.  Missing and empty texts match nothing.  The benchmark's hashes go to the tasks in blocks of a
    fixed size, so a benchmark of any size is searched whole.
    """
    items = stored(benchmark.where("text IS NOT NULL").selectExpr("CAST(item_id AS bigint) AS id", "text")
                   .mapInArrow(_item_windows(least_words), ITEMS), "benchmark")
    blocks = max(1, -(-items.count() // AT_ONCE))
    source, hits = docs.select("doc_id", "text"), None
    for block in range(blocks):
        sizes: dict[int, tuple[set[int], set[int]]] = {}
        for r in items.where(F.pmod("hash", F.lit(blocks)) == block).select("size", "hash", "names").distinct().collect():
            hashes, names = sizes.setdefault(r["size"], (set(), set()))
            hashes.add(r["hash"])
            names.add(r["names"])
        known = {n: (np.sort(np.array(list(h), np.int64).view(np.uint64)), sorted(m)) for n, (h, m) in sizes.items()}
        found = source.mapInArrow(_known_windows(known), HITS)
        hits = found if hits is None else hits.unionAll(found)
    shares = items.groupBy("size", "template").agg(F.countDistinct("id").alias("sharing"))
    ours = items.join(shares, ["size", "template"]).selectExpr(
        "id AS item_id", "size", "hash", "at AS item_at", "wordy", "slots", "sharing")
    of_item = ours.groupBy("item_id").agg(
        F.countDistinct("item_at").alias("windows"), F.countDistinct(F.when(F.col("wordy"), F.col("item_at"))).alias("wordy"),
        F.greatest(F.min("sharing"), F.lit(few)).alias("rare"))
    pairs = F.expr("transform(slots, s -> struct(s.item, words[s.at] AS doc))")
    aligned = (hits.withColumnRenamed("id", "doc_id").join(ours, ["size", "hash"])
               .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
               .agg(F.collect_set(F.struct("item_at", "at", "wordy", "sharing", pairs.alias("slots"))).alias("found"))
               .withColumn("slots", F.array_sort(F.array_distinct(F.flatten("found.slots"))))
               .withColumn("clash", F.expr("filter(slots, (s, i) -> get(slots, i - 1).item <=> s.item).item"))
               .withColumn("found", F.expr("IF(size(clash) = 0, found, "
                                           "filter(found, w -> NOT arrays_overlap(w.slots.item, clash)))"))
               .select("doc_id", "item_id", "shift", "slots", F.size("found").alias("matched"),
                       F.array_min("found.sharing").alias("sharing"),
                       F.expr("size(filter(found, w -> w.wordy))").alias("matched_wordy"),
                       F.array_min("found.at").alias("token"))
               .join(of_item, "item_id").where("sharing <= rare")
               .where((F.col("matched") >= run) | (F.col("matched") >= share * F.col("windows"))
                      | (F.col("matched_wordy") > 0) & (F.col("matched_wordy") >= share * F.col("wordy"))))
    return (aligned.groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("matched", "windows", "token", "slots"),
                          F.struct("matched", -F.col("shift"))).alias("best"))
            .select("doc_id", "item_id", "best.*", F.expr("forall(best.slots, s -> s.item = s.doc)").alias("verbatim")))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contaminated(table(spark, base, "documents"), table(spark, base, "benchmark"))
