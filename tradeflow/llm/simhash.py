"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering of candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, stored, table, texts
from tradeflow.llm.graph import EDGE, connected_components, stars

BITS = 64
#: Members of a block that one task compares with each other; larger blocks take the path of shared neighbours.
BLOCK = 16_384


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of the lower-cased text's word shingles.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    text of fewer words than a shingle is one shingle; one without words has
    fingerprint 0.  A bit is set if more than half of the shingle hashes have it.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    joined = memoryview(b" ".join(found))
    ends = np.cumsum([len(w) + 1 for w in found]).tolist()
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = ([digest(joined[a:b - 1], seed) for a, b in zip(starts, ends[words - 1:])] if len(found) > words
              else [digest(joined, seed)])
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = np.array(hashes[k:k + 65_536], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fp) per document, ``fp`` as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1024):
            fp = np.array([fingerprint(t, words) for t in part["text"]], np.uint64).view(np.int64)
            yield pa.record_batch([pa.array(part["doc_id"], pa.int64()), pa.array(fp)], names=["doc_id", "fp"])

    return texts(docs).mapInArrow(run, "doc_id bigint, fp bigint")


def segment_bounds(segments: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of near-equal consecutive segments of a fingerprint."""
    cuts = [round(i * BITS / segments) for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def pigeonring(differing: np.ndarray, max_bits: int, segments: int) -> np.ndarray:
    """Which XORs of two fingerprints can have at most ``max_bits`` ones, judged by chains of segments.

    If m segments on a ring differ in at most t bits altogether, some segment
    starts a chain whose first l segments differ in at most l*t/m bits, for
    every l up to m.  A pair without such a start is pruned.
    """
    each = np.stack([np.bitwise_count((differing >> np.uint64(at)) & np.uint64((1 << n) - 1))
                     for at, n in segment_bounds(segments)])
    possible = np.zeros(len(differing), bool)
    for start in range(segments):
        chain, holds = np.zeros(len(differing), np.int64), np.ones(len(differing), bool)
        for step in range(segments):
            chain += each[(start + step) % segments]
            holds &= chain <= (step + 1) * max_bits // segments
        possible |= holds
    return possible


def _links(max_bits: int, segments: int):
    """Links among the members of each block, as stars: the same components in far fewer rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            if not len(members):
                continue
            flat = members.flatten()
            fp, node = flat.field("fp").to_numpy().view(np.uint64), flat.field("node").to_numpy()
            size = np.diff(members.offsets.to_numpy())
            end = np.repeat(np.cumsum(size), size)
            a, b, at = [node[:0]], [node[:0]], np.arange(len(fp))
            for ahead in range(1, int(size.max())):
                at = at[at + ahead < end[at]]
                differing = fp[at] ^ fp[at + ahead]
                near = np.flatnonzero(pigeonring(differing, max_bits, segments))
                near = near[np.bitwise_count(differing[near]) <= max_bits]
                a.append(node[at[near]])
                b.append(node[at[near] + ahead])
                if ahead % 64 == 0:
                    x, y = stars(np.concatenate(a), np.concatenate(b))
                    a, b = [x], [y]
            x, y = stars(np.concatenate(a), np.concatenate(b))
            yield pa.record_batch([pa.array(x), pa.array(y)], schema=EDGE)

    return run


def shared_neighbour_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links among (fp, node) rows without comparing pairs: the cost is linear, however dense the rows lie.

    For an even t, two fingerprints differ in at most t bits exactly if some
    value lies within t/2 bits of both.  Each value near a fingerprint is a
    meeting point; all who meet there are linked to the smallest.
    """
    flips = [0]
    for n in range(1, max_bits // 2 + 1):
        flips += [sum(1 << i for i in bits) for bits in combinations(range(BITS), n)]
    signed = np.array(flips, np.uint64).view(np.int64).tolist()
    met = nodes.select("node", F.explode(F.transform(F.lit(signed), lambda x: F.col("fp").bitwiseXOR(x))).alias("at"))
    least = met.groupBy("at").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return met.join(least, "at").selectExpr("node AS a", "b").where("a != b")


def enough_segments(nodes: int, max_bits: int) -> int:
    """The fewest segments, at least two more than ``max_bits``, whose blocks hold about 64 of ``nodes`` even fingerprints."""
    segments = max_bits + 2
    while segments < BITS and nodes >> (BITS * (segments - max_bits) // segments) > 64:
        segments += 1
    return segments


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, segments: int | None = None,
                    block: int = BLOCK) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document; documents are linked at ``max_bits`` differing bits or fewer.

    Equal fingerprints collapse to one node before anything is compared.  Two
    fingerprints within ``max_bits`` agree in at least ``segments - max_bits``
    segments, so nodes meet in blocks keyed by such agreeing segments;
    pigeonring chains prune a block's pairs before the Hamming check.  More
    segments make the keys longer and the blocks smaller, for more rows per
    node; unless given, their number follows the number of fingerprints.
    Blocks of more than ``block`` nodes are linked through shared neighbours instead.

    Missing and empty texts have fingerprint 0 and are linked like any other;
    no documents give an empty result.  Columns other than ``doc_id`` and
    ``text`` are not read.  ``component_id`` is the smallest ``doc_id`` reachable.
    """
    if max_bits % 2 or not 0 <= max_bits < (segments or BITS):
        raise ValueError("max_bits must be even and less than segments")
    marked = stored(fingerprints(docs, words), "fingerprints")
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("node"))
    segments = segments or enough_segments(nodes.count(), max_bits)
    bounds = segment_bounds(segments)
    keys = []
    for k, chosen in enumerate(combinations(range(segments), segments - max_bits)):
        mask = sum(((1 << bounds[i][1]) - 1) << bounds[i][0] for i in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(signed)).alias("v")))
    blocks = nodes.select("fp", "node", F.explode(F.array(*keys)).alias("key"))
    sizes = stored(blocks.groupBy("key").count().where("count > 1"), "blocks")
    usual = (blocks.join(sizes.where(F.col("count") <= block), "key")
             .groupBy("key").agg(F.collect_list(F.struct("fp", "node")).alias("members")))
    links = usual.select("members").mapInArrow(_links(max_bits, segments), "a bigint, b bigint")
    large = sizes.where(F.col("count") > block)
    if not large.isEmpty():
        links = links.unionAll(shared_neighbour_links(
            blocks.join(large, "key", "left_semi").select("fp", "node").distinct(), max_bits))
    found = connected_components(links)
    groups = (nodes.join(found, "node", "left")
              .select("fp", F.coalesce("component", "node").alias("component_id")))
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: four-word shingles, at most 4 differing bits."""
    return near_duplicates(table(spark, base, "documents"), words=4, max_bits=4)
