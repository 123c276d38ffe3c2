"""Near-duplicate vectors by random-hyperplane hashing and exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import stored, table
from tradeflow.llm.graph import connected_components, stars

#: Vectors of one bucket that are compared in one task; larger buckets are split into pairs of blocks.
BLOCK = 4096
#: Cosines worked out at once.
AT_ONCE = 1 << 21


def table_plan(vectors: int, threshold: float, recall: float = 0.98) -> tuple[int, int]:
    """(tables, bits) for a label with so many vectors: few to a bucket, and a pair at the threshold meets with ``recall``."""
    bits = max(8, vectors.bit_length() - 1)
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log1p(-together)), bits


def hyperplanes(dims: int, tables: int, bits: int) -> np.ndarray:
    """Normals of random hyperplanes through the origin, the same on every worker."""
    return np.random.default_rng(dims).standard_normal((dims, tables * bits))


def signatures(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """One integer per vector and table: on which side of the table's hyperplanes the vector lies."""
    sides = (vectors @ hyperplanes(vectors.shape[1], tables, bits) > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of unit vectors, in double precision."""
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(tables: int, bits: int):
    """The bucket of every class of equal vectors in each table."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.diff(batch.column("embedding").offsets.to_numpy())
            found = [None] * batch.num_rows
            for n in np.unique(dims):
                at = np.flatnonzero(dims == n)
                for i, row in zip(at, signatures(matrix(batch.column("embedding").take(pa.array(at))), tables, bits)):
                    found[i] = row.tolist()
            yield batch.append_column("keys", pa.array(found, pa.list_(pa.int32())))

    return run


def _links(threshold: float, tables: int, bits: int):
    """Within each unit of comparison: how many vectors each class links to, and stars over the links.

    A pair counts in the first table only in which both share a bucket, so
    nothing is counted twice and no table of pairs is needed.
    """
    def pairs(vectors: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of near pairs; each row of ``at`` has the places of one unit."""
        units, size = at.shape
        for k in range(0, units, most := max(1, AT_ONCE // size ** 2)):
            some = at[k:k + most]
            for start in range(0, size, 512):
                near = vectors[some[:, start:start + 512]] @ vectors[some[:, start:]].transpose(0, 2, 1) >= threshold
                u, i, j = np.nonzero(near)
                ahead = i < j
                yield some[u[ahead], i[ahead] + start], some[u[ahead], j[ahead] + start]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, nth = batch.column("members"), batch.column("nth").to_numpy()
            flat, sizes = members.flatten(), np.diff(members.offsets.to_numpy())
            dims = np.diff(flat.field("embedding").offsets.to_numpy())
            node, copies, side = (flat.field(c).to_numpy() for c in ("node", "copies", "side"))
            begin, counts, a, b = np.cumsum(sizes) - sizes, np.zeros(len(node), np.int64), [node[:0]], [node[:0]]
            width = dims[begin]
            for n in np.unique(width):  # vectors of one length are the rows of a matrix
                own = np.flatnonzero(dims == n)
                vectors = matrix(flat.field("embedding").take(pa.array(own)))
                keys, table = signatures(vectors, tables, bits), np.repeat(nth, sizes)[own]
                for size in np.unique(sizes[width == n]):
                    at = np.searchsorted(own, begin[(width == n) & (sizes == size)])[:, None] + np.arange(size)
                    for i, j in pairs(vectors, at):
                        keep = (side[own[i]] != side[own[j]]) | (side[own[i]] == 2)
                        i, j = i[keep], j[keep]
                        keep = (keys[i] == keys[j]).argmax(1) == table[i]
                        i, j = own[i[keep]], own[j[keep]]
                        np.add.at(counts, i, copies[j])
                        np.add.at(counts, j, copies[i])
                        x, y = stars(np.concatenate([*a, node[i]]), np.concatenate([*b, node[j]]))
                        a, b = [x], [y]
            linked = np.flatnonzero(counts)
            none = pa.nulls(len(linked), pa.int64())
            yield pa.record_batch([pa.array(node[linked]), none, pa.array(counts[linked])], names=["a", "b", "n"])
            yield pa.record_batch([pa.array(a[0]), pa.array(b[0]), pa.array(np.zeros(len(a[0]), np.int64))],
                                  names=["a", "b", "n"])

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.98, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of (vec_id, embedding, label).

    Vectors are compared within a label by cosine; those at ``threshold`` or
    above are linked.  Equal vectors collapse to one class first.  A class
    meets others in the buckets of several tables, keyed by random hyperplanes.
    Their numbers follow from the size of the largest label, so that buckets
    stay small; a pair at the threshold meets with a probability of ``recall``,
    a closer one more surely.  Buckets above ``block`` classes are compared
    whole, as pairs of blocks in different tasks.

    A vector links with nothing if its label is missing, or if it is missing,
    empty, zero or holds a missing or non-finite number; it is its own
    component.  Vectors of different lengths never link.  Rows that repeat a
    vec_id and its vector count as one vector.  No vectors give no rows.
    """
    valid = F.expr("""label IS NOT NULL AND size(embedding) > 0
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))
        AND exists(embedding, x -> x != 0)""")
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(valid, F.lit(False)).alias("valid"))
    groups = ["label", "embedding"]
    classes = stored(rows.where("valid").groupBy(*groups).agg(F.min("vec_id").alias("node"),
                                                            F.count_distinct("vec_id").alias("copies")),
                     "vectors")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, bits = table_plan(largest, threshold, recall)
    kind = classes.schema["embedding"].dataType.simpleString()
    placed = classes.select("node", "copies", "label", "embedding").mapInArrow(
        _keys(tables, bits), f"node bigint, copies bigint, label {classes.schema['label'].dataType.simpleString()}, "
                             f"embedding {kind}, keys array<int>")
    members = placed.select("node", "copies", "embedding", "label", F.size("embedding").alias("dims"),
                            F.posexplode("keys").alias("nth", "key"))
    bucket = ["label", "dims", "nth", "key"]
    sizes = placed.select("label", F.size("embedding").alias("dims"), F.posexplode("keys").alias("nth", "key")
                          ).groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
    # Side 2: compared with all others of the unit; sides 0 and 1: with the other side.
    units = (members.join(sizes, bucket).withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select(*bucket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     F.struct("node", "copies", "embedding", F.expr(
                         "CASE WHEN own = other THEN 2 WHEN own < other THEN 0 ELSE 1 END").alias("side")).alias("m")))
    found = stored(units.groupBy(*bucket, "low", "high").agg(F.collect_list("m").alias("members"))
                   .select("nth", "members").mapInArrow(_links(threshold, tables, bits), "a bigint, b bigint, n bigint"),
                   "vector-links")
    links = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    components = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    known = (classes.join(links, "node", "left").join(components, "node", "left")
             .select(*groups, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    matched = rows.where("valid").join(known, groups).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT valid").select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return matched.unionAll(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's links at a cosine of 0.93 and the group it belongs to."""
    return near_vectors(table(spark, base, "embeddings"))
