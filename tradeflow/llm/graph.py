"""Connected components of very large link tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.common import stored

EDGE = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (a, b) as stars: every node but the smallest of its component, linked to the smallest."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while len(u):
        low = np.minimum(root[u], root[v])
        np.minimum.at(root, root[u], low)
        np.minimum.at(root, root[v], low)
        while not np.array_equal(up := root[root], root):
            root = up
        apart = root[u] != root[v]
        u, v = u[apart], v[apart]
    leaf = root != np.arange(len(nodes))
    return nodes[leaf], nodes[root[leaf]]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links by stars over the same components, a bounded number of links at a time."""
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch in batches:
        a.append(batch.column(0).to_numpy())
        b.append(batch.column(1).to_numpy())
        if sum(map(len, a)) > 2_000_000:
            x, y = stars(np.concatenate(a), np.concatenate(b))
            a, b = [x], [y]
            if len(x) > 1_000_000:
                yield pa.record_batch([pa.array(x), pa.array(y)], schema=EDGE)
                a, b = [x[:0]], [y[:0]]
    x, y = stars(np.concatenate(a), np.concatenate(b))
    yield pa.record_batch([pa.array(x), pa.array(y)], schema=EDGE)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node on a link; ``component`` is the smallest node reachable.

    ``links`` has two bigint columns ``a`` and ``b``.  Alternates the large-star
    and small-star steps of Kiveris et al. (2014): each links a node's
    neighbours to the smallest of them, so components become stars in a
    logarithmic number of steps.  Every step is an aggregation and an ordinary
    join, which splits the rows of a node with very many links.  Self-links
    and repeated links change nothing; no links give an empty table.
    """
    def contracted(df: DataFrame) -> DataFrame:
        return stored(df.select("a", "b").mapInArrow(_contract, "a bigint, b bigint"), "links")

    now = contracted(links.where("a != b"))
    while True:
        ends = now.selectExpr("a AS node", "1 AS down", "0 AS up").unionAll(now.selectExpr("b", "0", "1"))
        if ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where(
                "down + up > 1 AND down > 0").isEmpty():
            return now.selectExpr("a AS node", "b AS component").unionAll(
                now.selectExpr("b AS node", "b AS component").distinct())
        both = now.unionAll(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = contracted(both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        now = contracted(joined.selectExpr("b AS a", "m AS b").where("a != b").unionAll(least.selectExpr("a", "m AS b")))
