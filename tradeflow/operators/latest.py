"""Latest rows per key, as-of lookups and first-match lookups.

``latest_per_key`` keeps **every** row at a key's greatest timestamp (ties
kept).  It is written as an aggregate plus a join back rather than a
``rank()`` window: the aggregate combines map-side, so a key holding a third
of the rows never lands in one window task; the join back is on the key and
timestamp together, which spreads the hot key's rows across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """All rows of ``df`` at each key's greatest ``ts`` (NULL keys group together)."""
    mx = df.groupBy(*keys).agg(F.max(ts).alias("_max_ts"))
    cond = [df[k].eqNullSafe(mx[k]) for k in keys] + [df[ts] == mx["_max_ts"]]
    return df.join(mx, cond, "left_semi")


def position_at(counts: DataFrame, keys: list[str], ts: str, qty: str,
                qty_name: str = "qty") -> DataFrame:
    """Position of each key: its greatest ``ts`` and the sum of ``qty`` there.

    ``counts`` must already be restricted to the rows allowed by the cut-off.
    Two aggregates: instant totals per (key, ts) then the latest instant per
    key via ``max_by`` -- both combine map-side, so no key is gathered whole.
    """
    instants = (counts.groupBy(*keys, ts)
                .agg(F.sum(F.coalesce(F.col(qty), F.lit(0))).cast("bigint").alias("_q")))
    return (instants.groupBy(*keys)
            .agg(F.max(ts).alias(ts), F.max_by("_q", ts).alias(qty_name)))


def lookup_first(dim: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """One row per key of ``dim``: values of the row with the least ``order``.

    Reducing the lookup table to one row per key before joining means the
    join can never multiply the rows it enriches.
    """
    packed = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols])).alias("_m")
    return (dim.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"_m.{c}").alias(c) for c in cols]))
