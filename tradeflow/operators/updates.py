"""Set-based updates, deletes, merges and order supersession.

Tables are immutable files, so every change returns the new state as a
DataFrame to be written as a new version; nothing is changed in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET col = expr WHERE cond``: every expression sees the old row.

    A NULL condition leaves the row alone.  All assignments are evaluated
    in one projection over the old columns, so ``a = b, b = a`` swaps.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE ... WHERE cond``: a NULL condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_from(target: DataFrame, source: DataFrame, on: list[str], assignments: dict[str, str],
                order: str | None = None) -> DataFrame:
    """``UPDATE t SET t.col = s.col FROM t JOIN s``: matched rows take source values.

    The source is first reduced to one row per key (the least ``order``, or
    any row when no order is given), so a many-to-one source can never
    multiply target rows.  Unmatched rows keep their values.
    """
    cols = list(assignments.values())
    o = order or cols[0]
    packed = F.min(F.struct(F.col(o).alias("_o"), *[F.col(c).alias(f"_s_{c}") for c in cols])).alias("_m")
    src = source.groupBy(*on).agg(packed).select(*on, F.lit(True).alias("_hit"),
                                                 *[F.col(f"_m._s_{c}").alias(f"_s_{c}") for c in cols])
    j = target.join(src, on, "left")
    hit = F.col("_hit").isNotNull()
    return j.select(*[F.when(hit, F.col(f"_s_{assignments[c]}")).otherwise(F.col(c)).alias(c)
                      if c in assignments else F.col(c) for c in target.columns])


def merge(target: DataFrame, source: DataFrame, keys: list[str], cols: list[str],
          delete_missing: bool = False) -> DataFrame:
    """``MERGE``: matched keys update, source-only keys insert, target-only keys stay or are deleted.

    ``action`` is ``updated``, ``inserted``, ``kept`` or ``deleted``; deleted
    rows are returned (with their old values) so callers can audit them and
    then filter them out.  A key repeated in the source raises.
    """
    from tradeflow.operators.changes import merge_upsert
    out = merge_upsert(target, source, keys, cols)
    if delete_missing:
        out = out.withColumn("action", F.when(F.col("action") == "kept", F.lit("deleted")).otherwise(F.col("action")))
    return out


def supersede(headers: DataFrame, new: DataFrame, keys: list[str], ts: str, reason: str = "superseded") -> DataFrame:
    """Cancel the latest live header of each key that gets a new one, and add the new headers.

    ``headers`` and ``new`` share columns including ``cancelled`` (boolean)
    and ``cancel_reason``.  Only the latest live header per key is cancelled;
    older ones are left as they are.
    """
    incoming = new.select(*keys).distinct().withColumn("_new", F.lit(True))
    live = ~F.coalesce(F.col("cancelled"), F.lit(False))
    ranked = (headers.join(incoming, keys, "left")
              .withColumn("_r", F.when(live, F.row_number().over(
                  Window.partitionBy(*keys, live).orderBy(F.col(ts).desc())))))
    cancel = F.col("_new").isNotNull() & live & (F.col("_r") == 1)
    old = ranked.select(*[F.when(cancel, F.lit(True)).otherwise(F.col("cancelled")).alias(c) if c == "cancelled"
                          else F.when(cancel, F.lit(reason)).otherwise(F.col(c)).alias(c) if c == "cancel_reason"
                          else F.col(c) for c in headers.columns])
    return old.unionByName(new.select(*headers.columns))
