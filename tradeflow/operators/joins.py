"""Join forms whose SQL meaning differs from a plain DataFrame join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.calendar import day_number


def not_in(left: DataFrame, right: DataFrame, col: str, right_col: str | None = None) -> DataFrame:
    """SQL ``col NOT IN (SELECT right_col FROM right)`` with its NULL rules.

    A NULL on the right empties the result, and a left row whose value is
    NULL never passes.  The NULL check is one tiny aggregate; the rest is a
    plain anti-join.  (``left_anti`` alone keeps rows a real NOT IN drops.)
    """
    rc = right_col or col
    has_null = right.where(F.col(rc).isNull()).limit(1).count() > 0
    if has_null:
        return left.where(F.lit(False))
    keys = right.select(F.col(rc).alias("_nin")).where(F.col("_nin").isNotNull()).distinct()
    return left.where(F.col(col).isNotNull()).join(keys, F.col(col) == keys["_nin"], "left_anti")


def interval_join(df: DataFrame, ranges: DataFrame, keys: list[str], ts: str, lo: str, hi: str,
                  how: str = "inner", width: int = 16) -> DataFrame:
    """Rows matched to the ranges of the same key whose ``[lo, hi]`` covers ``ts``, each pair once.

    Time is cut into slices of ``width`` days, and a range appears in every
    slice that it touches.  Rows and ranges meet by key and slice, so a busy
    key spreads over many tasks and a row is compared with ranges of its own
    days only.  Choose ``width`` near the usual length of a range.  A range
    without both ends, or with its ends exchanged, covers nothing.
    """
    def slice_of(day) -> Column:
        return F.floor(day_number(day) / width)

    touched = ranges.where(F.col(lo) <= F.col(hi)).withColumn(
        "_slice", F.explode(F.sequence(slice_of(F.col(lo)), slice_of(F.col(hi)))))
    left = df.withColumn("_at", slice_of(F.col(ts)))
    cond = [left[k] == touched[k] for k in keys] + [left["_at"] == touched["_slice"], left[ts].between(touched[lo], touched[hi])]
    out = left.join(touched, cond, how)
    for k in keys:
        out = out.drop(touched[k])
    return out.drop("_at", "_slice")
