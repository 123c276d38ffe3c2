"""As-of join: for each left row, the latest right row at or before its time.

Spark has no native as-of join.  Both sides are stacked into one frame,
ordered per key by time (right rows first on ties, so "at or before"
holds), and ``last(..., ignorenulls)`` over a running frame carries the
latest right row onto every left row.  No inequality join, no candidate
pairs.

With ``bucket`` (a monotone function of time, such as the date), the carry
runs per ``(key, bucket)`` so a hot key is split across many tasks.  Left
rows that find nothing in their own bucket take the last right row of the
nearest earlier bucket, found by the same carry over a small table holding
one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _carry(left: DataFrame, right: DataFrame, part: list[str], left_ts: str, right_ts: str, lcols: list[str],
           rstruct: str) -> DataFrame:
    """Stack and carry: ``left`` columns plus ``_m`` (latest right struct at or before)."""
    rtype = right.schema[rstruct].dataType
    ltype = left.select(F.struct(*lcols)).schema[0].dataType
    l_part = left.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(part)], F.col(left_ts).alias("_ts"),
                         F.lit(1).alias("_side"), F.struct(*lcols).alias("_l"), F.lit(None).cast(rtype).alias("_r"))
    r_part = right.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(part)],
                          F.col(right_ts).cast(left.schema[left_ts].dataType).alias("_ts"), F.lit(0).alias("_side"),
                          F.lit(None).cast(ltype).alias("_l"), F.col(rstruct).alias("_r"))
    w = (Window.partitionBy(*[f"_k{i}" for i in range(len(part))]).orderBy("_ts", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = l_part.unionByName(r_part)
    carried = both.withColumn("_m", F.last("_r", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    return carried.select(*[F.col(f"_l.{c}").alias(c) for c in lcols], "_m")


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
              right_cols: list[str], bucket: Callable[[Column], Column] | None = None) -> DataFrame:
    """``left`` with ``right_cols`` of the latest ``right`` row whose time is <= the left row's.

    Rows without such a right row get NULLs.  ``right`` should hold one row
    per key and time (aggregate first), otherwise an arbitrary tied row wins.
    """
    lcols = left.columns
    r = right.select(*keys, right_ts, F.struct(*right_cols).alias("_rs"))
    if bucket is None:
        out = _carry(left, r, keys, left_ts, right_ts, lcols, "_rs")
        return out.select(*lcols, *[F.col(f"_m.{c}").alias(c) for c in right_cols])
    lb = left.withColumn("_bk", bucket(F.col(left_ts)))
    rb = r.withColumn("_bk", bucket(F.col(right_ts)))
    inside = _carry(lb, rb, [*keys, "_bk"], left_ts, right_ts, [*lcols, "_bk"], "_rs")
    # last right row of every (key, bucket), carried to the buckets where left rows sit
    last_in_bucket = rb.groupBy(*keys, "_bk").agg(F.max_by("_rs", right_ts).alias("_rs"))
    wanted = lb.select(*keys, "_bk").distinct()
    nb = F.col("_bk") - F.lit(1)
    prev = _carry(wanted.withColumn("_before", nb), last_in_bucket, keys, "_before", "_bk",
                  [*keys, "_bk"], "_rs").withColumnRenamed("_m", "_p")
    out = inside.join(prev, [*keys, "_bk"], "left")
    m = F.coalesce(F.col("_m"), F.col("_p"))
    return out.select(*lcols, *[m.getField(c).alias(c) for c in right_cols])
