"""Ranks within large groups without sorting a whole group in one task.

Rows are placed in value buckets that are a fixed, monotone function of
the value (about 64 buckets per doubling of magnitude), so equal values --
peers -- always share a bucket.  Ranking runs per ``(group, bucket)``; a
small table of per-bucket row and distinct-value counts, accumulated over
the group's buckets in order, gives each bucket's offset.  The result
equals one window over the whole group:

* ``row_number`` = rows in earlier buckets + row number inside the bucket;
* ``rank``       = rows in earlier buckets + rank inside the bucket;
* ``dense_rank`` = distinct values in earlier buckets + dense rank inside;
* ``group_rows`` = the group's row count (for n-tiles).

Ordering is by value descending (largest first), ties broken by ``tiebreak``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS_PER_DOUBLING = 64


def value_bucket(value: Column) -> Column:
    """Monotone (non-decreasing) bucket of a number: sign times scaled log2 of its magnitude."""
    v = value.cast("double")
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * STEPS_PER_DOUBLING)
    return F.when(v.isNull(), F.lit(None)).otherwise(F.signum(v) * (mag + 1)).cast("long")


def ranks_desc(df: DataFrame, partition: list[str], value: str, tiebreak: str) -> DataFrame:
    """Add ``row_no``, ``rnk``, ``dense_rnk`` and ``group_rows`` by ``value`` descending.

    Missing values rank last; rows without a group form a group of their own.
    """
    # One struct as key: it is never NULL itself, and NULL fields in it compare equal in the join.
    d = df.withColumn("_key", F.struct(*partition, value_bucket(F.col(value)).alias("_vb")))
    per_bucket = (d.groupBy("_key").agg(F.count("*").alias("_bn"), F.count_distinct(value).alias("_bd"))
                  .select("*", "_key.*"))
    earlier = Window.partitionBy(*partition).orderBy(F.col("_vb").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*partition)
    offsets = per_bucket.select("_key", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_row_off"),
                                F.coalesce(F.sum("_bd").over(earlier), F.lit(0)).alias("_val_off"),
                                F.sum("_bn").over(whole).alias("group_rows"))
    inner = Window.partitionBy("_key").orderBy(F.col(value).desc())
    inner_rn = Window.partitionBy("_key").orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    ranked = d.select("*", F.row_number().over(inner_rn).alias("_rn"), F.rank().over(inner).alias("_rk"),
                      F.dense_rank().over(inner).alias("_dr"))
    out = ranked.join(offsets, "_key")
    return (out.withColumn("row_no", (F.col("_row_off") + F.col("_rn")).cast("int"))
            .withColumn("rnk", (F.col("_row_off") + F.col("_rk")).cast("int"))
            .withColumn("dense_rnk", (F.col("_val_off") + F.col("_dr")).cast("int"))
            .drop("_key", "_rn", "_rk", "_dr", "_row_off", "_val_off"))


def ntile_of(row_no: Column, rows: Column, n: int) -> Column:
    """``ntile(n)`` from a row number and the group size: the first ``rows mod n`` tiles hold one more."""
    q = F.floor(rows / n)
    rem = rows - q * n
    big = (q + 1) * rem
    return F.when(row_no <= big, F.floor((row_no - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((row_no - big - 1) / q) + 1).cast("int")
