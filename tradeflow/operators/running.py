"""Running totals that do not gather a whole group into one task.

A running sum ordered by ``(date, id)`` within a distributor is split into
range buckets ``(date, id div width)``.  Bucket totals form a small table
whose cumulative sums give each bucket's offset; the per-row running sum is
then computed inside each bucket only.  Peers of one date stay together, so
the date-level (``RANGE``) total is the cumulative sum of bucket totals up
to that date.  The result equals one window over the whole group, but no
task ever holds more than one bucket of one distributor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, partition: list[str], date_col: str, id_col: str, value: str,
                 bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``rows_total`` (row by row) and ``range_total`` (whole dates) of ``value``.

    Rows are ordered by ``date_col`` then ``id_col`` within ``partition``.
    """
    d = df.withColumn("_b", F.floor(F.col(id_col) / F.lit(bucket_width)))
    keys = [*partition, date_col, "_b"]
    bt = d.groupBy(*keys).agg(F.sum(value).alias("_bs"))
    before = Window.partitionBy(*partition).orderBy(date_col, "_b").rowsBetween(
        Window.unboundedPreceding, -1)
    through_date = Window.partitionBy(*partition).orderBy(date_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    bt = bt.select(*keys, F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_before"),
                   F.sum("_bs").over(through_date).alias("range_total"))
    within = Window.partitionBy(*keys).orderBy(id_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = d.withColumn("_within", F.sum(value).over(within))
    out = rows.join(bt, keys, "inner")
    return (out.withColumn("rows_total", F.col("_before") + F.col("_within"))
            .drop("_b", "_before", "_within"))
