"""Key assignment: dense sequential ids and stable row keys.

Dense ids in a global order are assigned without a single-partition
window: rows are range-partitioned on the order (Spark samples the bounds),
sorted within partitions and checkpointed to the shared checkpoint folder,
which fixes both the partitioning and the order for every later read.
Each partition's row count (one small row per partition) gives its offset;
a row's id is its partition offset plus its position inside the
partition, read from ``monotonically_increasing_id`` (partition index in
the upper bits, position in the lower bits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import work_root


def dense_ids(df: DataFrame, order: list[str], start: int, id_col: str = "id",
              partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number rows ``start+1, start+2, ...`` in ``order``; return the frame and the last id.

    ``order`` must make the order total (end it with a unique key).
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"), "_n")
    offsets = offsets.checkpoint()
    total = offsets.agg(F.sum("_n")).first()[0] or 0
    pos = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = (tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
           .withColumn(id_col, F.lit(start + 1) + F.col("_off") + pos)
           .drop("_pid", "_mono", "_off"))
    return out, start + int(total)


SOURCE_CODES = {"sales": 1, "undelivered": 2, "returns": 3, "billing": 4}  # digit of each source in row keys
KEY_PREFIX = "7f3a9c1e"  # fixed first group that marks keys issued by this library


def stable_row_key(source_code: Column, line_id: Column) -> Column:
    """36-character lower-case key built from a source digit and the line id.

    The 64-bit line id fills the last 16 hex digits (two's complement for
    negatives) and the source digit sits in the second group, so distinct
    ``(source, line_id)`` pairs can never collide and reruns give the same key.
    """
    h = F.lower(F.lpad(F.hex(line_id.cast("long")), 16, "0"))
    return F.concat(F.lit(KEY_PREFIX + "-"), F.lpad(source_code.cast("string"), 4, "0"), F.lit("-8000-"),
                    F.substring(h, 1, 4), F.lit("-"), F.substring(h, 5, 12))
