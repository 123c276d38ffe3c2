"""Audit of stock count instants as counts arrive.

Each ``(distributor, product, counted_at)`` instant is recorded with the
total it now holds and the total of the pair's previous instant.  Counts may
arrive in any order and one instant's rows may span batches, so the stream
keeps each instant's total as an entry of its own; a batch reads and writes
the entries of its own rows only, however long a pair's history is.
``foreachBatch`` writes each micro-batch to its own ``batch_id`` folder with
overwrite, so a replayed batch replaces itself.  The audit's content is, per
instant, the total of the latest batch beside that of the instant before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.codes import norm
from tradeflow.streaming.sources import stream_files, stream_folder

INSTANT = ["dist_code", "sku", "counted_at"]


def start_count_audit(spark: SparkSession, base: str, folder: str, max_files_per_trigger: int | None = None):
    """Start the count audit stream; returns the running query."""
    counts = stream_files(spark, base, "stock_counts", max_files_per_trigger)
    changed = (counts.select(norm("dist_code").alias("dist_code"), norm("sku").alias("sku"), "counted_at", "qty")
               .groupBy(*INSTANT).agg(F.sum(F.coalesce("qty", F.lit(0))).alias("new_qty")))
    sink = os.path.join(folder, "audit")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    return (changed.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())


def audit_content(spark: SparkSession, folder: str) -> DataFrame:
    """The audit as it stands: ``op`` is I for a pair's first instant and U for those that replace an older total."""
    rows = spark.read.parquet(os.path.join(folder, "audit"))
    latest = rows.groupBy(*INSTANT).agg(F.max_by("new_qty", "batch_id").alias("new_qty"))
    old = F.lag("new_qty").over(Window.partitionBy("dist_code", "sku").orderBy("counted_at"))
    return latest.withColumn("old_qty", old).select(
        *INSTANT, F.when(F.col("old_qty").isNull(), "I").otherwise("U").alias("op"), "old_qty", "new_qty")


def stream_count_audit(spark: SparkSession, base: str) -> DataFrame:
    """Run the count audit over the landed counts; return the audit content."""
    folder = stream_folder(spark, "count_audit", base)
    start_count_audit(spark, base, folder).awaitTermination()
    return audit_content(spark, folder)


STREAM_COUNT_AUDIT_SQL = """
WITH i AS (SELECT upper(trim(dist_code)) AS dist_code, upper(trim(sku)) AS sku, counted_at,
                  CAST(sum(coalesce(qty, 0)) AS BIGINT) AS new_qty FROM stock_counts GROUP BY 1, 2, 3)
SELECT dist_code, sku, counted_at,
       CASE WHEN lag(new_qty) OVER w IS NULL AND row_number() OVER w = 1 THEN 'I' ELSE 'U' END AS op,
       lag(new_qty) OVER w AS old_qty, new_qty
FROM i WINDOW w AS (PARTITION BY dist_code, sku ORDER BY counted_at)
"""
