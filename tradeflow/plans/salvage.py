"""Stock write-off (salvage) report for a business month.

``salvage(dist_code, ref_no, salvage_date, product_code, qty, uom,
claim_rate, amount)`` and ``mapping(product_code, sku_code, modified_at)``
are not part of the landed feeds and are passed in as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.calendar import period_days, restrict_to_days
from tradeflow.functions.codes import is_true, norm
from tradeflow.operators.latest import latest_per_key


def salvage_report(salvage: DataFrame, mapping: DataFrame, sku_master: DataFrame, fiscal_days: DataFrame,
                   distributors: DataFrame, year: int, month: int, code_contains: str | None = None) -> DataFrame:
    """The month's write-offs with the latest product mapping and name, and the region of active distributors.

    The mapping keeps every row at a product's latest change (ties kept), as
    the source does.  ``region_code`` is set only for active distributors
    (optionally only codes containing ``code_contains``); rows of other
    distributors stay in the full report with a NULL region.
    """
    s = restrict_to_days(salvage, "salvage_date", period_days(fiscal_days, year, month))
    latest = latest_per_key(mapping, ["product_code"], "modified_at").select(
        "product_code", F.col("sku_code").alias("mapped_sku"))
    names = F.broadcast(sku_master.groupBy(norm("sku").alias("_sk")).agg(F.min(F.trim("sku_name")).alias("sku_name")))
    active = distributors.where(is_true("active"))
    if code_contains:
        active = active.where(F.col("dist_code").contains(code_contains))
    regions = active.groupBy(norm("dist_code").alias("_dc")).agg(F.min("region_code").alias("region_code"))
    out = (s.join(latest, "product_code", "left")
           .join(names, norm(F.col("product_code")) == names["_sk"], "left")
           .join(regions, norm(s["dist_code"]) == regions["_dc"], "left"))
    return out.drop("_sk", "_dc")


def write_salvage_extracts(report: DataFrame, spark: SparkSession, run_id: str) -> str:
    """Write the full report and one folder per region in one partitioned pass; return the folder."""
    from tradeflow.sources.sinks import table_dir
    path = table_dir(spark, f"salvage_report/{run_id}")
    report.write.partitionBy("region_code").parquet(path)
    return path
