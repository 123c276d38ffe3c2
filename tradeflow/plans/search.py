"""Searching the invoice feed by any mix of criteria.

Codes are stored as they arrive, with stray blanks and mixed case, so a
comparison of cleaned codes can't use the statistics of the landed files.
The search reads a copy that holds the cleaned codes: lines lie by
distributor and product, and Bloom filters tell which row groups may hold a
product or a retailer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.calendar import to_date as day
from tradeflow.functions.codes import norm
from tradeflow.operators.lines import distinct_lines, optional_filter
from tradeflow.session import new_run_id
from tradeflow.sources import sinks
from tradeflow.sources.tables import SCHEMAS, load, table_path

COLUMNS = ["line_id", "dist_code", "retailer_code", "sku", "invoice_date", "qty", "gross_amount"]
KEYS = {"dist_key": "dist_code", "retailer_key": "retailer_code", "sku_key": "sku"}


def with_keys(lines: DataFrame) -> DataFrame:
    """The columns that a search returns, and the cleaned codes it compares."""
    return lines.select(*COLUMNS, *(norm(c).alias(k) for k, c in KEYS.items()))


def searchable_lines(spark: SparkSession, base: str, file_bytes: int = 128 << 20) -> DataFrame:
    """The search copy of the invoice feed, brought up to date first.

    Only landed files that the copy doesn't hold yet are read.  If one that it
    holds has changed or gone, the copy is made anew.  Readers see the old
    state until the new files are complete.
    """
    landed = (spark.read.format("binaryFile").load(table_path(spark, base, "invoice_lines"))
              .select("path", "length", F.unix_micros("modificationTime").alias("changed")).collect())
    files = {f"{f.path} {f.length} {f.changed}": f for f in landed}
    feed = with_keys(load(spark, base, "invoice_lines"))
    if not files:
        return feed
    root = sinks.table_dir(spark, sinks.for_source("invoice_search", base))
    held = sinks.current_files(spark, root)
    gone = held.keys() - files.keys()
    fresh = [f for f in files if gone or f not in held]
    if fresh:
        lines = with_keys(spark.read.schema(SCHEMAS["invoice_lines"]).parquet(*(files[f].path for f in fresh)))
        parts = max(spark.sparkContext.defaultParallelism, sum(files[f].length for f in fresh) // file_bytes)
        path = os.path.join(root, f"lines_{new_run_id()}")
        order = ["dist_key", "sku_key", "invoice_date", "line_id"]
        (lines.repartitionByRange(parts, *order).sortWithinPartitions(*order).write
         .option("parquet.bloom.filter.enabled#retailer_key", "true")
         .option("parquet.bloom.filter.enabled#sku_key", "true").parquet(path))
        sinks.swap_files(spark, root, dict.fromkeys(gone) | dict.fromkeys(fresh, path))
        held = sinks.current_files(spark, root)
    return spark.read.schema(feed.schema).parquet(*sorted(set(held.values())))


def search_lines(lines: DataFrame, dist_code=None, retailer_code=None, sku=None, from_date=None,
                 to_date=None) -> DataFrame:
    """Lines with cleaned codes that match the supplied criteria; a missing criterion does not filter."""
    codes = {"dist_key": dist_code, "retailer_key": retailer_code, "sku_key": sku}
    wanted = {k: None if v is None else F.col(k) == norm(F.lit(v)) for k, v in codes.items()}
    wanted["from"] = None if from_date is None else F.col("invoice_date") >= F.lit(day(from_date))
    wanted["to"] = None if to_date is None else F.col("invoice_date") <= F.lit(day(to_date))
    return distinct_lines(optional_filter(lines, wanted).select(*COLUMNS))


def invoice_search(spark: SparkSession, base: str, dist_code="10000000", retailer_code=None,
                   sku="SK100001", from_date="2024-04-01", to_date=None) -> DataFrame:
    """Search invoice lines by optional criteria."""
    return search_lines(searchable_lines(spark, base), dist_code, retailer_code, sku, from_date, to_date)


INVOICE_SEARCH_SQL = """
SELECT DISTINCT line_id, dist_code, retailer_code, sku, invoice_date, qty, gross_amount
FROM invoice_lines
WHERE upper(trim(dist_code)) = '10000000' AND upper(trim(sku)) = 'SK100001'
  AND invoice_date >= DATE '2024-04-01'
"""
