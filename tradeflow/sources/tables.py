"""Landed tables: names, declared schemas and loading.

Tables are Parquet, one dataset per table under a base folder
(``<base>/<name>.parquet`` or ``<base>/<name>/``).  Every landed table has a
declared schema, used by batch and stream reads alike.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_LINE_COMMON = [
    ("line_id", T.LongType()), ("dist_code", T.StringType()),
    ("invoice_no", T.StringType()), ("invoice_date", T.DateType()),
    ("retailer_code", T.StringType()), ("sku", T.StringType()),
    ("qty", T.IntegerType()), ("rate", MONEY), ("net_rate", MONEY),
    ("list_price", MONEY), ("gross_amount", MONEY), ("tax_amount", MONEY),
    ("scheme_disc", MONEY), ("db_disc", MONEY), ("cash_disc", MONEY),
    ("wds_amount", MONEY), ("confirm", T.StringType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": _struct(_LINE_COMMON + [("created_at", T.TimestampNTZType())]),
    "pending_lines": _struct(_LINE_COMMON + [("bill_status", T.IntegerType()),
                                             ("created_at", T.TimestampNTZType())]),
    "return_lines": _struct([
        ("line_id", T.LongType()), ("dist_code", T.StringType()),
        ("return_ref", T.StringType()), ("return_date", T.DateType()),
        ("retailer_code", T.StringType()), ("sku", T.StringType()),
        ("saleable_qty", T.IntegerType()), ("unsaleable_qty", T.IntegerType()),
        ("rate", MONEY), ("net_rate", MONEY), ("tax_amount", MONEY),
        ("reason", T.StringType()), ("created_at", T.TimestampNTZType())]),
    "company_invoices": _struct([
        ("line_id", T.LongType()), ("invoice_no", T.StringType()),
        ("bill_type", T.StringType()), ("invoice_date", T.DateType()),
        ("dist_code", T.StringType()), ("account_code", T.StringType()),
        ("sku", T.StringType()), ("uom", T.StringType()),
        ("qty", T.DecimalType(18, 3)), ("tax_amount", MONEY), ("discount", MONEY),
        ("subtotal", MONEY), ("receipt_no", T.StringType()),
        ("created_at", T.TimestampNTZType())]),
    "stock_counts": _struct([
        ("dist_code", T.StringType()), ("sku", T.StringType()),
        ("counted_at", T.TimestampNTZType()), ("batch_no", T.StringType()),
        ("qty", T.IntegerType())]),
    "retailers": _struct([
        ("retailer_id", T.LongType()), ("dist_code", T.StringType()),
        ("retailer_code", T.StringType()), ("retailer_name", T.StringType()),
        ("group_code", T.StringType()), ("key_account", T.StringType()),
        ("direct_account", T.StringType()), ("account_active", T.StringType()),
        ("transferred", T.BooleanType()), ("rep_code", T.StringType()),
        ("created_at", T.TimestampNTZType())]),
    "sku_master": _struct([
        ("sku", T.StringType()), ("sku_name", T.StringType()), ("brand", T.StringType()),
        ("sku_class", T.StringType()), ("parent_sku", T.StringType()), ("order_sku", T.StringType()),
        ("order_uom", T.StringType()), ("sale_uom", T.StringType()), ("base_uom", T.StringType()),
        ("multiplier", T.IntegerType()), ("pack_size", T.IntegerType()), ("list_price", MONEY),
        ("retailer_price", MONEY), ("enabled", T.BooleanType()), ("active", T.BooleanType()),
        ("deleted", T.BooleanType()), ("modified_at", T.TimestampNTZType())]),
    "unit_ratios": _struct([
        ("sku", T.StringType()), ("from_uom", T.StringType()), ("to_uom", T.StringType()), ("ratio", MONEY)]),
    "fiscal_days": _struct([
        ("day", T.DateType()), ("year", T.IntegerType()), ("month", T.IntegerType()), ("week", T.StringType()),
        ("fiscal_year", T.StringType())]),
    "distributors": _struct([
        ("dist_code", T.StringType()), ("dist_name", T.StringType()), ("territory_code", T.IntegerType()),
        ("zone_code", T.IntegerType()), ("region_code", T.IntegerType()), ("state_code", T.IntegerType()),
        ("channel", T.StringType()), ("active", T.BooleanType()), ("enabled", T.BooleanType()),
        ("order_days", T.StringType()), ("outstanding", MONEY), ("created_at", T.TimestampNTZType())]),
    "demand_runs": _struct([
        ("run_no", T.IntegerType()), ("dist_code", T.StringType()), ("sku", T.StringType()),
        ("avg_daily", T.IntegerType())]),
    "stock_uploads": _struct([
        ("upload_id", T.LongType()), ("dist_code", T.StringType()), ("sku", T.StringType()), ("uom", T.StringType()),
        ("closing_qty", T.IntegerType()), ("transit_qty", T.IntegerType()), ("uploaded_at", T.TimestampNTZType()),
        ("processed", T.StringType())]),
    "invoice_requests": _struct([
        ("request_id", T.LongType()), ("action", T.IntegerType()), ("invoice_no", T.StringType()),
        ("invoice_date", T.DateType()), ("customer_id", T.StringType()), ("customer_name", T.StringType()),
        ("address_1", T.StringType()), ("address_2", T.StringType()), ("postal_code", T.StringType())]),
    "stock_overrides": _struct([
        ("dist_code", T.StringType()), ("sku", T.StringType()), ("year", T.IntegerType()),
        ("month", T.IntegerType()), ("target_qty", T.IntegerType()), ("safety_days", T.IntegerType())]),
    "allocation_entries": _struct([
        ("entry_id", T.LongType()), ("dist_code", T.StringType()), ("sku", T.StringType()),
        ("year", T.IntegerType()), ("month", T.IntegerType()), ("kind", T.StringType()), ("qty", T.IntegerType())]),
    "order_headers": _struct([
        ("order_id", T.LongType()), ("requested", T.BooleanType()), ("dist_code", T.StringType()),
        ("run_date", T.DateType()), ("created_at", T.TimestampNTZType()), ("cancelled", T.StringType()),
        ("cancel_reason", T.StringType())]),
}

# Columns of the invoice feed in stored order.
INVOICE_COLUMNS = [f.name for f in SCHEMAS["invoice_lines"].fields]


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of a table under ``base``: ``<name>.parquet`` when present, else ``<name>``."""
    from tradeflow.sources.paths import exists
    path = os.path.join(base, f"{name}.parquet")
    return path if exists(spark, path) else os.path.join(base, name)


def range_partitions(spark: SparkSession, base: str, name: str, target: int = 32 << 20) -> int:
    """How many range partitions a rewrite of a whole table needs, at about ``target`` stored bytes each.

    A task sorts its partition in memory, where rows take about ten times their
    stored bytes.  Never fewer than the cluster runs at once, so small tables
    still spread.
    """
    from tradeflow.sources.paths import stored_bytes
    size = stored_bytes(spark, table_path(spark, base, name))
    return max(spark.sparkContext.defaultParallelism, -(-size // target))


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table, with its declared schema when it has one.

    A declared schema spares the footer read that schema inference needs
    and pins the column types every job relies on.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(spark, base, name))
