"""Subtotal reports: rollup, cube, grouping sets, pivot and unpivot.

Lines are first reduced to one row per distributor (and product or month)
with partial sums.  The dimension joins and the ``Expand`` of the grouping
sets then run over that small aggregate, not over the lines: sums and
counts of sums are exact, and the big scan is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.calendar import period_days, restrict_to_days, with_business_month
from tradeflow.functions.codes import norm, total
from tradeflow.operators.lines import distinct_lines
from tradeflow.sources.tables import load


def _year_lines(spark, base, fiscal_year, cols):
    days = period_days(load(spark, base, "fiscal_days"), fiscal_year=fiscal_year)
    return distinct_lines(restrict_to_days(load(spark, base, "invoice_lines"), "invoice_date", days)
                          .select("line_id", *cols))


def _dist_dim(spark, base, cols):
    d = load(spark, base, "distributors")
    packed = F.min(F.struct(*[F.col(c) for c in cols])).alias("_d")
    return (d.groupBy(norm("dist_code").alias("_dc")).agg(packed)
            .select("_dc", *[F.col(f"_d.{c}").alias(c) for c in cols]))


def sales_geo_rollup(spark: SparkSession, base: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Year sales with subtotals by region, zone and territory, and a grand total."""
    lines = _year_lines(spark, base, fiscal_year, ["dist_code", "qty", "gross_amount"])
    per = (lines.groupBy(norm("dist_code").alias("_dc"))
           .agg(F.count("*").alias("_n"), F.sum("qty").alias("_q"), F.sum("gross_amount").alias("_v")))
    geo = per.join(_dist_dim(spark, base, ["region_code", "zone_code", "territory_code"]), "_dc", "left")
    out = (geo.rollup("region_code", "zone_code", "territory_code")
           .agg(F.grouping_id("region_code", "zone_code", "territory_code").cast("int").alias("level"),
                F.sum("_n").cast("bigint").alias("lines"), F.sum("_q").cast("bigint").alias("qty"),
                total(F.sum("_v")).alias("value")))
    return out.select("region_code", "zone_code", "territory_code", "level", "lines", "qty", "value")


SALES_GEO_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dc, i.qty, i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day WHERE f.fiscal_year = '2024-2025'),
g AS (SELECT l.*, d.region_code, d.zone_code, d.territory_code FROM l
      LEFT JOIN distributors d ON upper(trim(d.dist_code)) = l.dc)
SELECT region_code, zone_code, territory_code,
       CAST(grouping(region_code, zone_code, territory_code) AS INTEGER) AS level,
       count(*) AS lines, CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS value
FROM g GROUP BY ROLLUP (region_code, zone_code, territory_code)
"""


def sales_channel_cube(spark: SparkSession, base: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Sales by channel and product class with every subtotal, labelled."""
    lines = _year_lines(spark, base, fiscal_year, ["dist_code", "sku", "qty", "gross_amount"])
    per = (lines.groupBy(norm("dist_code").alias("_dc"), norm("sku").alias("_sk"))
           .agg(F.sum("qty").alias("_q"), F.sum("gross_amount").alias("_v")))
    dist = _dist_dim(spark, base, ["channel"]).withColumn("channel", norm("channel"))
    cls = F.broadcast(load(spark, base, "sku_master").groupBy(norm("sku").alias("_sk"))
                      .agg(F.min("sku_class").alias("sku_class")))
    j = per.join(dist, "_dc", "left").join(cls, "_sk", "left")
    out = (j.cube("channel", "sku_class")
           .agg(F.grouping_id("channel", "sku_class").cast("int").alias("grouping_id"),
                F.grouping("channel").alias("_gc"), F.grouping("sku_class").alias("_gs"),
                F.sum("_q").cast("bigint").alias("qty"), total(F.sum("_v")).alias("value")))

    def label(g, c):
        return F.when(F.col(g) == 1, F.lit("ALL")).when(F.col(c).isNull(), F.lit("UNKNOWN")).otherwise(F.col(c))
    return out.select(label("_gc", "channel").alias("channel_label"), label("_gs", "sku_class").alias("class_label"),
                      "grouping_id", "qty", "value")


SALES_CHANNEL_CUBE_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dc, upper(trim(i.sku)) AS sk, i.qty, i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day WHERE f.fiscal_year = '2024-2025'),
g AS (SELECT l.*, upper(trim(d.channel)) AS channel, s.sku_class FROM l
      LEFT JOIN distributors d ON upper(trim(d.dist_code)) = l.dc
      LEFT JOIN sku_master s ON upper(trim(s.sku)) = l.sk),
c AS (SELECT channel, sku_class, grouping(channel) AS gc, grouping(sku_class) AS gs,
             CAST(grouping(channel, sku_class) AS INTEGER) AS grouping_id,
             CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS value
      FROM g GROUP BY CUBE (channel, sku_class))
SELECT CASE WHEN gc = 1 THEN 'ALL' WHEN channel IS NULL THEN 'UNKNOWN' ELSE channel END AS channel_label,
       CASE WHEN gs = 1 THEN 'ALL' WHEN sku_class IS NULL THEN 'UNKNOWN' ELSE sku_class END AS class_label,
       grouping_id, qty, value
FROM c
"""


def sales_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Totals for region by business month, channel alone, and the grand total only."""
    cal = load(spark, base, "fiscal_days")
    lines = distinct_lines(with_business_month(
        load(spark, base, "invoice_lines").select("line_id", "dist_code", "invoice_date", "gross_amount"),
        "invoice_date", cal))
    per = (lines.groupBy(norm("dist_code").alias("_dc"), "year", "month")
           .agg(F.count("*").alias("_n"), F.sum("gross_amount").alias("_v")))
    j = per.join(_dist_dim(spark, base, ["region_code", "channel"]).withColumn("channel", norm("channel")),
                 "_dc", "left")
    gid = F.grouping_id("region_code", "year", "month", "channel")
    out = (j.groupingSets([["region_code", "year", "month"], ["channel"], []],
                          "region_code", "year", "month", "channel")
           .agg(gid.alias("_gid"), F.sum("_n").cast("bigint").alias("lines"), total(F.sum("_v")).alias("value")))
    set_name = (F.when(F.col("_gid") == 1, F.lit("region_month"))
                .when(F.col("_gid") == 14, F.lit("channel")).otherwise(F.lit("total")))
    return out.select(set_name.alias("set_name"), "region_code", "year", "month", "channel", "lines", "value")


SALES_GROUPING_SETS_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dc, f.year, f.month, i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day),
g AS (SELECT l.*, d.region_code, upper(trim(d.channel)) AS channel FROM l
      LEFT JOIN distributors d ON upper(trim(d.dist_code)) = l.dc),
s AS (SELECT grouping(region_code, year, month, channel) AS gid, region_code, year, month, channel,
             count(*) AS lines, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS value
      FROM g GROUP BY GROUPING SETS ((region_code, year, month), (channel), ()))
SELECT CASE gid WHEN 1 THEN 'region_month' WHEN 14 THEN 'channel' ELSE 'total' END AS set_name,
       region_code, year, month, channel, lines, value FROM s
"""


WEEKS = ["W1", "W2", "W3", "W4", "W5"]  # week labels of a business month


def sku_week_pivot(spark: SparkSession, base: str, year: int = 2024, month: int = 8) -> DataFrame:
    """Quantity per product in each week of a business month, one column per week."""
    cal = period_days(load(spark, base, "fiscal_days"), year, month)
    sales = restrict_to_days(load(spark, base, "invoice_lines"), "invoice_date", cal)
    lines = distinct_lines(sales.select("line_id", "sku", "qty", "invoice_date"))
    wk = F.broadcast(cal.select(F.col("day").alias("_d"), norm("week").alias("_w")))
    j = lines.join(wk, lines["invoice_date"] == wk["_d"])
    p = (j.groupBy(norm("sku").alias("sku")).pivot("_w", WEEKS).agg(F.sum("qty")))
    return p.select("sku", *[F.col(w).cast("bigint").alias(w.lower()) for w in WEEKS])


SKU_WEEK_PIVOT_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.sku)) AS sku, i.qty, upper(trim(f.week)) AS wk
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day WHERE f.year = 2024 AND f.month = 8)
SELECT sku,
       CAST(sum(qty) FILTER (WHERE wk = 'W1') AS BIGINT) AS w1, CAST(sum(qty) FILTER (WHERE wk = 'W2') AS BIGINT) AS w2,
       CAST(sum(qty) FILTER (WHERE wk = 'W3') AS BIGINT) AS w3, CAST(sum(qty) FILTER (WHERE wk = 'W4') AS BIGINT) AS w4,
       CAST(sum(qty) FILTER (WHERE wk = 'W5') AS BIGINT) AS w5
FROM l GROUP BY sku
"""


def unpivot_weeks(pivot: DataFrame) -> DataFrame:
    """One row per product and non-empty week column of a week pivot."""
    named = pivot.select("sku", *[F.col(w.lower()).alias(w) for w in WEEKS])
    long = named.unpivot(["sku"], WEEKS, "week", "qty")
    return long.where(F.col("qty").isNotNull())


def sku_week_unpivot(spark: SparkSession, base: str, year: int = 2024, month: int = 8) -> DataFrame:
    """The product-by-week pivot turned back into rows, empty weeks dropped."""
    return unpivot_weeks(sku_week_pivot(spark, base, year, month))


SKU_WEEK_UNPIVOT_SQL = """
SELECT upper(trim(i.sku)) AS sku, upper(trim(f.week)) AS week, CAST(sum(i.qty) AS BIGINT) AS qty
FROM (SELECT DISTINCT * FROM invoice_lines) i JOIN fiscal_days f ON i.invoice_date = f.day
WHERE f.year = 2024 AND f.month = 8 AND upper(trim(f.week)) IN ('W1','W2','W3','W4','W5')
GROUP BY 1, 2 HAVING sum(i.qty) IS NOT NULL
"""
