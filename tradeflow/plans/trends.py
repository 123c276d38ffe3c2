"""Per-distributor trends and rankings built on window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.calendar import period_days, restrict_to_days
from tradeflow.functions.codes import norm, total
from tradeflow.operators.lines import distinct_lines
from tradeflow.sources.tables import load


def _lines(spark, base, cols, fiscal_year=None, year=None, month=None) -> DataFrame:
    days = period_days(load(spark, base, "fiscal_days"), year, month, fiscal_year)
    sales = restrict_to_days(load(spark, base, "invoice_lines"), "invoice_date", days)
    return distinct_lines(sales.select("line_id", *cols))


def daily_sales(spark: SparkSession, base: str, fiscal_year: str) -> DataFrame:
    """Sales value and line count per distributor and day of a business year."""
    lines = _lines(spark, base, ["dist_code", "invoice_date", "gross_amount"], fiscal_year=fiscal_year)
    return (lines.groupBy(norm("dist_code").alias("dist_code"), "invoice_date")
            .agg(total(F.sum("gross_amount")).alias("day_value"), F.count("*").alias("day_lines")))


def distributor_running_sales(spark: SparkSession, base: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Daily sales per distributor with cumulative totals through the year.

    The window runs over the daily aggregate (at most one row per day and
    distributor), never over raw lines.
    """
    days = daily_sales(spark, base, fiscal_year)
    w = Window.partitionBy("dist_code").orderBy("invoice_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = days.select("dist_code", "invoice_date", "day_value", "day_lines",
                      total(F.sum("day_value").over(w)).alias("cum_value"),
                      F.sum("day_lines").over(w).cast("bigint").alias("cum_lines"))
    return out.withColumn("cum_avg", F.col("cum_value").cast("double") / F.col("cum_lines"))


DISTRIBUTOR_RUNNING_SALES_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dist_code, i.invoice_date, i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day WHERE f.fiscal_year = '2024-2025'),
d AS (SELECT dist_code, invoice_date, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS day_value,
             count(*) AS day_lines FROM l GROUP BY 1, 2),
c AS (SELECT *, CAST(sum(day_value) OVER w AS DECIMAL(38,2)) AS cum_value,
             CAST(sum(day_lines) OVER w AS BIGINT) AS cum_lines
      FROM d WINDOW w AS (PARTITION BY dist_code ORDER BY invoice_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, CAST(cum_value AS DOUBLE) / cum_lines AS cum_avg FROM c
"""


def distributor_day_neighbours(spark: SparkSession, base: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Each selling day beside the distributor's previous and next selling day."""
    days = daily_sales(spark, base, fiscal_year)
    w = Window.partitionBy("dist_code").orderBy("invoice_date")
    return days.select(
        "dist_code", "invoice_date", "day_value",
        F.lag("invoice_date", 1).over(w).alias("prev_date"),
        total(F.lag("day_value", 1, 0).over(w)).alias("prev_value"),
        F.lead("invoice_date", 1).over(w).alias("next_date"),
        total(F.lead("day_value", 1, 0).over(w)).alias("next_value"))


DISTRIBUTOR_DAY_NEIGHBOURS_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dist_code, i.invoice_date, i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day WHERE f.fiscal_year = '2024-2025'),
d AS (SELECT dist_code, invoice_date, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS day_value FROM l GROUP BY 1, 2)
SELECT dist_code, invoice_date, day_value,
       lag(invoice_date) OVER w AS prev_date,
       CAST(coalesce(lag(day_value) OVER w, 0) AS DECIMAL(38,2)) AS prev_value,
       lead(invoice_date) OVER w AS next_date,
       CAST(coalesce(lead(day_value) OVER w, 0) AS DECIMAL(38,2)) AS next_value
FROM d WINDOW w AS (PARTITION BY dist_code ORDER BY invoice_date)
"""


def cumulative_rows_vs_range(spark: SparkSession, base: str, year: int = 2024, month: int = 8) -> DataFrame:
    """Running sales per distributor, row by row and with same-day lines together."""
    from tradeflow.operators.running import running_sums
    lines = (_lines(spark, base, ["dist_code", "invoice_date", "gross_amount"], year=year, month=month)
             .withColumn("dist_code", norm("dist_code")))
    out = running_sums(lines, ["dist_code"], "invoice_date", "line_id", "gross_amount")
    return out.select("line_id", "dist_code", "invoice_date", "gross_amount",
                      total("rows_total").alias("rows_total"), total("range_total").alias("range_total"))


CUMULATIVE_ROWS_VS_RANGE_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dist_code, i.invoice_date, i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day WHERE f.year = 2024 AND f.month = 8)
SELECT line_id, dist_code, invoice_date, gross_amount,
       CAST(sum(gross_amount) OVER (PARTITION BY dist_code ORDER BY invoice_date, line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS rows_total,
       CAST(sum(gross_amount) OVER (PARTITION BY dist_code ORDER BY invoice_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS range_total
FROM l
"""


def retailer_values(spark: SparkSession, base: str, fiscal_year: str) -> DataFrame:
    """Yearly sales value per distributor and retailer."""
    lines = _lines(spark, base, ["dist_code", "retailer_code", "gross_amount"], fiscal_year=fiscal_year)
    return (lines.groupBy(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"))
            .agg(total(F.sum("gross_amount")).alias("value")))


def retailer_rank_in_distributor(spark: SparkSession, base: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Row number, rank and dense rank of retailers by yearly value within a distributor.

    A large distributor's retailers are ranked in value buckets with
    offsets (``operators.bucketed_rank``), never sorted in a single task.
    """
    from tradeflow.operators.bucketed_rank import ranks_desc
    v = retailer_values(spark, base, fiscal_year)
    return ranks_desc(v, ["dist_code"], "value", "retailer_code").select(
        "dist_code", "retailer_code", "value", "row_no", "rnk", "dense_rnk")


_RETAILER_VALUES_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dist_code,
                  upper(trim(i.retailer_code)) AS retailer_code, i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day WHERE f.fiscal_year = '2024-2025'),
v AS (SELECT dist_code, retailer_code, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS value FROM l GROUP BY 1, 2)
"""
RETAILER_RANK_IN_DISTRIBUTOR_SQL = _RETAILER_VALUES_SQL + """
SELECT dist_code, retailer_code, value,
       CAST(row_number() OVER (PARTITION BY dist_code ORDER BY value DESC, retailer_code) AS INTEGER) AS row_no,
       CAST(rank() OVER (PARTITION BY dist_code ORDER BY value DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY dist_code ORDER BY value DESC) AS INTEGER) AS dense_rnk
FROM v
"""


def retailer_value_quartile(spark: SparkSession, base: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Deal each distributor's retailers into four near-equal value bands.

    The band follows from the bucketed row number and the distributor's
    retailer count, exactly as ``ntile(4)`` over the whole distributor.
    """
    from tradeflow.operators.bucketed_rank import ntile_of, ranks_desc
    v = retailer_values(spark, base, fiscal_year)
    r = ranks_desc(v, ["dist_code"], "value", "retailer_code")
    return r.select("dist_code", "retailer_code", "value",
                    ntile_of(F.col("row_no"), F.col("group_rows"), 4).alias("quartile"))


RETAILER_VALUE_QUARTILE_SQL = _RETAILER_VALUES_SQL + """
SELECT dist_code, retailer_code, value,
       CAST(ntile(4) OVER (PARTITION BY dist_code ORDER BY value DESC, retailer_code) AS INTEGER) AS quartile
FROM v
"""


def sku_share_in_distributor(spark: SparkSession, base: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Each product's yearly value beside its distributor's total, count, average, min and max.

    The distributor figures are an aggregate joined back (one row per
    distributor), not a window, so a large distributor is combined map-side.
    """
    lines = _lines(spark, base, ["dist_code", "sku", "gross_amount"], fiscal_year=fiscal_year)
    v = (lines.groupBy(norm("dist_code").alias("dist_code"), norm("sku").alias("sku"))
         .agg(total(F.sum("gross_amount")).alias("value")))
    d = v.groupBy("dist_code").agg(total(F.sum("value")).alias("dist_total"), F.count("*").alias("skus"),
                                   F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    out = v.join(d, "dist_code")
    return out.select(
        "dist_code", "sku", "value", "dist_total", "skus",
        (F.col("dist_total").cast("double") / F.col("skus")).alias("avg_value"),
        total("min_value").alias("min_value"), total("max_value").alias("max_value"),
        F.when(F.col("dist_total") != 0,
               F.col("value").cast("double") / F.col("dist_total").cast("double")).alias("share"))


SKU_SHARE_IN_DISTRIBUTOR_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dist_code, upper(trim(i.sku)) AS sku,
                  i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day WHERE f.fiscal_year = '2024-2025'),
v AS (SELECT dist_code, sku, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS value FROM l GROUP BY 1, 2),
w AS (SELECT *, CAST(sum(value) OVER p AS DECIMAL(38,2)) AS dist_total, count(*) OVER p AS skus,
             CAST(min(value) OVER p AS DECIMAL(38,2)) AS min_value,
             CAST(max(value) OVER p AS DECIMAL(38,2)) AS max_value
      FROM v WINDOW p AS (PARTITION BY dist_code))
SELECT dist_code, sku, value, dist_total, skus, CAST(dist_total AS DOUBLE) / skus AS avg_value,
       min_value, max_value,
       CASE WHEN dist_total <> 0 THEN CAST(value AS DOUBLE) / CAST(dist_total AS DOUBLE) END AS share
FROM w
"""


def weekly_distributor_sales(spark: SparkSession, base: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Sales per distributor and business week (year, month, week label) of a business year."""
    cal = period_days(load(spark, base, "fiscal_days"), fiscal_year=fiscal_year)
    lines = distinct_lines(restrict_to_days(load(spark, base, "invoice_lines"), "invoice_date", cal)
                           .select("line_id", "dist_code", "invoice_date", "qty", "gross_amount", "net_rate"))
    wk = F.broadcast(cal.select(F.col("day").alias("_d"), "year", "month", F.upper(F.trim("week")).alias("week")))
    j = lines.join(wk, lines["invoice_date"] == wk["_d"])
    return (j.groupBy(norm("dist_code").alias("dist_code"), "year", "month", "week")
            .agg(F.min("invoice_date").alias("first_day"), F.count("*").alias("lines"),
                 F.sum("qty").cast("bigint").alias("qty"), total(F.sum("gross_amount")).alias("gross"),
                 total(F.sum(F.col("net_rate") * F.col("qty"))).alias("net_value")))


WEEKLY_DISTRIBUTOR_SALES_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dist_code, i.invoice_date, i.qty, i.gross_amount,
                  i.net_rate, f.year, f.month, upper(trim(f.week)) AS week
           FROM invoice_lines i JOIN fiscal_days f ON f.day = i.invoice_date WHERE f.fiscal_year = '2024-2025')
SELECT dist_code, year, month, week, min(invoice_date) AS first_day, count(*) AS lines,
       CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gross,
       CAST(sum(net_rate * qty) AS DECIMAL(38,2)) AS net_value
FROM l GROUP BY 1, 2, 3, 4
"""


def return_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    """Returned quantities per business month and normalised return reason.

    Reasons are free text with mixed case and stray blanks; they are grouped
    trimmed, with inner runs of blanks collapsed, and upper-cased (a missing
    reason is its own group).  NULL quantities count as 0.
    """
    cal = load(spark, base, "fiscal_days")
    from tradeflow.functions.calendar import with_business_month
    r = distinct_lines(load(spark, base, "return_lines")
                       .select("line_id", "return_date", "reason", "saleable_qty", "unsaleable_qty", "net_rate"))
    r = with_business_month(r, "return_date", cal)
    reason = F.upper(F.regexp_replace(F.trim("reason"), r"\s+", " "))
    sq, uq = F.coalesce("saleable_qty", F.lit(0)), F.coalesce("unsaleable_qty", F.lit(0))
    return (r.groupBy("year", "month", reason.alias("reason"))
            .agg(F.count("*").alias("lines"), F.sum(sq).cast("bigint").alias("saleable_qty"),
                 F.sum(uq).cast("bigint").alias("unsaleable_qty"),
                 total(F.sum(F.col("net_rate") * (sq + uq))).alias("value")))


RETURN_REASON_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT line_id, return_date, reason, saleable_qty, unsaleable_qty, net_rate FROM return_lines)
SELECT f.year, f.month, upper(regexp_replace(trim(r.reason), '\\s+', ' ', 'g')) AS reason, count(*) AS lines,
       CAST(sum(coalesce(saleable_qty, 0)) AS BIGINT) AS saleable_qty,
       CAST(sum(coalesce(unsaleable_qty, 0)) AS BIGINT) AS unsaleable_qty,
       CAST(sum(net_rate * (coalesce(saleable_qty, 0) + coalesce(unsaleable_qty, 0))) AS DECIMAL(38,2)) AS value
FROM r JOIN fiscal_days f ON f.day = r.return_date GROUP BY 1, 2, 3
"""
