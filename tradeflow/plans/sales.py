"""Sales reports over the distributor invoice feed.

Every report keeps one copy per ``line_id``, compares codes trimmed and
upper-cased, and sums money as decimals.  Period filters reach the Parquet
scan as literal date ranges (see ``functions.calendar``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions import calendar
from tradeflow.functions.calendar import period_days, restrict_to_days, to_date
from tradeflow.functions.codes import norm, total
from tradeflow.operators.lines import distinct_lines
from tradeflow.sources.tables import load


# --------------------------------------------------------------------------
# Net sales: delivered, undelivered and returned quantities per day.
# --------------------------------------------------------------------------

def net_sales(sales: DataFrame, undelivered: DataFrame, returns: DataFrame,
              start_date, end_date) -> DataFrame:
    """Daily quantity and net value per distributor, retailer, product and tag.

    Tags: ``d`` delivered sales, ``u`` undelivered bills with status below 3,
    ``s`` returns (value negated, quantity not).  A NULL term is left out of
    its sum.  Unknown products and retailers are kept: no dimension join.
    """
    lo, hi = to_date(start_date), to_date(end_date)

    def _codes():
        return [norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"),
                norm("sku").alias("sku")]

    d = distinct_lines(sales.where(F.col("invoice_date").between(lo, hi))
                       .select("line_id", F.col("invoice_date").alias("day"), *_codes(),
                               F.col("qty").alias("q"), (F.col("net_rate") * F.col("qty")).alias("v")))
    u = distinct_lines(undelivered.where(F.col("invoice_date").between(lo, hi) & (F.col("bill_status") < 3))
                       .select("line_id", F.col("invoice_date").alias("day"), *_codes(),
                               F.col("qty").alias("q"), (F.col("net_rate") * F.col("qty")).alias("v")))
    rq = F.col("saleable_qty") + F.col("unsaleable_qty")
    s = distinct_lines(returns.where(F.col("return_date").between(lo, hi))
                       .select("line_id", F.col("return_date").alias("day"), *_codes(),
                               rq.alias("q"), (-(F.col("net_rate") * rq)).alias("v")))
    tagged = (d.withColumn("tag", F.lit("d"))
              .unionByName(u.withColumn("tag", F.lit("u")))
              .unionByName(s.withColumn("tag", F.lit("s"))))
    return (tagged.groupBy("day", "dist_code", "retailer_code", "sku", "tag")
            .agg(F.sum("q").cast("bigint").alias("qty"), total(F.sum("v")).alias("value")))


def net_sales_report(spark: SparkSession, base: str, start_date="2024-07-28",
                     end_date="2024-08-24") -> DataFrame:
    """Net sales report for a date range (both ends inclusive)."""
    return net_sales(load(spark, base, "invoice_lines"), load(spark, base, "pending_lines"),
                     load(spark, base, "return_lines"), start_date, end_date)


NET_SALES_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT line_id, invoice_date AS day, upper(trim(dist_code)) AS dist_code,
         upper(trim(retailer_code)) AS retailer_code, upper(trim(sku)) AS sku,
         qty AS q, net_rate * qty AS v
  FROM invoice_lines WHERE invoice_date BETWEEN DATE '2024-07-28' AND DATE '2024-08-24'),
u AS (
  SELECT DISTINCT line_id, invoice_date AS day, upper(trim(dist_code)) AS dist_code,
         upper(trim(retailer_code)) AS retailer_code, upper(trim(sku)) AS sku,
         qty AS q, net_rate * qty AS v
  FROM pending_lines WHERE invoice_date BETWEEN DATE '2024-07-28' AND DATE '2024-08-24'
   AND bill_status < 3),
s AS (
  SELECT DISTINCT line_id, return_date AS day, upper(trim(dist_code)) AS dist_code,
         upper(trim(retailer_code)) AS retailer_code, upper(trim(sku)) AS sku,
         saleable_qty + unsaleable_qty AS q, -(net_rate * (saleable_qty + unsaleable_qty)) AS v
  FROM return_lines WHERE return_date BETWEEN DATE '2024-07-28' AND DATE '2024-08-24'),
t AS (SELECT *, 'd' AS tag FROM d UNION ALL SELECT *, 'u' FROM u UNION ALL SELECT *, 's' FROM s)
SELECT day, dist_code, retailer_code, sku, tag, CAST(sum(q) AS BIGINT) AS qty,
       CAST(sum(v) AS DECIMAL(38,2)) AS value
FROM t GROUP BY day, dist_code, retailer_code, sku, tag
"""


# --------------------------------------------------------------------------
# Gross against list value for a business month.
# --------------------------------------------------------------------------

def gross_vs_list(sales: DataFrame, fiscal_days: DataFrame, distributors: DataFrame,
                  sku_master: DataFrame, year: int, month: int) -> DataFrame:
    """Per distributor and product: quantity, list value, gross and discounts, with names."""
    lines = distinct_lines(restrict_to_days(sales, "invoice_date", period_days(fiscal_days, year, month))
                           .select("line_id", "dist_code", "sku", "qty", "list_price", "gross_amount",
                                   "scheme_disc", "db_disc", "cash_disc"))
    lv = F.col("list_price") * F.col("qty")
    agg = (lines.groupBy(norm("dist_code").alias("dist_code"), norm("sku").alias("sku"))
           .agg(F.sum("qty").cast("bigint").alias("qty"),
                total(F.sum(lv)).alias("list_value"),
                total(F.sum("gross_amount")).alias("gross"),
                total(F.sum(F.col("gross_amount") - lv)).alias("gross_minus_list"),
                total(F.sum("scheme_disc")).alias("scheme_disc"),
                total(F.sum("db_disc")).alias("db_disc"),
                total(F.sum("cash_disc")).alias("cash_disc")))
    # Name lookups reduced to one row per normalised code: they cannot multiply rows.
    dn = (distributors.groupBy(norm("dist_code").alias("_dc"))
          .agg(F.min(F.trim("dist_name")).alias("dist_name")))
    sn = F.broadcast(sku_master.groupBy(norm("sku").alias("_sk"))
                     .agg(F.min(F.trim("sku_name")).alias("sku_name")))
    out = (agg.join(dn, agg["dist_code"] == dn["_dc"], "left")
           .join(sn, agg["sku"] == sn["_sk"], "left"))
    return out.select("dist_code", "dist_name", "sku", "sku_name", "qty", "list_value", "gross",
                      "gross_minus_list", "scheme_disc", "db_disc", "cash_disc")


def gross_vs_list_report(spark: SparkSession, base: str, year: int = 2024, month: int = 8) -> DataFrame:
    """Gross against list value report for one business month."""
    return gross_vs_list(load(spark, base, "invoice_lines"), load(spark, base, "fiscal_days"),
                         load(spark, base, "distributors"), load(spark, base, "sku_master"), year, month)


GROSS_VS_LIST_REPORT_SQL = """
WITH l AS (
  SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dc, upper(trim(i.sku)) AS sk, i.qty,
         i.list_price, i.gross_amount, i.scheme_disc, i.db_disc, i.cash_disc
  FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day
  WHERE f.year = 2024 AND f.month = 8),
a AS (
  SELECT dc, sk, CAST(sum(qty) AS BIGINT) AS qty,
         CAST(sum(list_price * qty) AS DECIMAL(38,2)) AS list_value,
         CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gross,
         CAST(sum(gross_amount - list_price * qty) AS DECIMAL(38,2)) AS gross_minus_list,
         CAST(sum(scheme_disc) AS DECIMAL(38,2)) AS scheme_disc,
         CAST(sum(db_disc) AS DECIMAL(38,2)) AS db_disc,
         CAST(sum(cash_disc) AS DECIMAL(38,2)) AS cash_disc
  FROM l GROUP BY dc, sk)
SELECT a.dc AS dist_code, d.dist_name, a.sk AS sku, s.sku_name, qty, list_value, gross,
       gross_minus_list, scheme_disc, db_disc, cash_disc
FROM a
LEFT JOIN (SELECT upper(trim(dist_code)) AS c, min(trim(dist_name)) AS dist_name
           FROM distributors GROUP BY 1) d ON d.c = a.dc
LEFT JOIN (SELECT upper(trim(sku)) AS c, min(trim(sku_name)) AS sku_name
           FROM sku_master GROUP BY 1) s ON s.c = a.sk
"""


# --------------------------------------------------------------------------
# Reach and retailer sets.
# --------------------------------------------------------------------------

def monthly_reach_of(sales: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Distinct retailers, products and lines per distributor and business month."""
    from tradeflow.functions.calendar import with_business_month
    lines = with_business_month(sales.select("line_id", "dist_code", "retailer_code", "sku", "invoice_date"),
                                "invoice_date", fiscal_days)
    return (lines.groupBy(norm("dist_code").alias("dist_code"), "year", "month")
            .agg(F.count_distinct(norm("retailer_code")).alias("retailers"),
                 F.count_distinct(norm("sku")).alias("skus"),
                 F.count_distinct("line_id").alias("lines")))


def monthly_reach(spark: SparkSession, base: str) -> DataFrame:
    """Monthly reach per distributor over the whole calendar."""
    return monthly_reach_of(load(spark, base, "invoice_lines"), load(spark, base, "fiscal_days"))


MONTHLY_REACH_SQL = """
SELECT upper(trim(i.dist_code)) AS dist_code, f.year, f.month,
       count(DISTINCT upper(trim(i.retailer_code))) AS retailers,
       count(DISTINCT upper(trim(i.sku))) AS skus,
       count(DISTINCT i.line_id) AS lines
FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day
GROUP BY 1, 2, 3
"""


def _year_lines(sales: DataFrame, fiscal_days: DataFrame, fiscal_year: str, cols: list[str]) -> DataFrame:
    days = period_days(fiscal_days, fiscal_year=fiscal_year)
    return distinct_lines(restrict_to_days(sales, "invoice_date", days).select("line_id", *cols))


def high_value_retailers_of(sales: DataFrame, fiscal_days: DataFrame, fiscal_year: str,
                            threshold) -> DataFrame:
    """Retailers whose positive-quantity sales in a business year exceed ``threshold``."""
    lines = _year_lines(sales.where(F.col("qty") > 0), fiscal_days, fiscal_year,
                        ["dist_code", "retailer_code", "gross_amount"])
    agg = (lines.groupBy(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"))
           .agg(total(F.sum("gross_amount")).alias("value")))
    return agg.where(F.col("value") > F.lit(threshold).cast("decimal(38,2)"))


def high_value_retailers(spark: SparkSession, base: str, fiscal_year: str = "2024-2025",
                         threshold: str = "500000.00") -> DataFrame:
    """Retailers above a yearly sales threshold (equality does not pass)."""
    return high_value_retailers_of(load(spark, base, "invoice_lines"), load(spark, base, "fiscal_days"),
                                   fiscal_year, threshold)


HIGH_VALUE_RETAILERS_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, i.dist_code, i.retailer_code, i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day
           WHERE f.fiscal_year = '2024-2025' AND i.qty > 0)
SELECT upper(trim(dist_code)) AS dist_code, upper(trim(retailer_code)) AS retailer_code,
       CAST(sum(gross_amount) AS DECIMAL(38,2)) AS value
FROM l GROUP BY 1, 2 HAVING sum(gross_amount) > 500000.00
"""


def retailer_months(sales: DataFrame, fiscal_days: DataFrame, first: tuple[int, int],
                    second: tuple[int, int]) -> DataFrame:
    """Retailers active in either of two business months, with membership flags.

    One scan of both months and one grouping give both sets, so lapsed,
    retained and either-month lists need no set-operation shuffles.
    """
    days = fiscal_days.where(((F.col("year") == first[0]) & (F.col("month") == first[1]))
                             | ((F.col("year") == second[0]) & (F.col("month") == second[1])))
    from tradeflow.functions.calendar import day_bounds
    lo, hi = day_bounds(days)
    cal = F.broadcast(days.select(F.col("day").alias("_d"),
                                  ((F.col("year") == first[0]) & (F.col("month") == first[1])).alias("_a"),
                                  ((F.col("year") == second[0]) & (F.col("month") == second[1])).alias("_b")))
    lines = sales.select("dist_code", "retailer_code", "invoice_date")
    if lo is None:
        lines = lines.where(F.lit(False))
    else:
        lines = lines.where(F.col("invoice_date").between(lo, hi))
    j = lines.join(cal, lines["invoice_date"] == cal["_d"], "inner")
    return (j.groupBy(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"))
            .agg(F.max("_a").alias("in_first"), F.max("_b").alias("in_second")))


def active_retailers_either_month(spark: SparkSession, base: str, first=(2024, 7),
                                  second=(2024, 8)) -> DataFrame:
    """Distinct retailers that bought in either month, flagged per month."""
    return retailer_months(load(spark, base, "invoice_lines"), load(spark, base, "fiscal_days"),
                           tuple(first), tuple(second))


def lapsed_retailers(spark: SparkSession, base: str, first=(2024, 7), second=(2024, 8)) -> DataFrame:
    """Retailers that bought in the first month but not in the next."""
    m = active_retailers_either_month(spark, base, first, second)
    return m.where(F.col("in_first") & ~F.col("in_second")).select("dist_code", "retailer_code")


def retained_retailers(spark: SparkSession, base: str, first=(2024, 7), second=(2024, 8)) -> DataFrame:
    """Retailers that bought in both months."""
    m = active_retailers_either_month(spark, base, first, second)
    return m.where(F.col("in_first") & F.col("in_second")).select("dist_code", "retailer_code")


_MONTH_SETS_SQL = """
WITH a AS (SELECT DISTINCT upper(trim(i.dist_code)) AS dist_code, upper(trim(i.retailer_code)) AS retailer_code
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day
           WHERE f.year = 2024 AND f.month = 7),
b AS (SELECT DISTINCT upper(trim(i.dist_code)) AS dist_code, upper(trim(i.retailer_code)) AS retailer_code
      FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day
      WHERE f.year = 2024 AND f.month = 8)
"""
LAPSED_RETAILERS_SQL = _MONTH_SETS_SQL + "SELECT * FROM a EXCEPT SELECT * FROM b"
RETAINED_RETAILERS_SQL = _MONTH_SETS_SQL + "SELECT * FROM a INTERSECT SELECT * FROM b"
ACTIVE_RETAILERS_EITHER_MONTH_SQL = _MONTH_SETS_SQL + """
SELECT coalesce(a.dist_code, b.dist_code) AS dist_code,
       coalesce(a.retailer_code, b.retailer_code) AS retailer_code,
       a.dist_code IS NOT NULL AS in_first, b.dist_code IS NOT NULL AS in_second
FROM a FULL JOIN b ON a.dist_code = b.dist_code AND a.retailer_code = b.retailer_code
"""


def retailers_without_sales_of(retailers: DataFrame, sales: DataFrame, fiscal_days: DataFrame,
                               fiscal_year: str) -> DataFrame:
    """Retailer master rows with no sales line in the business year."""
    days = period_days(fiscal_days, fiscal_year=fiscal_year)
    active = (restrict_to_days(sales.select("dist_code", "retailer_code", "invoice_date"), "invoice_date", days)
              .select(norm("dist_code").alias("_dc"), norm("retailer_code").alias("_rc")).distinct())
    r = retailers.select("retailer_id", "dist_code", "retailer_code", "retailer_name")
    return r.join(active, (norm(r["dist_code"]) == active["_dc"]) & (norm(r["retailer_code"]) == active["_rc"]),
                  "left_anti")


def retailers_without_sales(spark: SparkSession, base: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Retailer master rows without a sale in the business year."""
    return retailers_without_sales_of(load(spark, base, "retailers"), load(spark, base, "invoice_lines"),
                                      load(spark, base, "fiscal_days"), fiscal_year)


RETAILERS_WITHOUT_SALES_SQL = """
SELECT r.retailer_id, r.dist_code, r.retailer_code, r.retailer_name FROM retailers r
WHERE NOT EXISTS (
  SELECT 1 FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day
  WHERE f.fiscal_year = '2024-2025'
    AND upper(trim(i.dist_code)) = upper(trim(r.dist_code))
    AND upper(trim(i.retailer_code)) = upper(trim(r.retailer_code)))
"""


# --------------------------------------------------------------------------
# Invoice totals, n-th highest and paging.
# --------------------------------------------------------------------------

def invoice_totals(sales: DataFrame) -> DataFrame:
    """Total and first date per invoice ``(normalised dist_code, invoice_no)``."""
    lines = distinct_lines(sales.select("line_id", "dist_code", "invoice_no", "invoice_date", "gross_amount"))
    return (lines.groupBy(norm("dist_code").alias("dist_code"), "invoice_no")
            .agg(F.min("invoice_date").alias("invoice_date"),
                 total(F.sum("gross_amount")).alias("invoice_total")))


def third_highest_invoice(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each distributor's n-th highest distinct invoice total."""
    from tradeflow.operators.ranking import nth_distinct_desc
    totals = invoice_totals(load(spark, base, "invoice_lines"))
    return nth_distinct_desc(totals, ["dist_code"], "invoice_total", n)


THIRD_HIGHEST_INVOICE_SQL = """
WITH l AS (SELECT DISTINCT line_id, upper(trim(dist_code)) AS dist_code, invoice_no, gross_amount
           FROM invoice_lines),
t AS (SELECT DISTINCT dist_code, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS invoice_total
      FROM l GROUP BY dist_code, invoice_no),
r AS (SELECT *, dense_rank() OVER (PARTITION BY dist_code ORDER BY invoice_total DESC) AS dr FROM t)
SELECT dist_code, invoice_total FROM r WHERE dr = 3
"""


def invoice_page(spark: SparkSession, base: str, page: int = 10, size: int = 50) -> DataFrame:
    """One page of invoices sorted by total (descending), then distributor and number."""
    from tradeflow.operators.ranking import paginate
    totals = invoice_totals(load(spark, base, "invoice_lines"))
    order = [F.col("invoice_total").desc(), F.col("dist_code").asc(), F.col("invoice_no").asc()]
    return paginate(totals.select("dist_code", "invoice_no", "invoice_date", "invoice_total"),
                    order, page, size)


INVOICE_PAGE_SQL = """
WITH l AS (SELECT DISTINCT line_id, upper(trim(dist_code)) AS dist_code, invoice_no, invoice_date, gross_amount
           FROM invoice_lines),
t AS (SELECT dist_code, invoice_no, min(invoice_date) AS invoice_date,
             CAST(sum(gross_amount) AS DECIMAL(38,2)) AS invoice_total
      FROM l GROUP BY dist_code, invoice_no),
p AS (SELECT CAST(row_number() OVER (ORDER BY invoice_total DESC, dist_code, invoice_no) AS BIGINT) AS position, *
      FROM t)
SELECT * FROM p WHERE position BETWEEN 451 AND 500
"""


# --------------------------------------------------------------------------
# Best sellers and purchase history.
# --------------------------------------------------------------------------

def top_skus_per_zone(spark: SparkSession, base: str, fiscal_year: str = "2024-2025", k: int = 5) -> DataFrame:
    """The k best-selling products of each zone in a business year, ties kept."""
    from tradeflow.operators.ranking import top_k_per_group
    lines = _year_lines(load(spark, base, "invoice_lines"), load(spark, base, "fiscal_days"), fiscal_year,
                        ["dist_code", "sku", "gross_amount"])
    dist = load(spark, base, "distributors").select(norm("dist_code").alias("_dc"), "zone_code")
    per = (lines.groupBy(norm("dist_code").alias("_dc"), norm("sku").alias("sku"))
           .agg(F.sum("gross_amount").alias("_v")))
    z = (per.join(dist, "_dc", "inner")
         .groupBy("zone_code", "sku").agg(total(F.sum("_v")).alias("value")))
    return top_k_per_group(z, ["zone_code"], [F.col("value").desc()], k, "rank", "rnk")


TOP_SKUS_PER_ZONE_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dc, upper(trim(i.sku)) AS sku, i.gross_amount
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day
           WHERE f.fiscal_year = '2024-2025'),
z AS (SELECT d.zone_code, l.sku, CAST(sum(l.gross_amount) AS DECIMAL(38,2)) AS value
      FROM l JOIN distributors d ON upper(trim(d.dist_code)) = l.dc GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY zone_code ORDER BY value DESC) AS INTEGER) AS rnk FROM z)
SELECT * FROM r WHERE rnk <= 5
"""


def top_skus_per_retailer(spark: SparkSession, base: str, fiscal_year: str = "2024-2025", k: int = 3) -> DataFrame:
    """The k products each retailer bought most of (quantity), ties by sku."""
    from tradeflow.operators.ranking import top_k_per_group
    lines = _year_lines(load(spark, base, "invoice_lines"), load(spark, base, "fiscal_days"), fiscal_year,
                        ["dist_code", "retailer_code", "sku", "qty"])
    per = (lines.groupBy(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"),
                         norm("sku").alias("sku"))
           .agg(F.sum("qty").cast("bigint").alias("qty")))
    top = top_k_per_group(per, ["dist_code", "retailer_code"], [F.col("qty").desc(), F.col("sku").asc()], k)
    return top.select("dist_code", "retailer_code", "pos", "sku", "qty")


TOP_SKUS_PER_RETAILER_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, upper(trim(i.dist_code)) AS dist_code,
                  upper(trim(i.retailer_code)) AS retailer_code, upper(trim(i.sku)) AS sku, i.qty
           FROM invoice_lines i JOIN fiscal_days f ON i.invoice_date = f.day
           WHERE f.fiscal_year = '2024-2025'),
p AS (SELECT dist_code, retailer_code, sku, CAST(sum(qty) AS BIGINT) AS qty FROM l GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dist_code, retailer_code ORDER BY qty DESC, sku) AS INTEGER) AS pos
      FROM p)
SELECT dist_code, retailer_code, pos, sku, qty FROM r WHERE pos <= 3
"""


def retailer_first_last_purchase(spark: SparkSession, base: str) -> DataFrame:
    """First and last purchase of every retailer: dates and products.

    ``min``/``max`` over ``struct(date, line_id, sku)`` pick the first and last
    line as ordinary aggregates, which combine map-side instead of sorting a
    whole retailer in one window task.
    """
    lines = distinct_lines(load(spark, base, "invoice_lines")
                           .select("line_id", "dist_code", "retailer_code", "invoice_date", "sku"))
    key = F.struct("invoice_date", "line_id", "sku")
    agg = (lines.groupBy(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"))
           .agg(F.min(key).alias("_f"), F.max(key).alias("_l"), F.count("*").alias("lines")))
    return agg.select("dist_code", "retailer_code",
                      F.col("_f.invoice_date").alias("first_date"), F.col("_f.sku").alias("first_sku"),
                      F.col("_l.invoice_date").alias("last_date"), F.col("_l.sku").alias("last_sku"),
                      "lines")


RETAILER_FIRST_LAST_PURCHASE_SQL = """
WITH l AS (SELECT DISTINCT line_id, upper(trim(dist_code)) AS dist_code,
                  upper(trim(retailer_code)) AS retailer_code, invoice_date, sku FROM invoice_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY dist_code, retailer_code ORDER BY invoice_date, line_id) AS a,
             row_number() OVER (PARTITION BY dist_code, retailer_code ORDER BY invoice_date DESC, line_id DESC) AS b,
             count(*) OVER (PARTITION BY dist_code, retailer_code) AS n FROM l)
SELECT f.dist_code, f.retailer_code, f.invoice_date AS first_date, f.sku AS first_sku,
       g.invoice_date AS last_date, g.sku AS last_sku, f.n AS lines
FROM r f JOIN r g ON f.dist_code = g.dist_code AND f.retailer_code = g.retailer_code
WHERE f.a = 1 AND g.b = 1
"""


REPORT_FEEDS = ("pending_lines", "invoice_lines")
FEED_TOTALS = """
SELECT invoice_date, count(*) AS lines, sum(qty) AS qty, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS value
FROM (SELECT DISTINCT line_id, invoice_date, qty, gross_amount FROM IDENTIFIER(:feed)
      WHERE upper(trim(dist_code)) = upper(trim(:dist_code)) AND invoice_date BETWEEN :from_date AND :to_date)
GROUP BY invoice_date
"""


def distributor_feed_report(spark: SparkSession, base: str, feed: str = "pending_lines", dist_code: str = "10000000",
                            from_date="2024-04-01", to_date="2025-03-29") -> DataFrame:
    """Daily totals of one distributor from the feed that the caller names.

    The statement is fixed; name and values are bound to it, so whatever text
    they hold is compared and never read as SQL.  Other feeds are refused.
    """
    if feed not in REPORT_FEEDS:
        raise ValueError(f"unknown feed {feed!r}; one of {', '.join(REPORT_FEEDS)} is meant")
    view = f"{feed}_{uuid.uuid4().hex}"
    load(spark, base, feed).createOrReplaceTempView(view)
    try:
        return spark.sql(FEED_TOTALS, args={"feed": view, "dist_code": dist_code, "from_date": calendar.to_date(from_date),
                                            "to_date": calendar.to_date(to_date)})
    finally:
        spark.catalog.dropTempView(view)


DISTRIBUTOR_FEED_REPORT_SQL = """
SELECT invoice_date, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS value
FROM (SELECT DISTINCT line_id, invoice_date, qty, gross_amount FROM pending_lines
      WHERE upper(trim(dist_code)) = '10000000' AND invoice_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-29')
GROUP BY invoice_date
"""
