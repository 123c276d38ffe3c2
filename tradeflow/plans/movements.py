"""Goods on the move: shipments under way, counts that don't add up, and what sells per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.calendar import to_date
from tradeflow.functions.codes import norm, round_half_away
from tradeflow.functions.units import billing_pieces, with_piece_ratio
from tradeflow.operators.joins import interval_join
from tradeflow.operators.lines import distinct_lines
from tradeflow.plans.key_accounts import PIECES_SQL
from tradeflow.plans.replenishment import CANONICAL_SKU_SQL, canonical_skus
from tradeflow.sources import sinks
from tradeflow.sources.tables import load

PAIR = ["dist_code", "sku"]


def codes(df: DataFrame, *columns) -> DataFrame:
    """Distributor and product codes as they compare, and ``columns``."""
    return df.select(norm("dist_code").alias("dist_code"), norm("sku").alias("sku"), *columns)


def awaiting_shipment(bills: DataFrame, shipments: DataFrame, days: int = 10) -> DataFrame:
    """Bill lines of a day on which a shipment of their product to their distributor was under way.

    A shipment is under way from its day to the ``days``-th day after it.
    Shipments of one day are added up before they are matched.
    """
    sent = (codes(shipments.where("account_code IS NULL"), "line_id", F.col("invoice_date").alias("sent")).distinct()
            .groupBy(*PAIR, "sent").agg(F.count("*").alias("shipments")).withColumn("arrival", F.date_add("sent", days)))
    lines = distinct_lines(codes(bills, "line_id", "invoice_date"))
    return (interval_join(lines, sent, PAIR, "invoice_date", "sent", "arrival", width=days + 1)
            .groupBy("line_id", *PAIR, "invoice_date")
            .agg(F.sum("shipments").alias("shipments"), F.min("arrival").alias("first_arrival")))


def bills_awaiting_shipment(spark: SparkSession, base: str) -> DataFrame:
    """Undelivered bill lines raised while the maker had the same product on its way to the distributor."""
    return awaiting_shipment(load(spark, base, "pending_lines"), load(spark, base, "company_invoices"))


BILLS_AWAITING_SHIPMENT_SQL = """
WITH s AS (SELECT DISTINCT line_id, upper(trim(dist_code)) AS dist_code, upper(trim(sku)) AS sku, invoice_date AS sent
           FROM company_invoices WHERE account_code IS NULL),
b AS (SELECT DISTINCT line_id, upper(trim(dist_code)) AS dist_code, upper(trim(sku)) AS sku, invoice_date FROM pending_lines)
SELECT b.line_id, b.dist_code, b.sku, b.invoice_date, count(*) AS shipments,
       CAST(min(s.sent + INTERVAL 10 DAY) AS DATE) AS first_arrival
FROM b JOIN s ON s.dist_code = b.dist_code AND s.sku = b.sku AND b.invoice_date BETWEEN s.sent AND s.sent + INTERVAL 10 DAY
GROUP BY ALL
"""


def count_variances(counts: DataFrame, bills: DataFrame, unit_ratios: DataFrame, sales: DataFrame,
                    returns: DataFrame) -> DataFrame:
    """Each stock count beside the one before it and what moved in between.

    Movements are first added up per day; running totals of a pair's days
    then give what lies between two counts as a difference, so no movement
    is matched with more than one row.
    """
    receipt = F.trim("receipt_no")
    billed = distinct_lines(bills.where(F.col("account_code").isNull() & (receipt != "") & ~receipt.isin("0", "NA"))
                            .select("line_id", *PAIR, "invoice_date", "qty", norm("uom").alias("_uom")))
    moves = {
        "received": with_piece_ratio(billed, unit_ratios).withColumn(
            "moved", billing_pieces(F.col("qty"), F.col("_uom"), F.col("_ratio"))).withColumnRenamed("invoice_date", "day"),
        "returned": distinct_lines(returns.select("line_id", *PAIR, F.col("return_date").alias("day"),
                                                  F.col("saleable_qty").alias("moved"))),
        "sold": distinct_lines(sales.select("line_id", *PAIR, F.col("invoice_date").alias("day"), F.col("qty").alias("moved"))),
    }
    counted = codes(counts, "counted_at", "qty").groupBy(*PAIR, "counted_at").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).alias("counted_qty")).withColumn("day", F.to_date("counted_at"))
    rows = counted
    for kind, df in moves.items():
        daily = codes(df, "day", "moved").groupBy(*PAIR, "day").agg(F.sum("moved").cast("bigint").alias(kind))
        rows = rows.unionByName(daily, allowMissingColumns=True)
    so_far = Window.partitionBy(*PAIR).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*PAIR).orderBy("counted_at")
    totals = rows.withColumns({k: F.coalesce(F.sum(k).over(so_far), F.lit(0)) for k in moves}).where("counted_at IS NOT NULL")
    between = totals.withColumns({k: F.col(k) - F.lag(k).over(before) for k in moves}
                                 | {"previous_qty": F.lag("counted_qty").over(before)})
    expected = F.col("previous_qty") + F.col("received") + F.col("returned") - F.col("sold")
    return between.where("previous_qty IS NOT NULL").select(
        *PAIR, "counted_at", "previous_qty", *moves, "counted_qty", (F.col("counted_qty") - expected).alias("variance"))


def stock_count_variance(spark: SparkSession, base: str) -> DataFrame:
    """Stock counts against the previous count plus receipts and returns minus sales."""
    return count_variances(*(load(spark, base, t) for t in (
        "stock_counts", "company_invoices", "unit_ratios", "invoice_lines", "return_lines")))


STOCK_COUNT_VARIANCE_SQL = "WITH " + PIECES_SQL + """,
c AS (SELECT upper(trim(dist_code)) AS dist_code, upper(trim(sku)) AS sku, counted_at,
             CAST(coalesce(sum(qty), 0) AS BIGINT) AS counted_qty FROM stock_counts GROUP BY 1, 2, 3),
k AS (SELECT *, lag(counted_qty) OVER w AS previous_qty, lag(counted_at) OVER w AS previous_at
      FROM c WINDOW w AS (PARTITION BY dist_code, sku ORDER BY counted_at)),
m AS (SELECT DISTINCT 'r' AS kind, line_id, upper(trim(dist_code)) AS d, upper(trim(sku)) AS s, invoice_date AS day, pieces AS n
      FROM p WHERE account_code IS NULL AND trim(receipt_no) NOT IN ('', '0', 'NA')
      UNION ALL SELECT DISTINCT 'b', line_id, upper(trim(dist_code)), upper(trim(sku)), return_date, saleable_qty FROM return_lines
      UNION ALL SELECT DISTINCT 's', line_id, upper(trim(dist_code)), upper(trim(sku)), invoice_date, qty FROM invoice_lines),
v AS (SELECT k.dist_code, k.sku, k.counted_at, k.previous_qty,
             CAST(coalesce(sum(n) FILTER (kind = 'r'), 0) AS BIGINT) AS received,
             CAST(coalesce(sum(n) FILTER (kind = 'b'), 0) AS BIGINT) AS returned,
             CAST(coalesce(sum(n) FILTER (kind = 's'), 0) AS BIGINT) AS sold, k.counted_qty
      FROM k LEFT JOIN m ON m.d = k.dist_code AND m.s = k.sku AND m.day > CAST(k.previous_at AS DATE)
                        AND m.day <= CAST(k.counted_at AS DATE)
      WHERE k.previous_at IS NOT NULL GROUP BY ALL)
SELECT *, counted_qty - (previous_qty + received + returned - sold) AS variance FROM v
"""


def average_demand(sales: DataFrame, sku_master: DataFrame, as_of, days: int = 91) -> DataFrame:
    """Average daily pieces per distributor and ordering product over the ``days`` up to ``as_of``, where any were sold."""
    last = to_date(as_of)
    lines = sales.where(F.col("invoice_date").between(F.lit(last - dt.timedelta(days - 1)), F.lit(last)))
    sold = distinct_lines(codes(lines, "line_id", "qty")).groupBy(*PAIR).agg(F.sum("qty").alias("qty"))
    ordered = canonical_skus(sku_master).select(norm("sku").alias("sku"), norm("order_sku").alias("order_sku")).distinct()
    return (sold.join(F.broadcast(ordered), "sku")  # the product list is fixed in size
            .groupBy("dist_code", F.col("order_sku").alias("sku")).agg(F.sum("qty").alias("qty")).where("qty > 0")
            .select(*PAIR, round_half_away(F.col("qty").cast("decimal(38,6)") / days, 0).cast("bigint").alias("avg_daily")))


def demand_run_build(spark: SparkSession, base: str, as_of="2025-03-29") -> DataFrame:
    """The next forecast run, from the sales of the last 13 business weeks.

    The run gets the number after the greatest landed one and is stored as
    its own partition of ``demand_runs``; building it again replaces it.
    Returns the stored run.
    """
    last = load(spark, base, "demand_runs").agg(F.max("run_no")).first()[0] or 0
    run = average_demand(load(spark, base, "invoice_lines"), load(spark, base, "sku_master"), as_of)
    stored = sinks.replace_partition(run, spark, sinks.for_source("demand_runs", base), {"run_no": last + 1})
    return stored.select(F.lit(last + 1).cast("bigint").alias("run_no"), *PAIR, "avg_daily")


DEMAND_RUN_BUILD_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, upper(trim(dist_code)) AS dist_code, upper(trim(sku)) AS sku, qty FROM invoice_lines
           WHERE invoice_date BETWEEN DATE '2024-12-29' AND DATE '2025-03-29'),
o AS (SELECT DISTINCT upper(trim(sku)) AS sku, upper(trim(order_sku)) AS order_sku FROM ({CANONICAL_SKU_SQL}))
SELECT (SELECT CAST(coalesce(max(run_no), 0) + 1 AS BIGINT) FROM demand_runs) AS run_no, l.dist_code, o.order_sku AS sku,
       CAST(round(CAST(sum(qty) AS DECIMAL(18,6)) / 91, 0) AS BIGINT) AS avg_daily
FROM l JOIN o ON o.sku = l.sku GROUP BY l.dist_code, o.order_sku HAVING sum(qty) > 0
"""
