"""Distributor stock: latest counts, positions, month-end valuation, changes and the request fold.

A stock *count instant* is one ``(distributor, product, counted_at)``; its
quantity is the sum over the rows counted at that instant (one per batch).
A *position* of a pair is its latest instant under a cut-off.  Instants
and positions are aggregates (combined map-side), never whole-pair windows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.calendar import day_number, end_of_day, to_timestamp
from tradeflow.functions.codes import norm, round_half_away, total
from tradeflow.operators.latest import latest_per_key, position_at
from tradeflow.sources.tables import load


def _counts(spark, base) -> DataFrame:
    c = load(spark, base, "stock_counts")
    return c.select(norm("dist_code").alias("dist_code"), norm("sku").alias("sku"), "counted_at", "batch_no", "qty")


def latest_stock_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every count row at each pair's latest count time (ties and repeats kept)."""
    c = load(spark, base, "stock_counts")
    return latest_per_key(c, ["dist_code", "sku"], "counted_at").select(
        "dist_code", "sku", "counted_at", "batch_no", "qty")


LATEST_STOCK_COUNTS_SQL = """
SELECT dist_code, sku, counted_at, batch_no, qty FROM stock_counts s
WHERE counted_at = (SELECT max(counted_at) FROM stock_counts t WHERE t.dist_code = s.dist_code AND t.sku = s.sku)
"""


def count_instants(counts: DataFrame, qty_nulls_as_zero: bool = True) -> DataFrame:
    """One row per normalised pair and count time with the summed quantity."""
    q = F.coalesce(F.col("qty"), F.lit(0)) if qty_nulls_as_zero else F.col("qty")
    return (counts.groupBy(norm("dist_code").alias("dist_code"), norm("sku").alias("sku"), "counted_at")
            .agg(F.sum(q).cast("bigint").alias("qty")))


def pending_line_stock_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each undelivered bill line with the distributor's last count of the product by its date."""
    from tradeflow.operators.asof import asof_join
    from tradeflow.operators.lines import distinct_lines
    lines = distinct_lines(load(spark, base, "pending_lines").select("line_id", "dist_code", "sku", "invoice_date"))
    lines = lines.select("line_id", norm("dist_code").alias("dist_code"), norm("sku").alias("sku"), "invoice_date",
                         end_of_day(F.col("invoice_date")).alias("_cut"))
    inst = count_instants(load(spark, base, "stock_counts")).select(
        "dist_code", "sku", "counted_at", F.col("counted_at").alias("count_at"), F.col("qty").alias("stock_qty"))
    out = asof_join(lines, inst, ["dist_code", "sku"], "_cut", "counted_at", ["count_at", "stock_qty"],
                    bucket=day_number)
    return out.select("line_id", "dist_code", "sku", "invoice_date", "count_at", "stock_qty")


PENDING_LINE_STOCK_ASOF_SQL = """
WITH l AS (SELECT DISTINCT line_id, upper(trim(dist_code)) AS dc, upper(trim(sku)) AS sk, invoice_date FROM pending_lines),
i AS (SELECT upper(trim(dist_code)) AS dc, upper(trim(sku)) AS sk, counted_at, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS q
      FROM stock_counts GROUP BY 1, 2, 3),
m AS (SELECT l.line_id, max(i.counted_at) AS count_at FROM l JOIN i ON i.dc = l.dc AND i.sk = l.sk
      AND i.counted_at < CAST(l.invoice_date + 1 AS TIMESTAMP) GROUP BY l.line_id)
SELECT l.line_id, l.dc AS dist_code, l.sk AS sku, l.invoice_date, m.count_at, i.q AS stock_qty
FROM l LEFT JOIN m ON m.line_id = l.line_id
LEFT JOIN i ON i.dc = l.dc AND i.sk = l.sk AND i.counted_at = m.count_at
"""


def positions(counts: DataFrame, lower=None, upper=None) -> DataFrame:
    """Position per normalised pair over counts with ``lower <= counted_at < upper``."""
    c = counts
    if lower is not None:
        c = c.where(F.col("counted_at") >= F.lit(to_timestamp(lower)))
    if upper is not None:
        c = c.where(F.col("counted_at") < F.lit(to_timestamp(upper)))
    c = c.select(norm("dist_code").alias("dist_code"), norm("sku").alias("sku"), "counted_at", "qty")
    return position_at(c, ["dist_code", "sku"], "counted_at", "qty")


def closing_stock_of(counts: DataFrame, order_map: DataFrame, as_of) -> DataFrame:
    """Stock per distributor and ordering product at the latest count of each mapped product.

    ``order_map`` holds ``(_map_sku, _order_sku)`` pairs (bounded by the
    product list, so it is broadcast).
    """
    c = counts.where(F.col("counted_at") <= F.lit(to_timestamp(as_of)))
    c = c.select(norm("dist_code").alias("dist_code"), norm("sku").alias("sku"), "counted_at", "qty")
    pos = position_at(c, ["dist_code", "sku"], "counted_at", "qty")
    m = F.broadcast(order_map)
    j = pos.join(m, pos["sku"] == m["_map_sku"])
    return (j.groupBy("dist_code", F.col("_order_sku").alias("sku"))
            .agg(F.sum("qty").cast("bigint").alias("closing_qty")))


def closing_stock_position(spark: SparkSession, base: str,
                           as_of="2025-03-26 23:59:59.999999") -> DataFrame:
    """Current stock per distributor and ordering product, rolled up from mapped products."""
    from tradeflow.plans.replenishment import canonical_sku_map
    return closing_stock_of(load(spark, base, "stock_counts"),
                            canonical_sku_map(load(spark, base, "sku_master")), as_of)


def stock_valuation(counts: DataFrame, sku_master: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Month-end closing stock per pair for every business month, valued at list and retailer price.

    Each count instant is placed in the first business month whose last day
    is on or after it (months come from the bounded calendar as a literal
    list of month ends).  The latest instant of a pair in each month is
    carried forward to later months without counts by a window over at most
    one row per pair and month.
    """
    months = (fiscal_days.groupBy("year", "month").agg(F.max("day").alias("last_day"))
              .orderBy("last_day").collect())
    if not months:
        return counts.sparkSession.createDataFrame([], "year int, month int, dist_code string, sku string, "
                                                        "closing_qty bigint, list_value decimal(38,2), "
                                                        "retailer_value decimal(38,2)")
    ends = F.array(*[F.lit(m["last_day"]) for m in months])
    n = len(months)
    inst = count_instants(counts, qty_nulls_as_zero=False)
    d = F.to_date("counted_at")
    inst = inst.withColumn("_idx", F.size(F.filter(ends, lambda e: e < d))).where(F.col("_idx") < n)
    per_month = (inst.groupBy("dist_code", "sku", "_idx")
                 .agg(F.max_by(F.struct(F.col("qty").alias("q")), "counted_at").alias("_last")))
    first = per_month.groupBy("dist_code", "sku").agg(F.min("_idx").alias("_first"))
    grid = first.select("dist_code", "sku", F.explode(F.sequence(F.col("_first"), F.lit(n - 1))).alias("_idx"))
    g = grid.join(per_month, ["dist_code", "sku", "_idx"], "left")
    w = Window.partitionBy("dist_code", "sku").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("closing_qty", F.last("_last", ignorenulls=True).over(w).getField("q"))
    g = g.where(F.col("closing_qty").isNotNull() & (F.col("closing_qty") != 0))
    cal = F.broadcast(counts.sparkSession.createDataFrame(
        [(i, m["year"], m["month"]) for i, m in enumerate(months)], "_idx int, year int, month int"))
    prices = F.broadcast(sku_master.groupBy(norm("sku").alias("sku"))
                         .agg(F.max("list_price").alias("_lp"), F.max("retailer_price").alias("_rp")))
    j = g.join(cal, "_idx").join(prices, "sku", "left")

    def value(p):
        return total(round_half_away(F.col("closing_qty") * F.coalesce(F.col(p), F.lit(0)), 2))
    return j.select("year", "month", "dist_code", "sku", "closing_qty", value("_lp").alias("list_value"),
                    value("_rp").alias("retailer_value"))


def stock_valuation_report(spark: SparkSession, base: str) -> DataFrame:
    """Month-end closing stock valuation for every business month."""
    return stock_valuation(load(spark, base, "stock_counts"), load(spark, base, "sku_master"),
                           load(spark, base, "fiscal_days"))


STOCK_VALUATION_REPORT_SQL = """
WITH m AS (SELECT year, month, max(day) AS last_day FROM fiscal_days GROUP BY 1, 2),
i AS (SELECT upper(trim(dist_code)) AS dc, upper(trim(sku)) AS sk, counted_at, CAST(sum(qty) AS BIGINT) AS q
      FROM stock_counts GROUP BY 1, 2, 3),
l AS (SELECT m.year, m.month, i.dc, i.sk, max(i.counted_at) AS ts FROM m JOIN i
      ON i.counted_at < CAST(m.last_day + 1 AS TIMESTAMP) GROUP BY 1, 2, 3, 4),
c AS (SELECT l.year, l.month, l.dc, l.sk, i.q FROM l JOIN i ON i.dc = l.dc AND i.sk = l.sk AND i.counted_at = l.ts),
p AS (SELECT upper(trim(sku)) AS sk, max(list_price) AS lp, max(retailer_price) AS rp FROM sku_master GROUP BY 1)
SELECT c.year, c.month, c.dc AS dist_code, c.sk AS sku, c.q AS closing_qty,
       CAST(round(c.q * coalesce(p.lp, 0), 2) AS DECIMAL(38,2)) AS list_value,
       CAST(round(c.q * coalesce(p.rp, 0), 2) AS DECIMAL(38,2)) AS retailer_value
FROM c LEFT JOIN p ON p.sk = c.sk WHERE c.q IS NOT NULL AND c.q <> 0
"""


POSITION_CUTS = ("2024-06-30 00:00:00", "2024-08-01 00:00:00")


def stock_position_merge(spark: SparkSession, base: str, cut=POSITION_CUTS[0], upper=POSITION_CUTS[1]) -> DataFrame:
    """Upsert the newest count positions into the stock position table (a new version)."""
    from tradeflow.operators.changes import merge_upsert
    from tradeflow.session import new_run_id
    from tradeflow.sources.sinks import write_version
    counts = load(spark, base, "stock_counts")
    run_id = new_run_id()
    _, target = write_version(positions(counts, upper=cut), spark, "stock_position_before", run_id=run_id)
    source = positions(counts, lower=cut, upper=upper)
    merged = merge_upsert(target, source, ["dist_code", "sku"], ["counted_at", "qty"])
    _, back = write_version(merged, spark, "stock_position", run_id=run_id)
    return back.select("dist_code", "sku", "counted_at", "qty", "action")


def uploaded_stock_of(uploads: DataFrame, unit_ratios: DataFrame, order_map: DataFrame) -> DataFrame:
    """Closing and in-transit pieces per distributor and ordering product, from uploads no order has used.

    One upload counts per distributor and product: one in pieces before other
    units, then the latest, then the highest id.  Units without a ratio to
    pieces count as nothing.  Ratios and the ordering map are fixed in size.
    """
    uom = F.upper(F.trim("uom"))
    key = F.struct(F.coalesce(uom == "PC", F.lit(False)).alias("pieces"), "uploaded_at", "upload_id")
    best = (uploads.where(F.upper(F.trim("processed")) == "N")
            .groupBy(norm("dist_code").alias("dist_code"), norm("sku").alias("_sku"))
            .agg(F.max_by(F.struct(uom.alias("uom"), "closing_qty", "transit_qty"), key).alias("u"))
            .select("dist_code", "_sku", "u.*"))
    ratios = (unit_ratios.where(norm("to_uom") == "PC").groupBy(norm("sku").alias("_sku"), norm("from_uom").alias("uom"))
              .agg(F.min("ratio").alias("ratio")))
    ratio = F.when(F.col("uom") == "PC", F.lit(1)).otherwise(F.coalesce("ratio", F.lit(0)))
    mapped = best.join(F.broadcast(ratios), ["_sku", "uom"], "left").join(
        F.broadcast(order_map.withColumn("_sku", norm("_map_sku"))), "_sku")
    return mapped.groupBy("dist_code", norm("_order_sku").alias("sku")).agg(
        *(F.sum((F.coalesce(c, F.lit(0)) * ratio).cast("bigint")).alias(c) for c in ("closing_qty", "transit_qty")))


def uploaded_stock_position(spark: SparkSession, base: str) -> DataFrame:
    """Stock that distributors uploaded for their next order, in pieces per ordering product."""
    from tradeflow.plans.replenishment import canonical_sku_map
    return uploaded_stock_of(load(spark, base, "stock_uploads"), load(spark, base, "unit_ratios"),
                             canonical_sku_map(load(spark, base, "sku_master")))


_POSITION_SQL = """
SELECT dc AS dist_code, sk AS sku, counted_at, q AS qty FROM (
  SELECT *, max(counted_at) OVER (PARTITION BY dc, sk) AS mx FROM (
    SELECT upper(trim(dist_code)) AS dc, upper(trim(sku)) AS sk, counted_at,
           CAST(sum(coalesce(qty, 0)) AS BIGINT) AS q
    FROM stock_counts WHERE {cond} GROUP BY 1, 2, 3) a) b
WHERE counted_at = mx
"""
_T_POS = _POSITION_SQL.format(cond="counted_at < TIMESTAMP '2024-06-30 00:00:00'")
_S_POS = _POSITION_SQL.format(cond="counted_at >= TIMESTAMP '2024-06-30 00:00:00' "
                                   "AND counted_at < TIMESTAMP '2024-08-01 00:00:00'")
_A_POS = _POSITION_SQL.format(cond="counted_at < TIMESTAMP '2024-08-01 00:00:00'")

STOCK_POSITION_MERGE_SQL = f"""
WITH t AS ({_T_POS}), s AS ({_S_POS})
SELECT coalesce(s.dist_code, t.dist_code) AS dist_code, coalesce(s.sku, t.sku) AS sku,
       CASE WHEN s.sku IS NOT NULL THEN s.counted_at ELSE t.counted_at END AS counted_at,
       CASE WHEN s.sku IS NOT NULL THEN s.qty ELSE t.qty END AS qty,
       CASE WHEN s.sku IS NOT NULL AND t.sku IS NOT NULL THEN 'updated' WHEN s.sku IS NOT NULL THEN 'inserted'
            ELSE 'kept' END AS action
FROM t FULL JOIN s ON s.dist_code = t.dist_code AND s.sku = t.sku
"""


def stock_changes(counts: DataFrame, before_t, after_t) -> DataFrame:
    """Inserted, updated and deleted positions between two as-of times (zero positions are none)."""
    from tradeflow.operators.changes import change_set
    b = positions(counts, upper=before_t).where(F.col("qty") != 0)
    a = positions(counts, upper=after_t).where(F.col("qty") != 0)
    return change_set(b, a, ["dist_code", "sku"], ["counted_at", "qty"])


def _batch(before_t, after_t) -> dict[str, str]:
    """Partition of one batch of changes: its as-of times, as digits."""
    return {k: re.sub(r"\D", "", str(t)) for k, t in (("before", before_t), ("after", after_t))}


def stock_change_set(spark: SparkSession, base: str, before_t=POSITION_CUTS[0], after_t=POSITION_CUTS[1],
                     forbid_delete: bool = False) -> DataFrame:
    """Stock position changes between two as-of times, with before and after images.

    Before-images of updated and deleted positions are appended to the
    history table, in a partition of their own that a rerun replaces.
    With ``forbid_delete`` the batch is refused, before
    anything is written, when it contains a deletion.
    """
    from tradeflow.session import work_root
    from tradeflow.sources.sinks import for_source, replace_partition
    work_root(spark)
    ch = stock_changes(load(spark, base, "stock_counts"), before_t, after_t).checkpoint()
    if forbid_delete and ch.where(F.col("op") == "D").limit(1).count() > 0:
        raise ValueError("change batch contains deletions and deletions are forbidden")
    hist = ch.where(F.col("op").isin("U", "D")).select(
        "dist_code", "sku", "op", F.col("before_counted_at").alias("counted_at"), F.col("before_qty").alias("qty"))
    replace_partition(hist, spark, for_source("stock_position_history", base), _batch(before_t, after_t))
    return ch.select("dist_code", "sku", "op", "before_counted_at", "before_qty", "after_counted_at", "after_qty")


STOCK_CHANGE_SET_SQL = f"""
WITH b AS (SELECT * FROM ({_T_POS}) x WHERE qty <> 0), a AS (SELECT * FROM ({_A_POS}) y WHERE qty <> 0)
SELECT coalesce(a.dist_code, b.dist_code) AS dist_code, coalesce(a.sku, b.sku) AS sku,
       CASE WHEN a.sku IS NULL THEN 'D' WHEN b.sku IS NULL THEN 'I' ELSE 'U' END AS op,
       b.counted_at AS before_counted_at, b.qty AS before_qty, a.counted_at AS after_counted_at, a.qty AS after_qty
FROM b FULL JOIN a ON a.dist_code = b.dist_code AND a.sku = b.sku
WHERE a.sku IS NULL OR b.sku IS NULL OR a.qty <> b.qty OR a.counted_at <> b.counted_at
"""


def stock_change_audit(spark: SparkSession, base: str, before_t=POSITION_CUTS[0],
                       after_t=POSITION_CUTS[1]) -> DataFrame:
    """One audit message per changed column and per inserted or deleted position, kept per batch."""
    from tradeflow.operators.changes import column_audit
    from tradeflow.session import work_root
    from tradeflow.sources.sinks import for_source, replace_partition
    work_root(spark)
    ch = stock_changes(load(spark, base, "stock_counts"), before_t, after_t)
    fmt = {"qty": "CAST({} AS BIGINT)", "counted_at": "date_format({}, 'yyyy-MM-dd HH:mm:ss')"}
    audit = column_audit(ch, ["dist_code", "sku"], fmt,
                         F.concat(F.col("dist_code"), F.lit("/"), F.col("sku"))).checkpoint()
    replace_partition(audit, spark, for_source("stock_audit", base), _batch(before_t, after_t))
    return audit


STOCK_CHANGE_AUDIT_SQL = f"""
WITH c AS ({STOCK_CHANGE_SET_SQL}),
u AS (
  SELECT dist_code, sku, op, 'counted_at' AS column_name, strftime(before_counted_at, '%Y-%m-%d %H:%M:%S') AS old_value,
         strftime(after_counted_at, '%Y-%m-%d %H:%M:%S') AS new_value
  FROM c WHERE op = 'U' AND before_counted_at IS DISTINCT FROM after_counted_at
  UNION ALL
  SELECT dist_code, sku, op, 'qty', CAST(before_qty AS VARCHAR), CAST(after_qty AS VARCHAR)
  FROM c WHERE op = 'U' AND before_qty IS DISTINCT FROM after_qty
  UNION ALL
  SELECT dist_code, sku, op, NULL, NULL, NULL FROM c WHERE op IN ('I', 'D'))
SELECT dist_code, sku, op, column_name, old_value, new_value,
       CASE op WHEN 'I' THEN dist_code || '/' || sku || ': inserted' WHEN 'D' THEN dist_code || '/' || sku || ': deleted'
            ELSE dist_code || '/' || sku || ': ' || column_name || ' changed from ' || old_value || ' to ' || new_value
       END AS message
FROM u
"""


FOLD_START = "2024-08-01 00:00:00"


def opening_stock(counts: DataFrame, start) -> DataFrame:
    """Per pair: sum at the greatest count time before ``start`` (``opening``)."""
    return positions(counts, upper=start).select("dist_code", "sku", F.col("qty").alias("opening"))


def stock_requests(pending: DataFrame, start) -> DataFrame:
    """Distinct undelivered lines loaded from ``start`` with a positive quantity."""
    from tradeflow.operators.lines import distinct_lines
    p = pending.where((F.col("created_at") >= F.lit(to_timestamp(start))) & (F.col("qty") > 0))
    return distinct_lines(p.select("line_id", norm("dist_code").alias("dist_code"), norm("sku").alias("sku"),
                                   "qty", "created_at"))


def stock_request_fold(spark: SparkSession, base: str, start=FOLD_START) -> DataFrame:
    """Accept or reject undelivered bills in load order against distributor stock."""
    from tradeflow.operators.fold import fold_requests
    req = stock_requests(load(spark, base, "pending_lines"), start)
    opening = opening_stock(load(spark, base, "stock_counts"), start)
    r = req.join(opening, ["dist_code", "sku"], "left").withColumn("opening", F.coalesce("opening", F.lit(0)))
    return fold_requests(r)

