"""Data-quality checks on the landed feeds.

Each check returns the offending rows (or one summary row) and, where the
job keeps them, writes them to a quarantine or audit table.  Checks are
set-based joins and aggregates -- never row loops -- and every lookup table
is reduced to distinct keys before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.codes import is_yes, norm
from tradeflow.operators.lines import distinct_lines, distinct_whole_lines, union_tagged
from tradeflow.sources.tables import load

FEEDS = {"sales": "invoice_lines", "undelivered": "pending_lines", "returns": "return_lines"}


def _doc_cols(name: str) -> tuple[str, str]:
    return ("return_ref", "return_date") if name == "return_lines" else ("invoice_no", "invoice_date")


def repeated_line_ids(spark: SparkSession, base: str) -> DataFrame:
    """Line ids that occur on more than one row of a feed, with their row count."""
    frames = {src: load(spark, base, t).groupBy("line_id").agg(F.count("*").alias("copies"))
              .where(F.col("copies") > 1) for src, t in FEEDS.items()}
    return union_tagged(frames).select("source", "line_id", "copies")


REPEATED_LINE_IDS_SQL = """
SELECT 'sales' AS source, line_id, count(*) AS copies FROM invoice_lines GROUP BY line_id HAVING count(*) > 1
UNION ALL SELECT 'undelivered', line_id, count(*) FROM pending_lines GROUP BY line_id HAVING count(*) > 1
UNION ALL SELECT 'returns', line_id, count(*) FROM return_lines GROUP BY line_id HAVING count(*) > 1
"""


def line_retailer_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines whose retailer is not in the retailer master of their distributor."""
    r = load(spark, base, "retailers").select(norm("dist_code").alias("_dc"),
                                              norm("retailer_code").alias("_rc")).distinct()
    frames = {}
    for src, t in FEEDS.items():
        lines = load(spark, base, t).select("line_id", "dist_code", "retailer_code")
        frames[src] = distinct_lines(lines.join(r, (norm(lines["dist_code"]) == r["_dc"])
                                                & (norm(lines["retailer_code"]) == r["_rc"]), "left_anti"))
    return union_tagged(frames)


LINE_RETAILER_ORPHANS_SQL = """
WITH r AS (SELECT DISTINCT upper(trim(dist_code)) AS dc, upper(trim(retailer_code)) AS rc FROM retailers)
SELECT DISTINCT 'sales' AS source, line_id, dist_code, retailer_code FROM invoice_lines l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.dc = upper(trim(l.dist_code)) AND r.rc = upper(trim(l.retailer_code)))
UNION ALL
SELECT DISTINCT 'undelivered', line_id, dist_code, retailer_code FROM pending_lines l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.dc = upper(trim(l.dist_code)) AND r.rc = upper(trim(l.retailer_code)))
UNION ALL
SELECT DISTINCT 'returns', line_id, dist_code, retailer_code FROM return_lines l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.dc = upper(trim(l.dist_code)) AND r.rc = upper(trim(l.retailer_code)))
"""


def line_sku_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Product codes the product master does not know, per feed, with line counts and dates."""
    known = F.broadcast(load(spark, base, "sku_master").select(norm("sku").alias("_sk")).distinct())
    tables = dict(FEEDS, billing="company_invoices")
    frames = {}
    for src, t in tables.items():
        date_col = _doc_cols(t)[1]
        lines = load(spark, base, t).select("line_id", norm("sku").alias("sku"), F.col(date_col).alias("_d"))
        orphans = lines.join(known, lines["sku"] == known["_sk"], "left_anti")
        frames[src] = (orphans.groupBy("sku")
                       .agg(F.count_distinct("line_id").alias("lines"), F.min("_d").alias("first_date"),
                            F.max("_d").alias("last_date")))
    return union_tagged(frames)


LINE_SKU_ORPHANS_SQL = """
WITH k AS (SELECT DISTINCT upper(trim(sku)) AS s FROM sku_master),
u AS (SELECT 'sales' AS source, line_id, upper(trim(sku)) AS sku, invoice_date AS d FROM invoice_lines
      UNION ALL SELECT 'undelivered', line_id, upper(trim(sku)), invoice_date FROM pending_lines
      UNION ALL SELECT 'returns', line_id, upper(trim(sku)), return_date FROM return_lines
      UNION ALL SELECT 'billing', line_id, upper(trim(sku)), invoice_date FROM company_invoices)
SELECT source, sku, count(DISTINCT line_id) AS lines, min(d) AS first_date, max(d) AS last_date
FROM u WHERE sku NOT IN (SELECT s FROM k) OR sku IS NULL GROUP BY source, sku
"""


def zero_net_rate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines whose net rate is missing or zero, tagged by source."""
    frames = {}
    for src, t in FEEDS.items():
        doc_no, doc_date = _doc_cols(t)
        df = load(spark, base, t).where(F.col("net_rate").isNull() | (F.col("net_rate") == 0))
        frames[src] = distinct_lines(df.select("line_id", "dist_code", F.col(doc_no).alias("doc_no"),
                                               F.col(doc_date).alias("doc_date"), "retailer_code", "sku",
                                               "net_rate"))
    return union_tagged(frames)


ZERO_NET_RATE_AUDIT_SQL = """
SELECT DISTINCT 'sales' AS source, line_id, dist_code, invoice_no AS doc_no, invoice_date AS doc_date,
       retailer_code, sku, net_rate FROM invoice_lines WHERE net_rate IS NULL OR net_rate = 0
UNION ALL
SELECT DISTINCT 'undelivered', line_id, dist_code, invoice_no, invoice_date, retailer_code, sku, net_rate
FROM pending_lines WHERE net_rate IS NULL OR net_rate = 0
UNION ALL
SELECT DISTINCT 'returns', line_id, dist_code, return_ref, return_date, retailer_code, sku, net_rate
FROM return_lines WHERE net_rate IS NULL OR net_rate = 0
"""

PROFILED = {  # table -> its load-time column
    "invoice_lines": "created_at", "pending_lines": "created_at", "return_lines": "created_at",
    "company_invoices": "created_at", "retailers": "created_at", "distributors": "created_at",
    "sku_master": "modified_at", "stock_counts": "counted_at",
}


def profile_tables(spark: SparkSession, base: str, tables: dict[str, str]) -> DataFrame:
    """Row count and least and greatest time per table (one aggregate scan each)."""
    parts = [load(spark, base, t).agg(F.lit(t).alias("table_name"), F.count("*").alias("rows"),
                                      F.min(c).alias("min_ts"), F.max(c).alias("max_ts"))
             for t, c in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the landed tables."""
    return profile_tables(spark, base, PROFILED)


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, min({c}) AS min_ts, max({c}) AS max_ts FROM {t}"
    for t, c in PROFILED.items())


def retailer_count_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Retailers under active, inactive and unknown distributors against the total."""
    r = load(spark, base, "retailers").select(norm("dist_code").alias("_dc"))
    d = load(spark, base, "distributors").groupBy(norm("dist_code").alias("_dc")).agg(
        F.max("active").alias("_active"))
    j = r.join(d, "_dc", "left")
    agg = j.agg(F.count("*").alias("total_rows"),
                F.count(F.when(F.col("_active"), 1)).alias("under_active"),
                F.count(F.when(~F.col("_active"), 1)).alias("under_inactive"),
                F.count(F.when(F.col("_active").isNull(), 1)).alias("unmatched"))
    return agg.withColumn("balanced", F.col("total_rows") == F.col("under_active") + F.col("under_inactive")
                          + F.col("unmatched"))


RETAILER_COUNT_RECONCILE_SQL = """
WITH d AS (SELECT upper(trim(dist_code)) AS dc, bool_or(active) AS active FROM distributors GROUP BY 1),
j AS (SELECT d.active FROM retailers r LEFT JOIN d ON d.dc = upper(trim(r.dist_code)))
SELECT count(*) AS total_rows, count(*) FILTER (WHERE active) AS under_active,
       count(*) FILTER (WHERE NOT active) AS under_inactive, count(*) FILTER (WHERE active IS NULL) AS unmatched,
       count(*) = count(*) FILTER (WHERE active) + count(*) FILTER (WHERE NOT active)
                  + count(*) FILTER (WHERE active IS NULL) AS balanced
FROM j
"""


LINE_RULES: list[tuple[str, str]] = [  # rule name and the SQL condition a line must not fail
    ("qty_positive", "qty > 0"),
    ("rate_nonnegative", "rate >= 0"),
    ("net_within_rate", "net_rate <= rate"),
    ("tax_nonnegative", "tax_amount >= 0"),
    ("gross_matches", "gross_amount = qty * rate"),
    ("loaded_after_invoice", "invoice_date <= to_date(created_at)"),
]


def failed_rules(rules: list[tuple[str, str]]) -> Column:
    """Names of the rules a row fails, in rule order; a NULL outcome passes."""
    flags = F.array(*[F.when(~F.expr(cond), F.lit(name)) for name, cond in rules])
    return F.filter(flags, lambda x: x.isNotNull())


def check_line_rules(lines: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``lines`` with a ``failed`` array column listing broken rules."""
    return lines.withColumn("failed", failed_rules(rules))


def invoice_line_rules(spark: SparkSession, base: str) -> DataFrame:
    """Check invoice lines against row rules; quarantine the failures.

    Lines that pass are written unchanged as ``invoice_lines_accepted``, the
    others with the rules they break as ``invoice_lines_quarantine``.  A rule
    looks at one line only, so lines are told apart before copies are removed
    and each is shuffled once.  Returns the quarantine read back.
    """
    from tradeflow.session import new_run_id
    from tradeflow.sources.sinks import write_version
    checked, run = check_line_rules(load(spark, base, "invoice_lines"), LINE_RULES), new_run_id()
    broken = F.size("failed") > 0
    write_version(distinct_whole_lines(checked.where(~broken).drop("failed")), spark, "invoice_lines_accepted", run_id=run)
    _, quarantine = write_version(distinct_whole_lines(checked.where(broken)), spark, "invoice_lines_quarantine", run_id=run)
    return quarantine.select("line_id", "failed")


INVOICE_LINE_RULES_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
f AS (SELECT line_id, list_filter([
        CASE WHEN NOT (qty > 0) THEN 'qty_positive' END,
        CASE WHEN NOT (rate >= 0) THEN 'rate_nonnegative' END,
        CASE WHEN NOT (net_rate <= rate) THEN 'net_within_rate' END,
        CASE WHEN NOT (tax_amount >= 0) THEN 'tax_nonnegative' END,
        CASE WHEN NOT (gross_amount = qty * rate) THEN 'gross_matches' END,
        CASE WHEN NOT (invoice_date <= CAST(created_at AS DATE)) THEN 'loaded_after_invoice' END],
        lambda x: x IS NOT NULL) AS failed FROM l)
SELECT line_id, failed FROM f WHERE len(failed) > 0
"""

BILLING_LANDING_RULES = {  # declared landing schema of billing lines
    "not_null": ["invoice_no", "bill_type", "sku", "uom"],
    "length": {"bill_type": 4, "uom": 2, "account_code": 10, "receipt_no": 16},
    "precision": {"qty": (12, 3), "subtotal": (14, 2)},
}


def schema_violations(df: DataFrame, key: str, rules: dict) -> DataFrame:
    """One row per ``key``, column and violated rule of a declared landing schema."""
    checks = []
    for c in rules.get("not_null", []):
        checks.append((c, "not_null", F.col(c).isNull()))
    for c, n in rules.get("length", {}).items():
        checks.append((c, "length", F.length(F.col(c)) > n))
    for c, (p, s) in rules.get("precision", {}).items():
        checks.append((c, "precision", F.abs(F.col(c)) >= F.lit(10 ** (p - s))))
    v = F.array(*[F.when(cond, F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule")))
                  for c, r, cond in checks])
    found = df.select(key, F.explode(F.filter(v, lambda x: x.isNotNull())).alias("_v"))
    return found.select(key, "_v.column", "_v.rule")


def billing_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Billing lines that break the declared landing schema."""
    return schema_violations(load(spark, base, "company_invoices"), "line_id", BILLING_LANDING_RULES)


BILLING_SCHEMA_CHECK_SQL = """
SELECT line_id, 'invoice_no' AS "column", 'not_null' AS rule FROM company_invoices WHERE invoice_no IS NULL
UNION ALL SELECT line_id, 'bill_type', 'not_null' FROM company_invoices WHERE bill_type IS NULL
UNION ALL SELECT line_id, 'sku', 'not_null' FROM company_invoices WHERE sku IS NULL
UNION ALL SELECT line_id, 'uom', 'not_null' FROM company_invoices WHERE uom IS NULL
UNION ALL SELECT line_id, 'bill_type', 'length' FROM company_invoices WHERE length(bill_type) > 4
UNION ALL SELECT line_id, 'uom', 'length' FROM company_invoices WHERE length(uom) > 2
UNION ALL SELECT line_id, 'account_code', 'length' FROM company_invoices WHERE length(account_code) > 10
UNION ALL SELECT line_id, 'receipt_no', 'length' FROM company_invoices WHERE length(receipt_no) > 16
UNION ALL SELECT line_id, 'qty', 'precision' FROM company_invoices WHERE abs(qty) >= 1000000000
UNION ALL SELECT line_id, 'subtotal', 'precision' FROM company_invoices WHERE abs(subtotal) >= 1000000000000
"""


def direct_accounts_never_billed(spark: SparkSession, base: str) -> DataFrame:
    """Direct key accounts without any bill from the maker.

    A plain anti-join on non-NULL account codes: bills without an account
    are ignored instead of emptying the answer as a null-aware NOT IN would.
    """
    r = load(spark, base, "retailers")
    accounts = (r.where(is_yes("direct_account") & is_yes("key_account"))
                .select(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"))
                .distinct())
    billed = (load(spark, base, "company_invoices").where(F.col("account_code").isNotNull())
              .select(norm("dist_code").alias("dist_code"), norm("account_code").alias("retailer_code"))
              .distinct())
    return accounts.join(billed, ["dist_code", "retailer_code"], "left_anti")


DIRECT_ACCOUNTS_NEVER_BILLED_SQL = """
SELECT DISTINCT upper(trim(dist_code)) AS dist_code, upper(trim(retailer_code)) AS retailer_code FROM retailers r
WHERE upper(trim(direct_account)) = 'Y' AND upper(trim(key_account)) = 'Y'
  AND NOT EXISTS (SELECT 1 FROM company_invoices c WHERE c.account_code IS NOT NULL
                  AND upper(trim(c.dist_code)) = upper(trim(r.dist_code))
                  AND upper(trim(c.account_code)) = upper(trim(r.retailer_code)))
"""


def late_arrivals(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Lines loaded more than ``days`` days after their document date, per feed and distributor.

    Late lines are why extracts must select by load time: a period report
    built from an earlier load misses them.  One row per source and
    normalised distributor with late lines: their count (distinct line ids),
    the greatest lag in days, and the earliest and latest late document date.
    """
    frames = {}
    for src, t in FEEDS.items():
        doc_date = _doc_cols(t)[1]
        lag = F.datediff(F.to_date("created_at"), F.col(doc_date))
        lines = (load(spark, base, t).where(lag > days)
                 .select("line_id", norm("dist_code").alias("dist_code"), F.col(doc_date).alias("_d"),
                         lag.alias("_lag")))
        frames[src] = (distinct_lines(lines).groupBy("dist_code")
                       .agg(F.count("*").alias("late_lines"), F.max("_lag").alias("max_lag_days"),
                            F.min("_d").alias("first_doc_date"), F.max("_d").alias("last_doc_date")))
    return union_tagged(frames)


LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{src}' AS source, dist_code, count(*) AS late_lines, max(lag) AS max_lag_days,
       min(d) AS first_doc_date, max(d) AS last_doc_date
FROM (SELECT DISTINCT line_id, upper(trim(dist_code)) AS dist_code, {dcol} AS d,
             CAST(datediff('day', {dcol}, CAST(created_at AS DATE)) AS INTEGER) AS lag
      FROM {t} WHERE datediff('day', {dcol}, CAST(created_at AS DATE)) > 7) x GROUP BY dist_code"""
    for src, t, dcol in [("sales", "invoice_lines", "invoice_date"), ("undelivered", "pending_lines", "invoice_date"),
                         ("returns", "return_lines", "return_date")])


def unit_ratio_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Unit ratio keys ``(sku, from_uom, to_uom)`` that carry more than one distinct ratio.

    Conversions take the lowest ratio of a key; this lists the keys where
    that choice matters, with the range of ratios and the row count.
    """
    r = load(spark, base, "unit_ratios")
    g = (r.groupBy("sku", norm("from_uom").alias("from_uom"), norm("to_uom").alias("to_uom"))
         .agg(F.count("*").alias("rows"), F.count_distinct("ratio").alias("ratios"),
              F.min("ratio").alias("min_ratio"), F.max("ratio").alias("max_ratio")))
    return g.where(F.col("ratios") > 1)


UNIT_RATIO_CONFLICTS_SQL = """
SELECT sku, upper(trim(from_uom)) AS from_uom, upper(trim(to_uom)) AS to_uom, count(*) AS rows,
       count(DISTINCT ratio) AS ratios, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM unit_ratios GROUP BY 1, 2, 3 HAVING count(DISTINCT ratio) > 1
"""


def invoice_request_validation(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned invoice requests, each with its first failing validation code or 0."""
    from tradeflow.operators.constraints import validate_requests
    names = {"address_1": "addr1", "address_2": "addr2", "postal_code": "zip"}
    checked = validate_requests(load(spark, base, "invoice_requests").withColumnsRenamed(names))
    return checked.withColumnsRenamed({v: k for k, v in names.items()})
