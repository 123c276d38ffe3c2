"""Weekly key-account sales fact and its parts.

Four flows make the signed weekly fact for key-account retailers:

* ``IS`` indirect sales -- distributor invoices to key-account retailers;
* ``DS`` direct sales -- the maker's bills to direct key accounts, in pieces;
* ``G2`` direct returns -- the maker's credit notes to those accounts;
* ``IR`` indirect returns -- goods key-account retailers returned.

A retailer is a *master* key account when any of its master rows has
``key_account`` and ``account_active`` set, else *transferred* when any row
was moved to the key-account list; other retailers are not in the fact.
The classification is an aggregate per normalised ``(dist_code,
retailer_code)``, so duplicate master rows can never multiply fact lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.codes import is_true, is_yes, money, norm, total
from tradeflow.functions.units import billing_net_rate, billing_pieces, with_piece_ratio
from tradeflow.operators.lines import distinct_lines
from tradeflow.plans.calendar import last_complete_week, previous_business_month
from tradeflow.sources.tables import load

DIRECT_SALE_TYPES = ["ZF2D", "ZL2D", "ZL22", "S1"]   # direct sales; S1 reverses them
DIRECT_CREDIT_TYPES = ["ZG2D", "ZC2D", "ZG22", "ZC22", "S2"]  # direct credits; S2 reverses them
SALE_REVERSAL = "S1"
CREDIT_REVERSAL = "S2"


def key_account_lists(retailers: DataFrame) -> DataFrame:
    """``(_dc, _rc, account_list)`` for master and transferred key accounts."""
    g = (retailers.groupBy(norm("dist_code").alias("_dc"), norm("retailer_code").alias("_rc"))
         .agg(F.max(is_yes("key_account") & is_yes("account_active")).alias("_m"),
              F.max(is_true("transferred")).alias("_t")))
    lst = F.when(F.col("_m"), F.lit("master")).when(F.col("_t"), F.lit("transferred"))
    return g.select("_dc", "_rc", lst.alias("account_list")).where(F.col("account_list").isNotNull())


def direct_accounts(retailers: DataFrame) -> DataFrame:
    """Normalised ``(_dc, _rc)`` of direct key accounts."""
    return (retailers.where(is_yes("direct_account") & is_yes("key_account"))
            .select(norm("dist_code").alias("_dc"), norm("retailer_code").alias("_rc")).distinct())


def _known_skus(sku_master: DataFrame) -> DataFrame:
    return F.broadcast(sku_master.select(norm("sku").alias("_sk")).distinct())


def indirect_sales(sales: DataFrame, retailers: DataFrame, sku_master: DataFrame,
                   start, end, accounts: DataFrame | None = None) -> DataFrame:
    """The ``IS`` flow for a date range: one fact line per distinct invoice line.

    ``accounts`` may pass in a precomputed ``key_account_lists(retailers)``.
    """
    lines = sales.where(F.col("invoice_date").between(start, end)).select(
        "line_id", "dist_code", "invoice_no", "invoice_date", "retailer_code", "sku", "qty", "rate", "tax_amount",
        "scheme_disc", "db_disc", "wds_amount", "net_rate", "confirm")
    lines = lines.join(_known_skus(sku_master), norm(lines["sku"]) == F.col("_sk"), "left_semi")
    ka = accounts if accounts is not None else key_account_lists(retailers)
    j = distinct_lines(lines.join(ka, (norm(lines["dist_code"]) == ka["_dc"])
                                  & (norm(lines["retailer_code"]) == ka["_rc"])).drop("_dc", "_rc"))
    c = norm("confirm")
    confirm = (F.when((F.col("account_list") == "master") & (c == "C"), F.lit("Y"))
               .when((F.col("account_list") == "master") & (c == "U"), F.lit("N")).otherwise(c))
    first = Window.partitionBy("dist_code", "invoice_no")
    wds = F.when(F.col("line_id") == F.min("line_id").over(first), F.col("wds_amount")).otherwise(
        F.lit(0).cast("decimal(18,2)"))
    return j.select("line_id", "dist_code", "invoice_no", "invoice_date", norm("retailer_code").alias("retailer_code"),
                    "sku", "qty", "rate", "tax_amount", "scheme_disc", "db_disc", money(wds).alias("wds_amount"),
                    money(F.coalesce("net_rate", F.lit(0))).alias("net_rate"), confirm.alias("confirm"),
                    "account_list", F.lit("IS").alias("flow"))


def _direct(bills: DataFrame, retailers: DataFrame, unit_ratios: DataFrame, start, end,
            types: list[str], negated: list[str], flow: str) -> DataFrame:
    b = bills.where(F.col("invoice_date").between(start, end) & norm("bill_type").isin(*types))
    da = direct_accounts(retailers)
    b = b.join(da, (norm(b["dist_code"]) == da["_dc"]) & (norm(b["account_code"]) == da["_rc"]), "left_semi")
    b = with_piece_ratio(b.withColumn("_uom", norm("uom")), unit_ratios)
    u = F.col("_uom")
    sign = F.when(norm("bill_type").isin(*negated), F.lit(-1)).otherwise(F.lit(1))
    pieces = billing_pieces(F.col("qty"), u, F.col("_ratio"))
    return b.select("line_id", "dist_code", "account_code", "invoice_no", "bill_type", "invoice_date", "sku",
                    (pieces * sign).cast("bigint").alias("pieces"),
                    money(F.col("tax_amount") * sign).alias("tax_amount"),
                    money(F.coalesce("discount", F.lit(0))).alias("discount"),
                    money(F.col("subtotal") * sign).alias("subtotal"),
                    billing_net_rate(F.col("subtotal"), F.col("qty"), u, F.col("_ratio")).alias("net_rate"),
                    F.lit(flow).alias("flow"))


def direct_sales(bills, retailers, unit_ratios, start, end) -> DataFrame:
    """The ``DS`` flow: direct bills in pieces, the reversal type negated."""
    return _direct(bills, retailers, unit_ratios, start, end, DIRECT_SALE_TYPES, [SALE_REVERSAL], "DS")


def direct_returns(bills, retailers, unit_ratios, start, end) -> DataFrame:
    """The ``G2`` flow: credit notes negated, their reversal type positive."""
    credits = [t for t in DIRECT_CREDIT_TYPES if t != CREDIT_REVERSAL]
    return _direct(bills, retailers, unit_ratios, start, end, DIRECT_CREDIT_TYPES, credits, "G2")


def indirect_returns(returns: DataFrame, retailers: DataFrame, sku_master: DataFrame,
                     start=None, end=None, accounts: DataFrame | None = None) -> DataFrame:
    """The ``IR`` flow: key-account returns as negative fact lines.

    Without ``start``/``end`` the caller has already restricted the period.
    """
    if start is not None:
        returns = returns.where(F.col("return_date").between(start, end))
    r = returns.select("line_id", "dist_code", "retailer_code", "return_ref", "return_date", "sku", "saleable_qty",
                       "unsaleable_qty", "rate", "tax_amount", "net_rate")
    r = r.join(_known_skus(sku_master), norm(r["sku"]) == F.col("_sk"), "left_semi")
    ka = accounts if accounts is not None else key_account_lists(retailers)
    j = distinct_lines(r.join(ka, (norm(r["dist_code"]) == ka["_dc"])
                              & (norm(r["retailer_code"]) == ka["_rc"])).drop("_dc", "_rc"))
    qty = -(F.coalesce("saleable_qty", F.lit(0)) + F.coalesce("unsaleable_qty", F.lit(0)))
    return j.select("line_id", "dist_code", norm("retailer_code").alias("retailer_code"), "return_ref",
                    "return_date", "sku", qty.cast("int").alias("qty"), "rate",
                    money(-F.col("tax_amount")).alias("tax"),
                    money(F.coalesce("net_rate", F.lit(0))).alias("net_rate"), "account_list",
                    F.lit("IR").alias("flow"))


def _week(as_of):
    return last_complete_week(as_of)


def indirect_sales_flow(spark: SparkSession, base: str, as_of="2024-08-14") -> DataFrame:
    """Indirect key-account sales of the last complete week before ``as_of``."""
    s, e = _week(as_of)
    return indirect_sales(load(spark, base, "invoice_lines"), load(spark, base, "retailers"),
                          load(spark, base, "sku_master"), s, e)


def direct_sales_flow(spark: SparkSession, base: str, as_of="2024-08-14") -> DataFrame:
    """Direct key-account billing of the week, in pieces."""
    s, e = _week(as_of)
    return direct_sales(load(spark, base, "company_invoices"), load(spark, base, "retailers"),
                        load(spark, base, "unit_ratios"), s, e)


def direct_returns_flow(spark: SparkSession, base: str, as_of="2024-08-14") -> DataFrame:
    """Direct key-account credit notes of the week, in pieces."""
    s, e = _week(as_of)
    return direct_returns(load(spark, base, "company_invoices"), load(spark, base, "retailers"),
                          load(spark, base, "unit_ratios"), s, e)


def indirect_returns_flow(spark: SparkSession, base: str, as_of="2024-08-14") -> DataFrame:
    """Key-account returns of the week."""
    s, e = _week(as_of)
    return indirect_returns(load(spark, base, "return_lines"), load(spark, base, "retailers"),
                            load(spark, base, "sku_master"), s, e)


def monthly_key_account_returns(spark: SparkSession, base: str, as_of="2024-09-10") -> DataFrame:
    """Key-account returns of the business month before ``as_of``."""
    from tradeflow.functions.calendar import period_days, restrict_to_days
    cal = load(spark, base, "fiscal_days")
    prev = previous_business_month(cal, as_of)
    returns = load(spark, base, "return_lines")
    if prev is None:
        returns = returns.where(F.lit(False))
    else:
        returns = restrict_to_days(returns, "return_date", period_days(cal, prev[0], prev[1]))
    return indirect_returns(returns, load(spark, base, "retailers"), load(spark, base, "sku_master"))


# --------------------------------------------------------------------------
# Invoice-level amounts and unit conversion of billing lines.
# --------------------------------------------------------------------------

def first_line_amount(lines: DataFrame, invoice: list[str], amount: str) -> DataFrame:
    """Keep an invoice-level amount on the invoice's lowest ``line_id``, zero elsewhere.

    The lines are clustered once by invoice and sorted within it, which puts
    the lowest ``line_id`` first and copies of a line side by side.  One shuffle
    and one sort serve both, and no second copy of the lines is held in memory.
    An invoice is small, and a large distributor's invoices spread over many
    partitions.
    """
    rest = [c for c in lines.columns if c not in (*invoice, "line_id")]
    w = Window.partitionBy(*invoice).orderBy(F.col("line_id").asc_nulls_last(), *rest)
    copy = F.row_number().over(w) > 1
    for c in ("line_id", *rest):
        copy = copy & F.lag(c).over(w).eqNullSafe(F.col(c))
    keep = F.col("line_id") == F.min("line_id").over(w)
    kept = F.when(keep, F.col(amount)).otherwise(F.lit(0).cast("decimal(18,2)"))
    marked = lines.withColumns({"_copy": copy, "_kept": kept})
    return marked.where(~F.col("_copy")).withColumn(amount, F.col("_kept")).drop("_copy", "_kept")


def invoice_amount_first_line(spark: SparkSession, base: str) -> DataFrame:
    """The invoice feed's invoice-level amount kept once per invoice."""
    lines = load(spark, base, "invoice_lines").select("line_id", "dist_code", "invoice_no", "wds_amount")
    return first_line_amount(lines, ["dist_code", "invoice_no"], "wds_amount")


INVOICE_AMOUNT_FIRST_LINE_SQL = """
WITH l AS (SELECT DISTINCT line_id, dist_code, invoice_no, wds_amount FROM invoice_lines)
SELECT line_id, dist_code, invoice_no,
       CAST(CASE WHEN line_id = min(line_id) OVER (PARTITION BY dist_code, invoice_no) THEN wds_amount ELSE 0 END
            AS DECIMAL(18,2)) AS wds_amount
FROM l
"""


def billing_in_pieces(bills: DataFrame, unit_ratios: DataFrame) -> DataFrame:
    """Every billing line's quantity in pieces and its net rate per piece."""
    b = with_piece_ratio(bills.withColumn("_uom", norm("uom")), unit_ratios)
    u = F.col("_uom")
    return b.select("line_id", "sku", u.alias("uom"), "qty",
                    billing_pieces(F.col("qty"), u, F.col("_ratio")).alias("pieces"),
                    billing_net_rate(F.col("subtotal"), F.col("qty"), u, F.col("_ratio")).alias("net_rate"))


def billing_qty_in_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Billing lines converted to pieces."""
    return billing_in_pieces(load(spark, base, "company_invoices"), load(spark, base, "unit_ratios"))


PIECES_SQL = """
r AS (SELECT sku, upper(trim(from_uom)) AS fu, min(ratio) AS ratio FROM unit_ratios
      WHERE upper(trim(to_uom)) = 'PC' GROUP BY 1, 2),
b AS (SELECT c.*, upper(trim(c.uom)) AS u, r.ratio FROM company_invoices c
      LEFT JOIN r ON r.sku = c.sku AND r.fu = upper(trim(c.uom))),
p AS (SELECT *,
        CAST(round(CASE WHEN u = 'PC' THEN qty WHEN u = 'DZ' THEN qty * 12 ELSE qty * ratio END, 0) AS BIGINT) AS pieces,
        CAST(round(CASE WHEN u = 'PC' THEN qty WHEN u = 'DZ' THEN qty * 12 ELSE qty * coalesce(ratio, 1) END, 0) AS BIGINT) AS p1
      FROM b),
q AS (SELECT *, CAST(CASE WHEN u IS NULL THEN NULL WHEN p1 = 0 THEN 0 ELSE round(subtotal / p1, 2) END
                     AS DECIMAL(18,2)) AS nr FROM p)
"""

BILLING_QTY_IN_PIECES_SQL = "WITH " + PIECES_SQL + """
SELECT line_id, sku, u AS uom, qty, pieces, nr AS net_rate FROM q
"""

_DIRECT_ACCOUNTS_SQL = """
da AS (SELECT DISTINCT upper(trim(dist_code)) AS dc, upper(trim(retailer_code)) AS rc FROM retailers
       WHERE upper(trim(direct_account)) = 'Y' AND upper(trim(key_account)) = 'Y'),
"""

DIRECT_SALES_FLOW_SQL = "WITH " + _DIRECT_ACCOUNTS_SQL + PIECES_SQL + """
SELECT line_id, dist_code, account_code, invoice_no, bill_type, invoice_date, sku,
       CASE WHEN upper(trim(bill_type)) = 'S1' THEN -pieces ELSE pieces END AS pieces,
       CAST(CASE WHEN upper(trim(bill_type)) = 'S1' THEN -tax_amount ELSE tax_amount END AS DECIMAL(18,2)) AS tax_amount,
       CAST(coalesce(discount, 0) AS DECIMAL(18,2)) AS discount,
       CAST(CASE WHEN upper(trim(bill_type)) = 'S1' THEN -subtotal ELSE subtotal END AS DECIMAL(18,2)) AS subtotal,
       nr AS net_rate, 'DS' AS flow
FROM q
WHERE invoice_date BETWEEN DATE '2024-08-04' AND DATE '2024-08-10'
  AND upper(trim(bill_type)) IN ('ZF2D', 'ZL2D', 'ZL22', 'S1')
  AND EXISTS (SELECT 1 FROM da WHERE da.dc = upper(trim(q.dist_code)) AND da.rc = upper(trim(q.account_code)))
"""

DIRECT_RETURNS_FLOW_SQL = "WITH " + _DIRECT_ACCOUNTS_SQL + PIECES_SQL + """
SELECT line_id, dist_code, account_code, invoice_no, bill_type, invoice_date, sku,
       CASE WHEN upper(trim(bill_type)) <> 'S2' THEN -pieces ELSE pieces END AS pieces,
       CAST(CASE WHEN upper(trim(bill_type)) <> 'S2' THEN -tax_amount ELSE tax_amount END AS DECIMAL(18,2)) AS tax_amount,
       CAST(coalesce(discount, 0) AS DECIMAL(18,2)) AS discount,
       CAST(CASE WHEN upper(trim(bill_type)) <> 'S2' THEN -subtotal ELSE subtotal END AS DECIMAL(18,2)) AS subtotal,
       nr AS net_rate, 'G2' AS flow
FROM q
WHERE invoice_date BETWEEN DATE '2024-08-04' AND DATE '2024-08-10'
  AND upper(trim(bill_type)) IN ('ZG2D', 'ZC2D', 'ZG22', 'ZC22', 'S2')
  AND EXISTS (SELECT 1 FROM da WHERE da.dc = upper(trim(q.dist_code)) AND da.rc = upper(trim(q.account_code)))
"""

_KEY_ACCOUNTS_SQL = """
ka AS (SELECT upper(trim(dist_code)) AS dc, upper(trim(retailer_code)) AS rc,
              CASE WHEN bool_or(coalesce(upper(trim(key_account)) = 'Y' AND upper(trim(account_active)) = 'Y', false))
                   THEN 'master'
                   WHEN bool_or(coalesce(transferred, false)) THEN 'transferred' END AS account_list
       FROM retailers GROUP BY 1, 2),
sk AS (SELECT DISTINCT upper(trim(sku)) AS s FROM sku_master),
"""

INDIRECT_SALES_FLOW_SQL = "WITH " + _KEY_ACCOUNTS_SQL + """
l AS (SELECT DISTINCT i.*, ka.account_list FROM invoice_lines i
      JOIN ka ON ka.dc = upper(trim(i.dist_code)) AND ka.rc = upper(trim(i.retailer_code))
      WHERE i.invoice_date BETWEEN DATE '2024-08-04' AND DATE '2024-08-10'
        AND ka.account_list IS NOT NULL AND upper(trim(i.sku)) IN (SELECT s FROM sk))
SELECT line_id, dist_code, invoice_no, invoice_date, upper(trim(retailer_code)) AS retailer_code, sku, qty, rate,
       tax_amount, scheme_disc, db_disc,
       CAST(CASE WHEN line_id = min(line_id) OVER (PARTITION BY dist_code, invoice_no) THEN wds_amount ELSE 0 END
            AS DECIMAL(18,2)) AS wds_amount,
       CAST(coalesce(net_rate, 0) AS DECIMAL(18,2)) AS net_rate,
       CASE WHEN account_list = 'master' AND upper(trim(confirm)) = 'C' THEN 'Y'
            WHEN account_list = 'master' AND upper(trim(confirm)) = 'U' THEN 'N'
            ELSE upper(trim(confirm)) END AS confirm,
       account_list, 'IS' AS flow
FROM l
"""

_IR_SELECT = """
SELECT line_id, dist_code, upper(trim(retailer_code)) AS retailer_code, return_ref, return_date, sku,
       CAST(-(coalesce(saleable_qty, 0) + coalesce(unsaleable_qty, 0)) AS INTEGER) AS qty, rate,
       CAST(-tax_amount AS DECIMAL(18,2)) AS tax, CAST(coalesce(net_rate, 0) AS DECIMAL(18,2)) AS net_rate,
       account_list, 'IR' AS flow
FROM l
"""

INDIRECT_RETURNS_FLOW_SQL = "WITH " + _KEY_ACCOUNTS_SQL + """
l AS (SELECT DISTINCT r.*, ka.account_list FROM return_lines r
      JOIN ka ON ka.dc = upper(trim(r.dist_code)) AND ka.rc = upper(trim(r.retailer_code))
      WHERE r.return_date BETWEEN DATE '2024-08-04' AND DATE '2024-08-10'
        AND ka.account_list IS NOT NULL AND upper(trim(r.sku)) IN (SELECT s FROM sk))
""" + _IR_SELECT

MONTHLY_KEY_ACCOUNT_RETURNS_SQL = "WITH " + _KEY_ACCOUNTS_SQL + """
m AS (SELECT CASE WHEN month = 1 THEN year - 1 ELSE year END AS py, CASE WHEN month = 1 THEN 12 ELSE month - 1 END AS pm
      FROM fiscal_days WHERE day = DATE '2024-09-10'),
l AS (SELECT DISTINCT r.*, ka.account_list FROM return_lines r
      JOIN fiscal_days f ON f.day = r.return_date JOIN m ON f.year = m.py AND f.month = m.pm
      JOIN ka ON ka.dc = upper(trim(r.dist_code)) AND ka.rc = upper(trim(r.retailer_code))
      WHERE ka.account_list IS NOT NULL AND upper(trim(r.sku)) IN (SELECT s FROM sk))
""" + _IR_SELECT


# --------------------------------------------------------------------------
# Control totals, representative summary and the weekly fact.
# --------------------------------------------------------------------------

def weekly_flows(spark: SparkSession, base: str, as_of) -> dict[str, DataFrame]:
    """The four flows of the week before ``as_of``."""
    s, e = _week(as_of)
    retailers = load(spark, base, "retailers")
    bills = load(spark, base, "company_invoices")
    ratios = load(spark, base, "unit_ratios")
    skus = load(spark, base, "sku_master")
    accounts = key_account_lists(retailers)
    return {
        "IS": indirect_sales(load(spark, base, "invoice_lines"), retailers, skus, s, e, accounts),
        "DS": direct_sales(bills, retailers, ratios, s, e),
        "G2": direct_returns(bills, retailers, ratios, s, e),
        "IR": indirect_returns(load(spark, base, "return_lines"), retailers, skus, s, e, accounts),
    }


def control_totals_of(flows: dict[str, DataFrame]) -> DataFrame:
    """Line count and control total per distributor, confirmation flag and flow."""
    null_conf = F.lit(None).cast("string")
    parts = [
        flows["IS"].select("dist_code", "confirm", "flow",
                           (F.col("qty") * F.col("rate") + F.col("tax_amount")).alias("_t")),
        flows["DS"].select("dist_code", null_conf.alias("confirm"), "flow", F.col("subtotal").alias("_t")),
        flows["G2"].select("dist_code", null_conf.alias("confirm"), "flow", F.col("subtotal").alias("_t")),
        flows["IR"].select("dist_code", null_conf.alias("confirm"), "flow",
                           F.lit(None).cast("decimal(18,2)").alias("_t")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return (u.groupBy("dist_code", "confirm", "flow")
            .agg(F.count("*").alias("lines"), total(F.sum("_t")).alias("total")))


def control_totals(spark: SparkSession, base: str, as_of="2024-08-14") -> DataFrame:
    """Control totals of the weekly fact, written to the week's control table."""
    from tradeflow.sources.sinks import for_source, replace_partition
    s, _ = _week(as_of)
    ct = control_totals_of(weekly_flows(spark, base, as_of))
    back = replace_partition(ct, spark, for_source("weekly_control_totals", base), {"week_start": s.isoformat()})
    return back.select("dist_code", "confirm", "flow", "lines", "total")


CONTROL_TOTALS_SQL = f"""
SELECT dist_code, confirm, flow, count(*) AS lines, CAST(sum(t) AS DECIMAL(38,2)) AS total FROM (
  SELECT dist_code, confirm, flow, qty * rate + tax_amount AS t FROM ({INDIRECT_SALES_FLOW_SQL}) a
  UNION ALL SELECT dist_code, NULL, flow, subtotal FROM ({DIRECT_SALES_FLOW_SQL}) b
  UNION ALL SELECT dist_code, NULL, flow, subtotal FROM ({DIRECT_RETURNS_FLOW_SQL}) c
  UNION ALL SELECT dist_code, NULL, flow, NULL FROM ({INDIRECT_RETURNS_FLOW_SQL}) d) u
GROUP BY 1, 2, 3
"""


def rep_detail_of(is_flow: DataFrame, retailers: DataFrame) -> DataFrame:
    """Indirect key-account sales per representative and distributor.

    The representative of a retailer comes from its master row with the
    lowest ``retailer_id``; the lookup is reduced to one row per retailer
    first, so no line can count twice.
    """
    from tradeflow.operators.latest import lookup_first
    keyed = retailers.select(norm("dist_code").alias("_dc"), norm("retailer_code").alias("_rc"),
                             "retailer_id", norm("rep_code").alias("rep_code"))
    reps = lookup_first(keyed, ["_dc", "_rc"], "retailer_id", ["rep_code"])
    j = is_flow.join(reps, (norm(is_flow["dist_code"]) == reps["_dc"]) & (is_flow["retailer_code"] == reps["_rc"]),
                     "left")
    return (j.groupBy("rep_code", "dist_code")
            .agg(F.count("*").alias("lines"), F.sum("qty").cast("bigint").alias("qty"),
                 total(F.sum(F.col("qty") * F.col("rate"))).alias("value")))


def write_rep_summary(spark: SparkSession, base: str, is_flow: DataFrame, week: dict[str, str]) -> DataFrame:
    """Write the week's detail table, and the header table from it; returns both read back, told apart by ``level``."""
    from tradeflow.sources.sinks import for_source, replace_partition
    detail = replace_partition(rep_detail_of(is_flow, load(spark, base, "retailers")), spark,
                               for_source("rep_summary_detail", base), week)
    header = replace_partition(detail.groupBy("rep_code").agg(
        F.sum("lines").alias("lines"), F.sum("qty").alias("qty"), total(F.sum("value")).alias("value")), spark,
        for_source("rep_summary_header", base), week)
    return (detail.select(F.lit("detail").alias("level"), "rep_code", "dist_code", "lines", "qty", "value")
            .unionByName(header.select(F.lit("header").alias("level"), "rep_code", F.lit(None).cast("string").alias("dist_code"),
                                       "lines", "qty", "value")))


def rep_summary(spark: SparkSession, base: str, as_of="2024-08-14") -> DataFrame:
    """Representative summary of the week, written as detail and header tables."""
    s, e = _week(as_of)
    is_flow = indirect_sales(load(spark, base, "invoice_lines"), load(spark, base, "retailers"),
                             load(spark, base, "sku_master"), s, e)
    return write_rep_summary(spark, base, is_flow, {"week_start": s.isoformat()})


FACT_COLUMNS = ["flow", "line_id", "dist_code", "retailer_code", "doc_no", "doc_date", "sku", "qty", "rate",
                "net_rate", "tax_amount", "amount", "wds_amount", "confirm", "account_list"]


def weekly_fact_of(flows: dict[str, DataFrame]) -> DataFrame:
    """The four flows in one signed fact layout.

    ``qty`` is pieces for the maker's bills; ``amount`` is ``qty*rate`` for
    distributor lines and the bill subtotal for the maker's lines.
    """
    nul = F.lit(None)
    isf = flows["IS"].select(
        "flow", "line_id", "dist_code", "retailer_code", F.col("invoice_no").alias("doc_no"),
        F.col("invoice_date").alias("doc_date"), "sku", F.col("qty").cast("bigint").alias("qty"), "rate",
        "net_rate", "tax_amount", total(F.col("qty") * F.col("rate")).alias("amount"), "wds_amount", "confirm",
        "account_list")

    def direct(df):
        return df.select("flow", "line_id", "dist_code", F.col("account_code").alias("retailer_code"),
                         F.col("invoice_no").alias("doc_no"), F.col("invoice_date").alias("doc_date"), "sku",
                         F.col("pieces").alias("qty"), money(nul).alias("rate"), "net_rate", "tax_amount",
                         total("subtotal").alias("amount"), money(nul).alias("wds_amount"),
                         nul.cast("string").alias("confirm"), F.lit("direct").alias("account_list"))
    irf = flows["IR"].select(
        "flow", "line_id", "dist_code", "retailer_code", F.col("return_ref").alias("doc_no"),
        F.col("return_date").alias("doc_date"), "sku", F.col("qty").cast("bigint").alias("qty"), "rate",
        "net_rate", F.col("tax").alias("tax_amount"), total(F.col("qty") * F.col("rate")).alias("amount"),
        money(nul).alias("wds_amount"), nul.cast("string").alias("confirm"), "account_list")
    return isf.unionByName(direct(flows["DS"])).unionByName(direct(flows["G2"])).unionByName(irf)


def control_totals_from_fact(fact: DataFrame) -> DataFrame:
    """Control totals read off the weekly fact (same figures as ``control_totals_of``)."""
    term = (F.when(F.col("flow") == "IS", F.col("amount") + F.col("tax_amount"))
            .when(F.col("flow").isin("DS", "G2"), F.col("amount")))
    return (fact.groupBy("dist_code", "confirm", "flow")
            .agg(F.count("*").alias("lines"), total(F.sum(term)).alias("total")))


def weekly_key_account_fact(spark: SparkSession, base: str, as_of="2024-08-14") -> DataFrame:
    """Build and reload the week's key-account fact with its control and representative totals.

    The four flows are computed once and written into the week's partition
    of the fact (a rerun replaces the week).  Control totals and the
    representative tables are then derived from the written fact -- a
    week's worth of rows -- instead of re-reading the feeds, and written
    into their own week partitions; finally the run is registered.
    Returns the fact partition read back.
    """
    from tradeflow.session import new_run_id
    from tradeflow.sources.sinks import for_source, log_run, replace_partition
    s, e = _week(as_of)
    run_id = new_run_id()
    week = {"week_start": s.isoformat()}
    fact = replace_partition(weekly_fact_of(weekly_flows(spark, base, as_of)), spark,
                             for_source("weekly_key_account_fact", base), week)
    replace_partition(control_totals_from_fact(fact), spark, for_source("weekly_control_totals", base), week)
    write_rep_summary(spark, base, fact.where(F.col("flow") == "IS"), week)
    log_run(spark, "weekly_key_account_fact", run_id, f"week {s} to {e}")
    return fact.select(*FACT_COLUMNS)


REP_SUMMARY_SQL = f"""
WITH i AS ({INDIRECT_SALES_FLOW_SQL}),
rp AS (SELECT dc, rc, rep FROM (
         SELECT upper(trim(dist_code)) AS dc, upper(trim(retailer_code)) AS rc, upper(trim(rep_code)) AS rep,
                row_number() OVER (PARTITION BY upper(trim(dist_code)), upper(trim(retailer_code))
                                   ORDER BY retailer_id) AS rn
         FROM retailers) x WHERE rn = 1),
j AS (SELECT i.*, rp.rep FROM i LEFT JOIN rp ON rp.dc = upper(trim(i.dist_code)) AND rp.rc = i.retailer_code)
SELECT 'detail' AS level, rep AS rep_code, dist_code, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS qty,
       CAST(sum(qty * rate) AS DECIMAL(38,2)) AS value FROM j GROUP BY rep, dist_code
UNION ALL
SELECT 'header', rep, NULL, count(*), CAST(sum(qty) AS BIGINT), CAST(sum(qty * rate) AS DECIMAL(38,2))
FROM j GROUP BY rep
"""
