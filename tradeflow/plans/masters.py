"""Retailer and distributor master data: duplicates, typing, fixes and hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.codes import flag_unreadable, norm, parse_flag
from tradeflow.operators.lines import distinct_lines
from tradeflow.operators.similar import one_edit_apart
from tradeflow.sources.tables import load

RETAILER_COLUMNS = ["retailer_id", "dist_code", "retailer_code", "retailer_name", "group_code", "key_account",
                    "direct_account", "account_active", "transferred", "rep_code", "created_at"]
RETAILER_FLAGS = ["key_account", "direct_account", "account_active"]


def retailer_duplicate_codes(spark: SparkSession, base: str) -> DataFrame:
    """Distributor and retailer codes held by two or more master rows."""
    r = load(spark, base, "retailers")
    g = (r.groupBy(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"))
         .agg(F.count("*").alias("rows"), F.min("retailer_id").alias("first_id"),
              F.max("retailer_id").alias("last_id"), F.count_distinct("retailer_name").alias("names")))
    return g.where(F.col("rows") > 1)


RETAILER_DUPLICATE_CODES_SQL = """
SELECT upper(trim(dist_code)) AS dist_code, upper(trim(retailer_code)) AS retailer_code, count(*) AS rows,
       min(retailer_id) AS first_id, max(retailer_id) AS last_id, count(DISTINCT retailer_name) AS names
FROM retailers GROUP BY 1, 2 HAVING count(*) > 1
"""


def dedup_retailers(retailers: DataFrame) -> DataFrame:
    """One row per normalised distributor and retailer code: the lowest ``retailer_id``.

    ``min(struct(retailer_id, ...))`` keeps the whole earliest row as an
    aggregate that combines map-side.
    """
    rest = [c for c in RETAILER_COLUMNS if c not in ("dist_code", "retailer_code")]
    g = (retailers.groupBy(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"))
         .agg(F.min(F.struct(*rest)).alias("_r")))
    return g.select("_r.retailer_id", "dist_code", "retailer_code", *[f"_r.{c}" for c in rest[1:]])


def retailer_master_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Retailer master with duplicate codes collapsed to the earliest-issued id."""
    return dedup_retailers(load(spark, base, "retailers"))


RETAILER_MASTER_DEDUP_SQL = """
SELECT retailer_id, upper(trim(dist_code)) AS dist_code, upper(trim(retailer_code)) AS retailer_code,
       retailer_name, group_code, key_account, direct_account, account_active, transferred, rep_code, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY upper(trim(dist_code)), upper(trim(retailer_code))
                                   ORDER BY retailer_id) AS rn FROM retailers) x
WHERE rn = 1
"""


def type_retailer_flags(retailers: DataFrame) -> DataFrame:
    """Retailer rows with text flags as booleans and a reject marker and reasons."""
    bad = F.array(*[F.when(flag_unreadable(c), F.lit(c)) for c in RETAILER_FLAGS])
    return retailers.select(
        *RETAILER_COLUMNS, *[parse_flag(c).alias(f"_{c}") for c in RETAILER_FLAGS],
        F.filter(bad, lambda x: x.isNotNull()).alias("failing_columns"))


def retailer_flag_typing(spark: SparkSession, base: str) -> DataFrame:
    """Type the retailer flags; write typed rows and rejects; return every row's outcome."""
    from tradeflow.session import new_run_id
    from tradeflow.sources.sinks import write_version
    typed = type_retailer_flags(load(spark, base, "retailers"))
    rejected = F.size("failing_columns") > 0
    curated = typed.where(~rejected).select(
        *[F.col(f"_{c}").alias(c) if c in RETAILER_FLAGS else F.col(c) for c in RETAILER_COLUMNS])
    run_id = new_run_id()
    write_version(curated, spark, "retailer_typed", run_id=run_id)
    write_version(typed.where(rejected).select(*RETAILER_COLUMNS, F.explode("failing_columns").alias("column")),
                  spark, "retailer_flag_rejects", run_id=run_id)
    return typed.select("retailer_id", *[F.col(f"_{c}").alias(c) for c in RETAILER_FLAGS],
                        rejected.alias("rejected"))


RETAILER_FLAG_TYPING_SQL = """
SELECT retailer_id,
  CASE upper(trim(key_account)) WHEN 'Y' THEN true WHEN 'N' THEN false END AS key_account,
  CASE upper(trim(direct_account)) WHEN 'Y' THEN true WHEN 'N' THEN false END AS direct_account,
  CASE upper(trim(account_active)) WHEN 'Y' THEN true WHEN 'N' THEN false END AS account_active,
  coalesce(upper(trim(key_account)) NOT IN ('Y', 'N'), false)
   OR coalesce(upper(trim(direct_account)) NOT IN ('Y', 'N'), false)
   OR coalesce(upper(trim(account_active)) NOT IN ('Y', 'N'), false) AS rejected
FROM retailers
"""


def geo_hierarchy(distributors: DataFrame) -> DataFrame:
    """Territory resolved to zone and zone to region, with a consistency flag."""
    zt = F.floor(F.col("territory_code") / 100).cast("int")
    rz = F.floor(F.col("zone_code") / 10).cast("int")
    ok = F.when(F.col("territory_code").isNotNull(),
                F.coalesce((zt == F.col("zone_code")) & (rz == F.col("region_code")), F.lit(False)))
    return distributors.select("dist_code", "territory_code", zt.alias("zone_from_territory"),
                               rz.alias("region_from_zone"), ok.alias("consistent"))


def geo_hierarchy_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Each distributor's geography resolved and checked."""
    return geo_hierarchy(load(spark, base, "distributors"))


GEO_HIERARCHY_RESOLVE_SQL = """
SELECT dist_code, territory_code, CAST(territory_code // 100 AS INTEGER) AS zone_from_territory,
       CAST(zone_code // 10 AS INTEGER) AS region_from_zone,
       CASE WHEN territory_code IS NULL THEN NULL
            ELSE coalesce(territory_code // 100 = zone_code AND zone_code // 10 = region_code, false) END AS consistent
FROM distributors
"""


def fix_line_codes(lines: DataFrame, retailers: DataFrame) -> DataFrame:
    """Retailer codes of lines replaced by the master's stored spelling.

    The master is reduced to its lowest ``retailer_id`` per normalised key
    before the join, so a line is never multiplied.
    """
    from tradeflow.operators.latest import lookup_first
    keyed = retailers.select(norm("dist_code").alias("_dc"), norm("retailer_code").alias("_rc"), "retailer_id",
                             F.col("retailer_code").alias("_code"))
    m = lookup_first(keyed, ["_dc", "_rc"], "retailer_id", ["retailer_id", "_code"])
    j = lines.join(m, (norm(lines["dist_code"]) == m["_dc"]) & (norm(lines["retailer_code"]) == m["_rc"]), "left")
    matched = F.col("retailer_id").isNotNull()
    return j.select("line_id", "dist_code", F.col("retailer_code").alias("old_code"),
                    F.when(matched, F.col("_code")).otherwise(F.col("retailer_code")).alias("retailer_code"),
                    "retailer_id", matched.alias("matched"))


def line_code_fix(spark: SparkSession, base: str) -> DataFrame:
    """Invoice lines with corrected retailer codes, written as a new version."""
    from tradeflow.sources.sinks import write_version
    lines = distinct_lines(load(spark, base, "invoice_lines").select("line_id", "dist_code", "retailer_code"))
    _, back = write_version(fix_line_codes(lines, load(spark, base, "retailers")), spark, "invoice_line_codes")
    return back


LINE_CODE_FIX_SQL = """
WITH m AS (SELECT dc, rc, retailer_id, retailer_code FROM (
             SELECT upper(trim(dist_code)) AS dc, upper(trim(retailer_code)) AS rc, retailer_id, retailer_code,
                    row_number() OVER (PARTITION BY upper(trim(dist_code)), upper(trim(retailer_code))
                                       ORDER BY retailer_id) AS rn FROM retailers) x WHERE rn = 1),
l AS (SELECT DISTINCT line_id, dist_code, retailer_code FROM invoice_lines)
SELECT l.line_id, l.dist_code, l.retailer_code AS old_code, coalesce(m.retailer_code, l.retailer_code) AS retailer_code,
       m.retailer_id, m.retailer_id IS NOT NULL AS matched
FROM l LEFT JOIN m ON m.dc = upper(trim(l.dist_code)) AND m.rc = upper(trim(l.retailer_code))
"""

REPRICE_RULES = [("SOAP", "0.95"), ("SHAMPOO", "1.10"), ("WIPES", "1.05")]  # name word, price factor


def reprice_lines(lines: DataFrame, sku_master: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Apply the first matching product-name rule to each line's stored rate."""
    names = F.broadcast(sku_master.groupBy(norm("sku").alias("_sk"))
                        .agg(F.min(F.upper(F.trim("sku_name"))).alias("_name")))
    j = lines.join(names, norm(lines["sku"]) == names["_sk"], "left")
    rule = F.lit(None).cast("int")
    factor = F.lit(None).cast("decimal(5,2)")
    for i, (word, f) in reversed(list(enumerate(rules, start=1))):
        hit = F.col("_name").contains(word)
        rule = F.when(hit, F.lit(i)).otherwise(rule)
        factor = F.when(hit, F.lit(f).cast("decimal(5,2)")).otherwise(factor)
    new_rate = F.when(rule.isNull(), F.col("rate")).otherwise(F.round(F.col("rate") * factor, 2))
    return j.select("line_id", "sku", "rate", rule.alias("rule"), new_rate.cast("decimal(18,2)").alias("new_rate"))


def pending_repricing(spark: SparkSession, base: str) -> DataFrame:
    """Undelivered bill lines repriced by product-name rules."""
    lines = distinct_lines(load(spark, base, "pending_lines").select("line_id", "sku", "rate"))
    return reprice_lines(lines, load(spark, base, "sku_master"), REPRICE_RULES)


PENDING_REPRICING_SQL = """
WITH l AS (SELECT DISTINCT line_id, sku, rate FROM pending_lines),
n AS (SELECT upper(trim(sku)) AS s, min(upper(trim(sku_name))) AS name FROM sku_master GROUP BY 1),
j AS (SELECT l.*, CASE WHEN n.name LIKE '%SOAP%' THEN 1 WHEN n.name LIKE '%SHAMPOO%' THEN 2
                       WHEN n.name LIKE '%WIPES%' THEN 3 END AS rule
      FROM l LEFT JOIN n ON n.s = upper(trim(l.sku)))
SELECT line_id, sku, rate, CAST(rule AS INTEGER) AS rule,
       CAST(CASE rule WHEN 1 THEN round(rate * 0.95, 2) WHEN 2 THEN round(rate * 1.10, 2)
                      WHEN 3 THEN round(rate * 1.05, 2) ELSE rate END AS DECIMAL(18,2)) AS new_rate
FROM j
"""


def retailer_attribute_history(retailers: DataFrame, attributes: list[str]) -> DataFrame:
    """Dated attribute rows ``(dist_code, retailer_code, retailer_id, name, value, created_at)``.

    Each retailer master row states its text attributes as of its
    ``created_at``; unpivoting them gives one dated value per attribute.
    """
    long = retailers.select(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("retailer_code"),
                            "retailer_id", "created_at", *attributes)
    return long.unpivot(["dist_code", "retailer_code", "retailer_id", "created_at"], attributes, "name", "value")


def latest_attribute_yes(history: DataFrame, name: str, distributors: DataFrame) -> DataFrame:
    """Retailers whose latest value of attribute ``name`` reads yes, with region and zone.

    The latest value is picked first (every row at the greatest
    ``created_at`` of a retailer, ties kept) and only then filtered, so an
    older yes does not count once a later row says otherwise.
    """
    from tradeflow.functions.codes import is_yes
    from tradeflow.operators.latest import latest_per_key
    h = history.where(F.col("name") == name)
    latest = latest_per_key(h, ["dist_code", "retailer_code"], "created_at").where(is_yes("value"))
    geo = distributors.groupBy(norm("dist_code").alias("dist_code")).agg(
        F.min("region_code").alias("region_code"), F.min("zone_code").alias("zone_code"))
    return latest.join(geo, "dist_code").select("retailer_id", "dist_code", "retailer_code", "name", "value",
                                                "created_at", "region_code", "zone_code")


def latest_retailer_attribute(spark: SparkSession, base: str, name: str = "key_account") -> DataFrame:
    """Retailers whose latest ``name`` flag is yes, with their distributor's region and zone."""
    history = retailer_attribute_history(load(spark, base, "retailers"), RETAILER_FLAGS)
    return latest_attribute_yes(history, name, load(spark, base, "distributors"))


LATEST_RETAILER_ATTRIBUTE_SQL = """
WITH h AS (SELECT upper(trim(dist_code)) AS dist_code, upper(trim(retailer_code)) AS retailer_code, retailer_id,
                  created_at, 'key_account' AS name, key_account AS value FROM retailers),
l AS (SELECT * FROM h WHERE created_at = (SELECT max(created_at) FROM h h2
                                          WHERE h2.dist_code = h.dist_code AND h2.retailer_code = h.retailer_code)),
g AS (SELECT upper(trim(dist_code)) AS dc, min(region_code) AS region_code, min(zone_code) AS zone_code
      FROM distributors GROUP BY 1)
SELECT l.retailer_id, l.dist_code, l.retailer_code, l.name, l.value, l.created_at, g.region_code, g.zone_code
FROM l JOIN g ON g.dc = l.dist_code WHERE upper(trim(l.value)) = 'Y'
"""


def name_matches(retailers: DataFrame) -> DataFrame:
    """Pairs of codes of one distributor whose names are equal or one character apart.

    Names are compared in lower case with single blanks.  Codes with one name
    collapse before names are compared, and meet again only where they match.
    Names are as many as retailers, so they are merged, not broadcast.
    """
    name = F.trim(F.regexp_replace(F.lower("retailer_name"), r"(?U)\s+", " "))
    held = retailers.select(norm("dist_code").alias("dist_code"), norm("retailer_code").alias("code"), name.alias("name")).distinct()
    equal = held.select("dist_code", F.col("name").alias("a"), F.col("name").alias("b")).distinct().withColumn("edits", F.lit(0))
    near = one_edit_apart(held, "dist_code", "name").withColumn("edits", F.lit(1))
    of_a = held.select("dist_code", F.col("name").alias("a"), F.col("code").alias("_a"))
    of_b = held.select("dist_code", F.col("name").alias("b"), F.col("code").alias("_b"))
    pairs = (equal.unionByName(near).join(of_a.hint("merge"), ["dist_code", "a"])
             .join(of_b.hint("merge"), ["dist_code", "b"]))
    # Equal names meet in both orders, names one edit apart in one.
    return (pairs.where("_a < _b OR (edits = 1 AND _a != _b)")
            .groupBy("dist_code", F.least("_a", "_b").alias("code_a"), F.greatest("_a", "_b").alias("code_b"))
            .agg(F.min("edits").alias("edits")))


def retailer_name_matches(spark: SparkSession, base: str) -> DataFrame:
    """Retailers that a distributor probably entered twice under different codes."""
    return name_matches(load(spark, base, "retailers"))
