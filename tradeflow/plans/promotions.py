"""Promotion payouts and order eligibility.

The payout, product-limit, channel-activation and zone-scheme tables these
jobs read are not part of the landed feeds, so the functions take them as
DataFrames with the columns listed in each docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.calendar import day_bounds, period_days, to_date
from tradeflow.functions.codes import norm


def scheme_payout(schedules: DataFrame, reports: DataFrame, details: DataFrame, fiscal_days: DataFrame,
                  year: int, month: int, archive: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Payout lines of the schedules that start in a business month.

    ``schedules(schedule_id, start_date)``, ``reports(report_id,
    schedule_id)``, ``details(report_id, dist_code, scheme_code, invoice_no,
    sku, scheme_type, amount, invoice_date, retailer_code, claimable)``.
    ``archive`` optionally adds older ``(reports, details)`` tables.  Dates
    are reported as ``yyyyMMdd`` text, as the payout file expects.
    """
    lo, hi = day_bounds(period_days(fiscal_days, year, month))
    if archive is not None:
        reports = reports.unionByName(archive[0])
        details = details.unionByName(archive[1])
    starting = schedules.where(F.to_date("start_date").between(F.lit(lo), F.lit(hi))).select("schedule_id")
    rep = reports.join(starting, "schedule_id", "left_semi").select("report_id").distinct()
    d = details.join(rep, "report_id", "left_semi")
    return d.select("dist_code", "scheme_code", "invoice_no", "sku", "scheme_type", "amount",
                    F.date_format(F.to_date("invoice_date"), "yyyyMMdd").alias("timestamp"), "retailer_code",
                    "claimable")


def order_eligibility(lines: DataFrame, distributors: DataFrame, limits: DataFrame, activations: DataFrame,
                      schemes: DataFrame, as_of) -> DataFrame:
    """Drop ineligible order lines and add live zone-scheme quantities.

    ``lines(dist_code, sku, allocation_qty, multiplier, ...)``;
    ``limits(sku, starts, ends, limit_type, deleted)`` -- a promotion
    product (``limit_type`` PROMO) whose limit ended before ``as_of`` is
    dropped; ``activations(sku, channel, deleted)`` -- a product activated
    only for other channels than the distributor's is dropped;
    ``schemes(zone_code, sku, valid_from, valid_to, base_qty, free_qty,
    active, deleted)`` -- a live scheme of the distributor's zone covering
    ``as_of`` adds its base and free quantities, only to lines without an
    allocation or a multiplier.
    """
    day = to_date(as_of)
    dist = distributors.select(norm("dist_code").alias("_dc"), "zone_code", norm("channel").alias("_ch"))
    j = lines.join(dist, norm(lines["dist_code"]) == dist["_dc"], "left")
    expired = (limits.where(~F.coalesce(F.col("deleted"), F.lit(False)) & (norm("limit_type") == "PROMO")
                            & (F.to_date("ends") < F.lit(day)))
               .select(norm("sku").alias("_sk")).distinct())
    j = j.join(expired, norm(j["sku"]) == expired["_sk"], "left_anti")
    act = activations.where(~F.coalesce(F.col("deleted"), F.lit(False))).select(
        norm("sku").alias("_sk"), norm("channel").alias("_ach"))
    any_act = act.select("_sk").distinct().withColumn("_has_act", F.lit(True))
    own = act.select("_sk", F.col("_ach").alias("_ch")).distinct().withColumn("_own", F.lit(True))
    j = (j.withColumn("_sk", norm("sku")).join(any_act, "_sk", "left").join(own, ["_sk", "_ch"], "left")
         .where(F.col("_has_act").isNull() | F.col("_own").isNotNull()))
    live = schemes.where(F.coalesce(F.col("active"), F.lit(False)) & ~F.coalesce(F.col("deleted"), F.lit(False))
                         & (F.lit(day).between(F.to_date("valid_from"), F.to_date("valid_to")))
                         & ((F.coalesce("base_qty", F.lit(0)) > 0) | (F.coalesce("free_qty", F.lit(0)) > 0)))
    sch = live.groupBy("zone_code", norm("sku").alias("_sk")).agg(
        F.sum(F.coalesce("base_qty", F.lit(0))).alias("_base"), F.sum(F.coalesce("free_qty", F.lit(0))).alias("_free"))
    j = j.join(sch, ["zone_code", "_sk"], "left")
    plain = (F.coalesce("allocation_qty", F.lit(0)) == 0) & (F.coalesce("multiplier", F.lit(0)) == 0)
    out = (j.withColumn("base_qty", F.when(plain, F.coalesce("_base", F.lit(0))).otherwise(F.lit(0)))
           .withColumn("free_qty", F.when(plain, F.coalesce("_free", F.lit(0))).otherwise(F.lit(0))))
    return out.select(*lines.columns, "base_qty", "free_qty")
