"""Posting the maker's bills to the ledgers of distributors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.calendar import to_date
from tradeflow.functions.codes import norm
from tradeflow.operators.keys import dense_ids
from tradeflow.operators.lines import distinct_lines
from tradeflow.operators.transfers import apply_transfers
from tradeflow.session import new_run_id
from tradeflow.sources import journal, sinks
from tradeflow.sources.tables import load


def bill_legs(bills: DataFrame, first_day, last_day) -> DataFrame:
    """What each line of the days' bills to distributors takes from their credit: value and tax, less the discount."""
    lines = bills.where(F.col("account_code").isNull() & F.col("invoice_date").between(F.lit(first_day), F.lit(last_day)))
    value = F.col("subtotal") + F.col("tax_amount") - F.coalesce("discount", F.lit(0))
    return distinct_lines(lines.select("line_id", F.col("invoice_no").alias("batch_id"), norm("dist_code").alias("account"),
                                       (-value).cast("decimal(18,2)").alias("amount"), "created_at"))


def balance_transfers(spark: SparkSession, base: str, as_of="2025-03-29", days: int = 10,
                      credit_limit: int = 1_000_000) -> DataFrame:
    """Post the last days' bills to distributor ledgers, each bill whole or not at all.

    A bill raises what its distributor owes (``outstanding``; missing counts
    as nothing).  In the order in which bills were made, each is posted unless
    that would take the debt above ``credit_limit``; then the bill is held,
    and later, smaller ones may still pass.  Posted bills get consecutive
    numbers that no other run issues.  All decisions are written as a new
    version of ``bill_postings``.

    Returns one row per distributor with bills: its debt before and after,
    and how many bills were posted and held.
    """
    last = to_date(as_of)
    legs = bill_legs(load(spark, base, "company_invoices"), last - dt.timedelta(days - 1), last)
    ledger = load(spark, base, "distributors").groupBy(norm("dist_code").alias("account")).agg(
        F.coalesce(F.sum("outstanding"), F.lit(0)).cast("decimal(18,2)").alias("opening"))
    credit = ledger.select("account", (F.lit(credit_limit) - F.col("opening")).cast("decimal(18,2)").alias("balance"))
    _, status = apply_transfers(credit, legs, "created_at", 0)

    bills = legs.groupBy(F.col("batch_id").alias("invoice_no"), F.col("account").alias("dist_code")).agg(
        (-F.sum("amount")).alias("value")).join(status.withColumnRenamed("batch_id", "invoice_no"), "invoice_no")
    posted, count = dense_ids(bills.where("applied"), ["invoice_no", "dist_code"], 0, "nth")
    first = journal.reserve(spark, sinks.table_dir(spark, sinks.for_source("posting_numbers", base)), count)
    decided = posted.withColumn("posting_no", F.col("nth") + F.lit(first - 1)).drop("nth").unionByName(
        bills.where("NOT applied").withColumn("posting_no", F.lit(None).cast("bigint")))
    _, decided = sinks.write_version(decided, spark, sinks.for_source("bill_postings", base), run_id=new_run_id())

    sums = decided.groupBy("dist_code").agg(
        F.coalesce(F.sum(F.when(F.col("applied"), F.col("value"))), F.lit(0)).alias("raised"),
        F.count_if("applied").alias("bills_posted"), F.count_if(~F.col("applied")).alias("bills_held"))
    return (sums.join(ledger.withColumnRenamed("account", "dist_code"), "dist_code", "left")
            .select("dist_code", "opening", (F.col("opening") + F.col("raised")).cast("decimal(18,2)").alias("outstanding"),
                    "bills_posted", "bills_held"))
