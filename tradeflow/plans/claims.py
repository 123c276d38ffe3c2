"""Claim checks: missing tax data and one status row per claim.

``activities(claim_code, activity_code, scheduler_id, je_generated,
tax_code, s_tax_rate, c_tax_rate, i_tax_rate)``, ``claims(claim_code,
template_code, customer_code, ref_doc)``, ``templates(template_code,
template_month, template_year)``, ``customers(customer_code, state_code,
supplied_by)``, ``plants(plant_code, state_code)``, ``states(state_code,
state_name)`` and ``journal(scheduler_id, ref_doc, batch_no)`` are not part
of the landed feeds and are passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.latest import lookup_first


def claim_tax_gaps(activities: DataFrame, claims: DataFrame, templates: DataFrame, customers: DataFrame,
                   plants: DataFrame, states: DataFrame, since=(2017, 7)) -> DataFrame:
    """Claim activities from ``since`` (year, month) with a missing tax rate or the text 'null' as tax code.

    Each lookup is reduced to one row per key first, so an activity is never
    repeated; origin is the customer's state and destination the supplying
    plant's state.
    """
    cl = lookup_first(claims, ["claim_code"], "template_code", ["template_code", "customer_code"])
    tp = lookup_first(templates, ["template_code"], "template_year", ["template_month", "template_year"])
    cu = lookup_first(customers, ["customer_code"], "state_code", ["state_code", "supplied_by"])
    pl = lookup_first(plants, ["plant_code"], "state_code", ["state_code"]).withColumnRenamed("state_code", "_to_st")
    st = lookup_first(states, ["state_code"], "state_name", ["state_name"])
    j = (activities.join(cl, "claim_code", "left").join(tp, "template_code", "left")
         .join(cu, "customer_code", "left")
         .join(pl, F.col("supplied_by") == pl["plant_code"], "left")
         .join(st.select(F.col("state_code").alias("_fs"), F.col("state_name").alias("from_state")),
               F.col("state_code") == F.col("_fs"), "left")
         .join(st.select(F.col("state_code").alias("_ts"), F.col("state_name").alias("to_state")),
               F.col("_to_st") == F.col("_ts"), "left"))
    period = F.col("template_year") * 100 + F.col("template_month") >= since[0] * 100 + since[1]
    gap = (F.col("s_tax_rate").isNull() | F.col("c_tax_rate").isNull() | F.col("i_tax_rate").isNull()
           | (F.col("tax_code") == "null"))
    return j.where(period & gap).select(*activities.columns, "from_state", "to_state")


def claim_trace(claims: DataFrame, activities: DataFrame, journal: DataFrame) -> DataFrame:
    """One status row per claim from its activities, approvals and journal batches.

    Each child table is aggregated per claim first, then joined, so a claim
    with many activities and batches still gives exactly one row.  Status:
    ``no activities``, ``open`` (no journal entry generated yet),
    ``partly journalled``, ``journalled`` (every activity generated and a
    batch found) or ``generated, no batch``.
    """
    act = activities.groupBy("claim_code").agg(
        F.count("*").alias("activities"), F.sum(F.col("je_generated").cast("int")).alias("generated"),
        F.collect_set("scheduler_id").alias("schedulers"))
    by_sched = (activities.select("claim_code", "scheduler_id").distinct()
                .join(journal.select("scheduler_id", "batch_no").distinct(), "scheduler_id")
                .select("claim_code", "batch_no"))
    by_ref = (claims.select("claim_code", "ref_doc").join(journal.select("ref_doc", "batch_no").distinct(), "ref_doc")
              .select("claim_code", "batch_no"))
    batches = by_sched.unionByName(by_ref).groupBy("claim_code").agg(
        F.count_distinct("batch_no").alias("journal_batches"))
    j = (claims.select("claim_code", "ref_doc").join(act, "claim_code", "left").join(batches, "claim_code", "left")
         .fillna({"activities": 0, "generated": 0, "journal_batches": 0}))
    status = (F.when(F.col("activities") == 0, F.lit("no activities"))
              .when(F.col("generated") == 0, F.lit("open"))
              .when(F.col("generated") < F.col("activities"), F.lit("partly journalled"))
              .when(F.col("journal_batches") > 0, F.lit("journalled"))
              .otherwise(F.lit("generated, no batch")))
    return j.withColumn("status", status)
