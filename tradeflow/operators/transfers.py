"""Balance changes applied as whole batches, in order, without taking an account below a floor.

A batch is accepted only if every leg can be: whether it can depends on the
batches accepted before it.  Accounts that could not reach the floor even if
every decrease were accepted never stop a batch, so they tie nothing
together; what touches only those is settled set by set.  The remaining
accounts fall into groups that share batches.  Groups are decided in
parallel, the batches of one in order, in a single pass over sorted rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import work_root


def tied_groups(legs: DataFrame) -> DataFrame:
    """(account, tied): accounts of (batch_id, account) with the smallest account that shared batches lead to.

    Labels spread over shared batches and then along each other, so long
    chains of batches need few rounds.
    """
    work_root(legs.sparkSession)
    hubs = legs.groupBy("batch_id").agg(F.min("account").alias("hub"))
    ties = legs.join(hubs, "batch_id").where("account != hub").select("account", "hub").distinct().checkpoint()
    labels = legs.select("account").distinct().withColumn("tied", F.col("account"))
    if ties.isEmpty():
        return labels
    both = ties.unionAll(ties.select(F.col("hub").alias("account"), F.col("account").alias("hub"))).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("account", "hub"), "hub").groupBy("account")
                .agg(F.min("tied").alias("near")))
        spread = labels.join(near, "account", "left").select(
            "account", F.least("tied", F.coalesce("near", "tied")).alias("tied"), F.col("tied").alias("was"))
        onward = spread.select(F.col("account").alias("tied"), F.col("tied").alias("next"))
        spread = spread.join(onward, "tied").select("account", F.col("next").alias("tied"), "was").checkpoint()
        labels = spread.drop("was")
        if spread.where("tied != was").isEmpty():
            return labels


def _decide(floor):
    """Walk batches sorted by group and order, keeping the balances of the group at hand."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, balance = None, {}
        for part in batches:
            stopped = []
            for tied, batch, legs in zip(part["tied"], part["batch_id"], part["legs"]):
                if tied != group:
                    group, balance = tied, {}
                after = {x["account"]: balance.get(x["account"], x["balance"]) + x["change"] for x in legs}
                if any(x["change"] < 0 and after[x["account"]] < floor for x in legs):
                    stopped.append(batch)
                else:
                    balance.update(after)
            yield pd.DataFrame({"batch_id": pd.Series(stopped, dtype=part["batch_id"].dtype)})

    return run


def apply_transfers(balances: DataFrame, legs: DataFrame, order: str = "batch_id", floor=0) -> tuple[DataFrame, DataFrame]:
    """Apply the legs (batch_id, account, amount and ``order``) to (account, balance): whole batches, or nothing of them.

    Batches are decided by ``order``, then by id.  One is refused as a whole
    if it names an unknown account, lacks an amount, or would take an account
    below ``floor`` that it lowers.  Returns the new balances, and one row
    per batch with ``applied`` and ``reason``.
    """
    known = balances.select("account", "balance")
    when = F.min(order).alias("_when")
    changes = (legs.groupBy("batch_id", "account").agg(F.sum("amount").alias("change"), when,
                                                       F.bool_or(F.col("amount").isNull()).alias("missing"))
               .join(known, "account", "left"))
    reason = (F.when(F.bool_or(F.col("balance").isNull()), "unknown account")
              .when(F.bool_or("missing"), "missing amount"))
    checked = changes.groupBy("batch_id").agg(reason.alias("reason"))
    valid = changes.join(checked.where("reason IS NULL"), "batch_id", "left_semi")
    low = (valid.where("change < 0").groupBy("account").agg(F.min("balance").alias("opening"), F.sum("change").alias("all"))
           .where(F.col("opening") + F.col("all") < F.lit(floor)).select("account"))
    tight = valid.join(low, "account", "left_semi")
    rows = (tight.join(tied_groups(tight.select("batch_id", "account")), "account").groupBy("batch_id")
            .agg(F.min("tied").alias("tied"), F.min("_when").alias("_when"),
                 F.collect_list(F.struct("account", "change", "balance")).alias("legs")))
    kind = legs.schema["batch_id"].dataType.simpleString()
    stopped = (rows.repartition("tied").sortWithinPartitions("tied", "_when", "batch_id").select("tied", "batch_id", "legs")
               .mapInPandas(_decide(floor), f"batch_id {kind}").withColumn("below", F.lit("below floor")).checkpoint())
    status = (checked.join(stopped, "batch_id", "left")
              .select("batch_id", F.coalesce("reason", "below").alias("reason"))
              .select("batch_id", F.col("reason").isNull().alias("applied"), "reason"))
    moved = (changes.join(status.where("applied"), "batch_id", "left_semi").groupBy("account")
             .agg(F.sum("change").alias("_moved")))
    new = balances.join(moved, "account", "left").withColumn(
        "balance", (F.col("balance") + F.coalesce("_moved", F.lit(0))).cast(balances.schema["balance"].dataType))
    return new.select(*balances.columns), status
