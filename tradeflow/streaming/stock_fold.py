"""The stock request fold run continuously, stock carried between micro-batches.

Requests (undelivered bills) arrive as files in load order.  Each pair
``(distributor, product)`` keeps its remaining stock as streaming state
(``applyInPandasWithState``), initialised from the opening stock -- a
static table joined to the stream -- the first time the pair is seen.
A micro-batch decides the pair's new requests in ``(created_at, line_id)``
order; a request that arrives late is decided in its turn, against the stock
left by then.  Copies are dropped before, by the ids of all lines seen, each
an entry of its own in the stream's state.  So a batch reads and writes the
entries of its own lines and pairs only, however long their history is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tradeflow.functions.calendar import to_timestamp
from tradeflow.functions.codes import norm
from tradeflow.operators.fold import FOLD_SCHEMA
from tradeflow.plans.stock import FOLD_START, opening_stock
from tradeflow.sources.paths import exists
from tradeflow.sources.tables import load
from tradeflow.streaming.sources import stream_files, stream_folder

STATE_SCHEMA = T.StructType([T.StructField("stock", T.LongType())])


def fold_pair(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Decide one pair's requests of a micro-batch against its carried stock."""
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["created_at", "line_id"])
    stock = state.get[0] if state.exists else int(pdf["opening"].iloc[0])
    qty = pdf["qty"].to_numpy(dtype=np.int64)
    accepted = np.zeros(len(pdf), dtype=bool)
    after = np.zeros(len(pdf), dtype=np.int64)
    for i in range(len(qty)):
        if qty[i] <= stock:
            stock -= int(qty[i])
            accepted[i] = True
        after[i] = stock
    state.update((int(stock),))
    yield pd.DataFrame({"line_id": pdf["line_id"].to_numpy(dtype=np.int64), "dist_code": pdf["dist_code"].to_numpy(),
                        "sku": pdf["sku"].to_numpy(), "qty": pdf["qty"].to_numpy(dtype=np.int32),
                        "accepted": accepted, "stock_after": after})


def start_stock_fold(spark: SparkSession, base: str, counts: DataFrame, folder: str, start=FOLD_START,
                     max_files_per_trigger: int | None = None):
    """Start the continuous fold over ``<base>``'s undelivered bills; returns the running query."""
    req = stream_files(spark, base, "pending_lines", max_files_per_trigger)
    req = (req.where((F.col("created_at") >= F.lit(to_timestamp(start))) & (F.col("qty") > 0))
           .select("line_id", norm("dist_code").alias("dist_code"), norm("sku").alias("sku"), "qty", "created_at")
           .dropDuplicates(["line_id"]))
    saved = os.path.join(folder, "opening")
    if not exists(spark, os.path.join(saved, "_SUCCESS")):
        opening_stock(counts, start).write.mode("overwrite").parquet(saved)
    opening = spark.read.parquet(saved)  # totalled once per stream, not in every micro-batch
    req = (req.join(opening, ["dist_code", "sku"], "left")
           .withColumn("opening", F.coalesce(F.col("opening"), F.lit(0)).cast("long")))
    decided = req.groupBy("dist_code", "sku").applyInPandasWithState(
        fold_pair, FOLD_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (decided.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", os.path.join(folder, "checkpoint"))
            .option("path", os.path.join(folder, "decisions")).trigger(availableNow=True).start())


def stream_stock_fold(spark: SparkSession, base: str) -> DataFrame:
    """Run the continuous fold over the landed bills; return every decision."""
    folder = stream_folder(spark, "stock_fold", base)
    start_stock_fold(spark, base, load(spark, base, "stock_counts"), folder).awaitTermination()
    return spark.read.parquet(os.path.join(folder, "decisions")).select(*FOLD_SCHEMA.fieldNames())
