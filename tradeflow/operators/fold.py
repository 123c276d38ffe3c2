"""Ordered accept/reject fold of requests against a running stock.

Each request of a ``(distributor, product)`` pair is accepted when its
quantity is at most the remaining stock, which then drops; a rejected
request uses no stock.  The decision depends on every earlier decision of
the same pair, so the fold is sequential *within* a pair and parallel
*across* pairs.

Requests are hash-partitioned by pair and sorted within each partition by
pair and time; ``mapInPandas`` then walks each partition once over Arrow
batches, resetting the stock at every new pair and carrying it across batch
boundaries.  This costs one tight loop per partition instead of a pandas
call per pair, which matters when there are millions of small pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

FOLD_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("dist_code", T.StringType()),
    T.StructField("sku", T.StringType()), T.StructField("qty", T.IntegerType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("stock_after", T.LongType())])


def fold_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold requests already sorted by pair, ``created_at`` and ``line_id``."""
    pair, stock = None, 0
    for pdf in batches:
        dist = pdf["dist_code"].tolist()
        sku = pdf["sku"].tolist()
        qty = pdf["qty"].tolist()
        opening = pdf["opening"].tolist()
        accepted = [False] * len(qty)
        after = [0] * len(qty)
        for i in range(len(qty)):
            key = (dist[i], sku[i])
            if key != pair:
                pair, stock = key, int(opening[i])
            if qty[i] <= stock:
                stock -= qty[i]
                accepted[i] = True
            after[i] = stock
        yield pd.DataFrame({"line_id": pdf["line_id"].to_numpy(dtype=np.int64), "dist_code": dist, "sku": sku,
                            "qty": pdf["qty"].to_numpy(dtype=np.int32), "accepted": accepted,
                            "stock_after": np.asarray(after, dtype=np.int64)})


def fold_requests(requests: DataFrame) -> DataFrame:
    """Fold requests ``(line_id, dist_code, sku, qty, created_at, opening)`` per pair."""
    ordered = (requests.repartition("dist_code", "sku")
               .sortWithinPartitions("dist_code", "sku", "created_at", "line_id"))
    return ordered.mapInPandas(fold_sorted, FOLD_SCHEMA)
