"""Generated tables for load tests, independent of partitioning.

Values come from a hash of the row id and a seed, so the same id always
gets the same values whatever the number of partitions or executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.numbers import random_in_range


def generate_rows(spark: SparkSession, n: int, specs: dict[str, tuple], seed: int = 0,
                  partitions: int | None = None) -> DataFrame:
    """``n`` rows with an ``id`` and columns from ``specs``.

    A spec is ``("int", lo, hi)`` for a bounded integer, ``("name", prefix)``
    for a numbered name such as ``Product-17``, or ``("pick", [values])``.
    """
    df = spark.range(0, n, 1, partitions)
    cols = [F.col("id")]
    for i, (name, spec) in enumerate(specs.items()):
        kind = spec[0]
        if kind == "int":
            cols.append(random_in_range(F.col("id"), spec[1], spec[2], seed + i).alias(name))
        elif kind == "name":
            cols.append(F.concat(F.lit(spec[1]), F.col("id").cast("string")).alias(name))
        elif kind == "pick":
            vals = F.array(*[F.lit(v) for v in spec[1]])
            cols.append(F.element_at(vals, (random_in_range(F.col("id"), 1, len(spec[1]), seed + i)).cast("int"))
                        .alias(name))
        else:
            raise ValueError(f"unknown column spec {spec!r}")
    return df.select(*cols)
