"""Ranking, top-k and n-th value per group.

Rank filters (``rank() <= k``) are planned by Spark as a ``WindowGroupLimit``
that also runs before the shuffle, so each map task forwards at most k rows
per group and a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, partition: list[str], order: list[Column], k: int,
                    method: str = "row_number", out: str = "pos") -> DataFrame:
    """Rows whose ``method`` rank within ``partition`` is at most ``k``."""
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, fn().over(w)).where(F.col(out) <= k)


def nth_distinct_desc(df: DataFrame, partition: list[str], value: str, n: int) -> DataFrame:
    """The n-th greatest distinct ``value`` per group; groups with fewer give no row.

    ``dense_rank`` gives equal values one rank, so no separate distinct
    (and its shuffle) is needed; the ``<= n`` filter lets Spark cut each
    group to its top ranks before the shuffle, and the final distinct runs
    over the handful of surviving rows.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    ranked = df.select(*partition, value).withColumn("_dr", F.dense_rank().over(w))
    return ranked.where(F.col("_dr") <= n).where(F.col("_dr") == n).drop("_dr").distinct()


def paginate(df: DataFrame, order: list[Column], page: int, size: int,
             position: str = "position") -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of the sorted frame, numbered.

    ``orderBy().offset().limit()`` is planned as a distributed top-k, so only
    ``page*size`` rows per partition travel; the numbering then runs over the
    already-bounded page.
    """
    start = (page - 1) * size
    pg = df.orderBy(*order).offset(start).limit(size)
    w = Window.orderBy(*order)
    return pg.select((F.row_number().over(w) + F.lit(start)).cast("bigint").alias(position),
                     *df.columns)
