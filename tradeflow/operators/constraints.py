"""Constraint checks, request validation and sequence numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: list[str], primary: bool = False) -> DataFrame:
    """Key values held by more than one row (NULLs compare equal, so a second NULL violates).

    With ``primary`` a NULL in any key column is a violation on its own.
    Returns ``keys`` plus ``rows`` and ``rule``.
    """
    dup = (df.groupBy(*keys).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
           .withColumn("rule", F.lit("duplicate")))
    if not primary:
        return dup
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    nulls = (df.where(any_null).groupBy(*keys).agg(F.count("*").alias("rows"))
             .withColumn("rule", F.lit("null_key")))
    return dup.unionByName(nulls)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: dict[str, str]) -> DataFrame:
    """Child rows whose key has no parent row; a NULL key passes."""
    p = parent.select(*[F.col(pc).alias(f"_p_{cc}") for cc, pc in on.items()]).distinct()
    cond = [child[cc] == p[f"_p_{cc}"] for cc in on]
    present = F.lit(True)
    for cc in on:
        present = present & child[cc].isNotNull()
    return child.where(present).join(p, cond, "left_anti")


REQUEST_FIELDS = ["invoice_no", "customer_id", "customer_name", "addr1", "addr2", "zip"]
ACTIONS = (0, 1, 2, 3)  # query, insert, save, delete


def validate_requests(df: DataFrame) -> DataFrame:
    """Clean invoice requests and give each its first failing validation code (0 when valid).

    Blank text becomes NULL and an action outside 0-3 becomes -1; then, in
    order: 1 bad action; 2 query or delete without a number; 3 insert with a
    number; 4 insert without a customer; 5-9 save without date, customer,
    name, first address line or zip.  The second address line is optional.
    """
    clean = df.select(
        *[c for c in df.columns if c not in REQUEST_FIELDS + ["action"]],
        F.when(F.col("action").isin(*ACTIONS), F.col("action")).otherwise(F.lit(-1)).alias("action"),
        *[F.when(F.trim(F.col(c)) != "", F.col(c)).alias(c) for c in REQUEST_FIELDS])
    a = F.col("action")
    code = (F.when(a == -1, 1)
            .when(a.isin(0, 3) & F.col("invoice_no").isNull(), 2)
            .when((a == 1) & F.col("invoice_no").isNotNull(), 3)
            .when((a == 1) & F.col("customer_id").isNull(), 4)
            .when((a == 2) & F.col("invoice_date").isNull(), 5)
            .when((a == 2) & F.col("customer_id").isNull(), 6)
            .when((a == 2) & F.col("customer_name").isNull(), 7)
            .when((a == 2) & F.col("addr1").isNull(), 8)
            .when((a == 2) & F.col("zip").isNull(), 9)
            .otherwise(0))
    return clean.withColumn("error_code", code.cast("int"))


def sequence_values(position: Column, start: int, increment: int, minimum: int, maximum: int,
                    cycle: bool = False) -> Column:
    """Value of a sequence at 0-based ``position``; exhaustion is an error unless it cycles.

    A cycling ascending sequence restarts at ``minimum``, a descending one at
    ``maximum``.
    """
    if increment == 0:
        raise ValueError("increment must not be 0")
    raw = F.lit(start) + position * F.lit(increment)
    if not cycle:
        out_of_range = (raw > maximum) | (raw < minimum)
        return F.when(out_of_range, F.raise_error(F.lit("sequence exhausted")).cast("long")).otherwise(raw)
    # values before the first wrap, then full cycles over [minimum, maximum]
    if increment > 0:
        first_run = (maximum - start) // increment + 1
        span = (maximum - minimum) // increment + 1
        wrapped = F.lit(minimum) + F.pmod(position - first_run, F.lit(span)) * increment
    else:
        first_run = (start - minimum) // (-increment) + 1
        span = (maximum - minimum) // (-increment) + 1
        wrapped = F.lit(maximum) + F.pmod(position - first_run, F.lit(span)) * increment
    return F.when(position < first_run, raw).otherwise(wrapped).cast("long")
