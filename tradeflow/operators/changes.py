"""Change sets between two states of a keyed table, merges and audit messages.

A change set compares a *before* and an *after* state by key with one
full outer join and classifies each differing key as inserted (``I``),
deleted (``D``) or updated (``U``), carrying both row images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_set(before: DataFrame, after: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Keys whose rows differ between ``before`` and ``after``, with ``before_*``/``after_*`` images."""
    b = before.select(*keys, *[F.col(c).alias(f"before_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"after_{c}") for c in cols], F.lit(True).alias("_in_a"))
    j = b.join(a, keys, "full")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}"))
    op = (F.when(F.col("_in_a").isNull(), F.lit("D")).when(F.col("_in_b").isNull(), F.lit("I"))
          .when(differs, F.lit("U")))
    out = j.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select(*keys, "op", *[f"before_{c}" for c in cols], *[f"after_{c}" for c in cols])


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Upsert ``source`` into ``target``: matched keys take source values.

    ``action`` is ``updated`` (in both), ``inserted`` (source only) or
    ``kept`` (target only).  Raises when a source key appears twice.
    """
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"merge source has more than one row for key {dup[0].asDict()}")
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s"))
    j = t.join(s, keys, "full")
    in_s = F.col("_s").isNotNull()
    action = (F.when(in_s & F.col("_t").isNotNull(), F.lit("updated")).when(in_s, F.lit("inserted"))
              .otherwise(F.lit("kept")))
    return j.select(*keys, *[F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in cols],
                    action.alias("action"))


def column_audit(changes: DataFrame, keys: list[str], cols: dict[str, str], label) -> DataFrame:
    """One audit row per changed column of ``U`` changes and one per ``I``/``D`` change.

    ``cols`` maps a column to a Spark SQL format applied to its value
    (``"{}"`` is replaced by the column reference), e.g. a date format.
    ``label`` is a Column naming the row in messages.
    """
    def text(side, c):
        return F.expr(cols[c].format(f"{side}_{c}")).cast("string")
    items = [F.when((F.col("op") == "U") & ~F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}")),
                    F.struct(F.lit(c).alias("column_name"), text("before", c).alias("old_value"),
                             text("after", c).alias("new_value")))
             for c in cols]
    null = F.lit(None).cast("string")
    items.append(F.when(F.col("op").isin("I", "D"),
                        F.struct(null.alias("column_name"), null.alias("old_value"), null.alias("new_value"))))
    rows = changes.select(*keys, "op", label.alias("_label"),
                          F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_c"))
    msg = (F.when(F.col("op") == "I", F.concat(F.col("_label"), F.lit(": inserted")))
           .when(F.col("op") == "D", F.concat(F.col("_label"), F.lit(": deleted")))
           .otherwise(F.concat(F.col("_label"), F.lit(": "), F.col("_c.column_name"), F.lit(" changed from "),
                               F.coalesce(F.col("_c.old_value"), F.lit("NULL")), F.lit(" to "),
                               F.coalesce(F.col("_c.new_value"), F.lit("NULL")))))
    return rows.select(*keys, "op", "_c.column_name", "_c.old_value", "_c.new_value", msg.alias("message"))
