"""Texts that differ in one character at most, found without comparing all with all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(texts: DataFrame, within: str, text: str) -> DataFrame:
    """Pairs (``within``, a, b) of different texts of one group that a single character turns into each other.

    Two texts are one insertion, deletion or replacement apart only if they
    become equal when each loses a character or none.  Every text is keyed by
    what it becomes (a 64-bit hash for each), texts with a common key are
    compared exactly, and nothing else is.  Characters are code points.

    A text has as many keys as characters, which Spark's size estimate leaves
    out.  The join is therefore a merge join: a broadcast would bring all keys
    to the driver.
    """
    cut = F.expr(f"""array_distinct(array_append(transform(sequence(1, greatest(length({text}), 1)),
        i -> xxhash64(concat(substring({text}, 1, i - 1), substring({text}, i + 1)))), xxhash64({text})))""")
    keyed = texts.select(within, text).distinct().select(within, F.col(text).alias("a"), F.explode(cut).alias("key"))
    pairs = (keyed.hint("merge").join(keyed.withColumnRenamed("a", "b"), [within, "key"])
             .where("a < b").select(within, "a", "b").distinct())
    return pairs.where(F.levenshtein("a", "b", 1) == 1)
