"""Schema changes on DataFrames: added columns and retyped columns with rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_missing_columns(df: DataFrame, specs: dict[str, str]) -> DataFrame:
    """Add each ``name: type`` column that is missing (as NULL); existing columns are kept."""
    return df.withColumns({n: F.lit(None).cast(t) for n, t in specs.items() if n not in df.columns})


def retype_columns(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Change column types; rows whose present value does not convert are returned as rejects.

    Returns ``(good, rejects)``; rejects carry the original values and a
    ``failed_columns`` array.  Blank text counts as missing, not as bad.
    """
    conv = {c: F.trim(F.col(c)).try_cast(t) for c, t in types.items()}
    bad = F.filter(F.array(*[F.when(F.col(c).isNotNull() & (F.trim(F.col(c).cast("string")) != "")
                                    & conv[c].isNull(), F.lit(c)) for c in types]), lambda x: x.isNotNull())
    tagged = df.withColumn("failed_columns", bad)
    good = (tagged.where(F.size("failed_columns") == 0)
            .select(*[conv[c].alias(c) if c in types else F.col(c) for c in df.columns]))
    rejects = tagged.where(F.size("failed_columns") > 0)
    return good, rejects
