"""Codes, text flags and rounding as the source systems mean them.

Distributor, retailer and product codes arrive with stray blanks and mixed
case; they are compared trimmed and upper-cased.  A text flag is meant as
yes only when it reads ``Y`` after the same clean-up; ``N`` is no and NULL
is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm(col) -> Column:
    """Trimmed, upper-cased code; NULL stays NULL."""
    return F.upper(F.trim(_c(col)))


def is_yes(col) -> Column:
    """True only for a flag that reads ``Y`` after clean-up; never NULL."""
    return F.coalesce(norm(col) == F.lit("Y"), F.lit(False))


def is_true(col) -> Column:
    """Boolean column where NULL counts as not true."""
    return F.coalesce(_c(col), F.lit(False))


def parse_flag(col) -> Column:
    """``Y`` -> true, ``N`` -> false, anything else (or NULL) -> NULL."""
    v = norm(col)
    return F.when(v == "Y", F.lit(True)).when(v == "N", F.lit(False))


def flag_unreadable(col) -> Column:
    """A present flag that reads neither ``Y`` nor ``N``."""
    return _c(col).isNotNull() & ~norm(col).isin("Y", "N")


def round_half_away(col, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals and doubles)."""
    return F.round(_c(col), scale)


def money(col) -> Column:
    """Cast to the money type used in every output, ``decimal(18,2)``."""
    return _c(col).cast("decimal(18,2)")


def total(col) -> Column:
    """Cast an aggregated amount to ``decimal(38,2)``."""
    return _c(col).cast("decimal(38,2)")
