"""Numeric functions with the source systems' semantics.

Integer division truncates toward zero and division by zero is an error;
``ROUND`` rounds half away from zero and can truncate instead; ``AVG`` of an
integer column is a truncated integer; ``POWER`` keeps its input's type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.functions.codes import _c


def int_div(a, b) -> Column:
    """Integer division truncating toward zero; dividing by zero raises (ANSI mode)."""
    return F.call_function("div", _c(a).cast("long"), _c(b).cast("long"))


def int_mod(a, b) -> Column:
    """Remainder with the dividend's sign."""
    return _c(a) % _c(b)


def avg_int(col) -> Column:
    """``AVG`` of an integer column: the mean truncated toward zero, as an integer."""
    c = _c(col)
    return int_div(F.sum(c), F.count(c))


def sql_round(col, n: int = 0, truncate: bool = False) -> Column:
    """``ROUND(x, n)``, half away from zero, or truncation toward zero with ``truncate``."""
    c = _c(col)
    if not truncate:
        return F.round(c, n)
    return F.when(c >= 0, F.floor(c, F.lit(n))).otherwise(F.ceil(c, F.lit(n)))


def power_as(col, exponent, type_name: str) -> Column:
    """``POWER``: the result in the input's type."""
    return F.pow(_c(col), exponent).cast(type_name)


def checked(fn, col) -> Column:
    """``ACOS``/``ASIN`` with the domain checked: outside [-1, 1] is an error, not NaN."""
    c = _c(col)
    return F.when(F.abs(c) > 1, F.raise_error(F.lit("argument outside [-1, 1]")).cast("double")).otherwise(fn(c))


def random_in_range(key, lo: int, hi: int, seed: int = 0) -> Column:
    """A repeatable pseudo-random integer in ``[lo, hi]`` from a key (same on reruns and any partitioning)."""
    return (F.lit(lo) + F.pmod(F.xxhash64(_c(key), F.lit(seed)), F.lit(hi - lo + 1))).cast("long")


def choose(index, *options) -> Column:
    """1-based ``CHOOSE``; NULL when the index is out of range."""
    return F.get(F.array(*[F.lit(o) if not isinstance(o, Column) else o for o in options]), _c(index) - 1)


def iif(cond: Column, a, b) -> Column:
    return F.when(cond, a).otherwise(b)


def isnull_as(col, default, type_name: str) -> Column:
    """``ISNULL``: the result keeps the first argument's type."""
    return F.coalesce(_c(col), F.lit(default)).cast(type_name)


def to_int_lenient(col) -> Column:
    """Text to int as the source system converts implicitly: blank is 0, bad text an error."""
    c = _c(col)
    return F.when(F.trim(c) == "", F.lit(0)).otherwise(F.trim(c).cast("int"))


def try_int(col) -> Column:
    """``TRY_CONVERT(int, ...)``: NULL for text that is not a number."""
    return F.trim(_c(col)).try_cast("int")


def try_money(col) -> Column:
    """Money text, optionally with a currency sign and thousands separators, as ``decimal(18,2)``; NULL if bad."""
    cleaned = F.regexp_replace(F.trim(_c(col)), r"^[^\d\-+.]+|,", "")
    return cleaned.try_cast("decimal(18,2)")


def simple_interest(principal, years, rate) -> Column:
    """Integer simple interest ``p * t * r / 100`` (integer division)."""
    return int_div(_c(principal) * _c(years) * _c(rate), F.lit(100))
