"""Business calendar helpers.

The business calendar (``fiscal_days``) assigns every day a business year
and month (April = 4 starts the year), a week label W1-W5 and a fiscal-year
label such as ``2024-2025``.  It has one row per day, so it is small and
bounded (366 rows a year) and is broadcast wherever it is joined.

Period filters are applied twice: once as a literal date range, which
reaches the Parquet scan as a pushed filter and skips row groups, and once
as an exact semi-join to the calendar's days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_days(fiscal_days: DataFrame, year: int | None = None, month: int | None = None,
                fiscal_year: str | None = None) -> DataFrame:
    """Days of a business month, or of a business year label, or all days."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col("year") == year)
    if month is not None:
        cond = cond & (F.col("month") == month)
    if fiscal_year is not None:
        cond = cond & (F.col("fiscal_year") == fiscal_year)
    return fiscal_days.where(cond)


def day_bounds(days: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Least and greatest day of a (calendar-sized) day set."""
    row = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    return row["lo"], row["hi"]


def restrict_to_days(df: DataFrame, date_col: str, days: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``date_col`` is one of ``days``.

    The literal range pushes down to the scan; the broadcast semi-join keeps
    the answer exact for calendars with gaps.
    """
    lo, hi = day_bounds(days)
    if lo is None:
        return df.where(F.lit(False))
    d = F.broadcast(days.select(F.col("day").alias("_cal_day")))
    return (df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))
              .join(d, F.col(date_col) == d["_cal_day"], "left_semi"))


def with_business_month(df: DataFrame, date_col: str, fiscal_days: DataFrame,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach the business ``year`` and ``month`` (inner: days off the calendar drop)."""
    cols = [F.col("day").alias("_cal_day"), "year", "month", *extra]
    cal = F.broadcast(fiscal_days.select(*cols))
    return df.join(cal, F.col(date_col) == cal["_cal_day"], "inner").drop("_cal_day")


def end_of_day(d: Column) -> Column:
    """Last microsecond of a date, as a zone-less timestamp."""
    return (F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd"))
            + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND"))


def to_date(value) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def to_timestamp(value) -> dt.datetime:
    """Accept a ``datetime`` or an ISO timestamp string."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def day_number(ts: Column) -> Column:
    """Days since 2000-01-01 of a date or timestamp: a monotone day bucket."""
    return F.datediff(F.to_date(ts), F.lit(dt.date(2000, 1, 1)))
