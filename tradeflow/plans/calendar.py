"""Business calendar reports: reporting weeks and month bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources.tables import load


def week_end_of(d: Column) -> Column:
    """The day itself when it is a Saturday, else the latest Saturday before it."""
    return F.date_sub(d, F.dayofweek(d) % 7)


def week_of_month(d: Column) -> Column:
    """Sunday-started week of ``d``'s calendar month; the week holding the 1st is 1."""
    first = F.trunc(d, "month")
    return (F.floor((F.dayofmonth(d) + F.dayofweek(first) - 2) / 7) + 1).cast("int")


def last_complete_week(as_of) -> tuple[dt.date, dt.date]:
    """``(week_start, week_end)`` of the last complete Sunday-Saturday week."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    back = (d.isoweekday() + 1) % 7  # Saturday -> 0, Sunday -> 1, ... Friday -> 6
    end = d - dt.timedelta(days=back)
    return end - dt.timedelta(days=6), end


def reporting_weeks(fiscal_days: DataFrame) -> DataFrame:
    """For every calendar day, its last complete reporting week and week labels."""
    days = fiscal_days.select(F.col("day").alias("as_of"))
    w = days.select("as_of", week_end_of(F.col("as_of")).alias("week_end"))
    labels = F.broadcast(fiscal_days.select(F.col("day").alias("_d"), F.col("week").alias("week_label")))
    out = w.join(labels, w["week_end"] == labels["_d"], "left")
    return out.select("as_of", F.date_sub("week_end", 6).alias("week_start"), "week_end",
                      week_of_month(F.col("week_end")).alias("week_of_month"), "week_label")


def reporting_week(spark: SparkSession, base: str) -> DataFrame:
    """Reporting week of every day of the business calendar."""
    return reporting_weeks(load(spark, base, "fiscal_days"))


REPORTING_WEEK_SQL = """
WITH w AS (SELECT day AS as_of, day - CAST((dayofweek(day) + 1) % 7 AS INTEGER) AS week_end FROM fiscal_days)
SELECT w.as_of, w.week_end - 6 AS week_start, w.week_end,
       CAST((day(w.week_end) + dayofweek(date_trunc('month', w.week_end)) + 1 - 2) // 7 + 1 AS INTEGER) AS week_of_month,
       f.week AS week_label
FROM w LEFT JOIN fiscal_days f ON f.day = w.week_end
"""


def period_bounds(fiscal_days: DataFrame) -> DataFrame:
    """First and last day of each business month, and the month before it."""
    g = fiscal_days.groupBy("year", "month").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"),
        F.min("fiscal_year").alias("fiscal_year"))
    jan = F.col("month") == 1
    return g.select("year", "month", "first_day", "last_day", "days",
                    F.when(jan, F.col("year") - 1).otherwise(F.col("year")).cast("int").alias("prev_year"),
                    F.when(jan, F.lit(12)).otherwise(F.col("month") - 1).cast("int").alias("prev_month"),
                    "fiscal_year")


def fiscal_period_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Bounds of every business month with its previous month."""
    return period_bounds(load(spark, base, "fiscal_days"))


FISCAL_PERIOD_BOUNDS_SQL = """
SELECT year, month, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       CAST(CASE WHEN month = 1 THEN year - 1 ELSE year END AS INTEGER) AS prev_year,
       CAST(CASE WHEN month = 1 THEN 12 ELSE month - 1 END AS INTEGER) AS prev_month,
       min(fiscal_year) AS fiscal_year
FROM fiscal_days GROUP BY year, month
"""


def previous_business_month(fiscal_days: DataFrame, as_of) -> tuple[int, int] | None:
    """``(year, month)`` before the business month holding ``as_of``."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    row = fiscal_days.where(F.col("day") == F.lit(d)).select("year", "month").first()
    if row is None:
        return None
    y, m = row["year"], row["month"]
    return (y - 1, 12) if m == 1 else (y, m - 1)
