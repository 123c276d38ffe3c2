"""Date and time functions with the source systems' semantics.

Differences count *boundaries crossed* (31 December to 1 January is one
year), weeks start on Sunday with week 1 holding 1 January, month ends clamp,
and fiscal years start in April.  Timestamp arithmetic assumes the session
time zone is UTC (as ``session.build_session`` sets it), because all stored
timestamps are zone-less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.functions.codes import _c

DATETIME_RANGE = (dt.date(1753, 1, 1), dt.date(9999, 12, 31))
SMALLDATETIME_RANGE = (dt.date(1900, 1, 1), dt.date(2079, 6, 6))
DATE_STYLES = {  # conversion style -> pattern
    1: "MM/dd/yy", 101: "MM/dd/yyyy", 103: "dd/MM/yyyy", 111: "yyyy/MM/dd", 112: "yyyyMMdd",
    120: "yyyy-MM-dd HH:mm:ss", 121: "yyyy-MM-dd HH:mm:ss.SSS", 23: "yyyy-MM-dd",
}
LONG_DATE = {"en-US": "EEEE, MMMM d, yyyy", "en-GB": "dd MMMM yyyy", "de-DE": "EEEE, d. MMMM yyyy",
             "fr-FR": "EEEE d MMMM yyyy"}  # culture -> long date pattern
PARSE_FORMATS = ["yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "yyyy-MM-dd",
                 "yyyyMMdd", "MM/dd/yyyy", "yyyy/MM/dd", "MM/dd/yyyy HH:mm:ss"]  # accepted date texts


def now(as_of=None) -> Column:
    """The run's clock: ``as_of`` when given (reproducible runs), else the current local time."""
    return F.lit(as_of) if as_of is not None else F.localtimestamp()


def date_add(unit: str, n: int, col) -> Column:
    """``DATEADD`` by year, quarter, month, week or day (month ends clamp)."""
    c = _c(col)
    u = unit.lower()
    if u in ("year", "yy", "yyyy"):
        return F.add_months(c, 12 * n)
    if u in ("quarter", "qq", "q"):
        return F.add_months(c, 3 * n)
    if u in ("month", "mm", "m"):
        return F.add_months(c, n)
    if u in ("week", "wk", "ww"):
        return F.date_add(c, 7 * n)
    if u in ("day", "dd", "d"):
        return F.date_add(c, n)
    return F.timestamp_add(u.upper(), F.lit(n), c)


def _sunday_week_index(c: Column) -> Column:
    # days since a Sunday epoch, div 7: the Sunday-started week a day belongs to
    return F.floor(F.datediff(F.to_date(c), F.lit(dt.date(1899, 12, 31))) / 7)


def date_diff(unit: str, a, b) -> Column:
    """``DATEDIFF``: boundaries of ``unit`` crossed going from ``a`` to ``b``."""
    x, y = _c(a), _c(b)
    u = unit.lower()
    if u in ("year", "yy", "yyyy"):
        return F.year(y) - F.year(x)
    if u in ("quarter", "qq", "q"):
        return (F.year(y) * 4 + F.quarter(y)) - (F.year(x) * 4 + F.quarter(x))
    if u in ("month", "mm", "m"):
        return (F.year(y) * 12 + F.month(y)) - (F.year(x) * 12 + F.month(x))
    if u in ("week", "wk", "ww"):
        return (_sunday_week_index(y) - _sunday_week_index(x)).cast("int")
    if u in ("day", "dd", "d"):
        return F.datediff(F.to_date(y), F.to_date(x))
    per = {"hour": 3600, "minute": 60, "second": 1}[u]
    ex = F.floor(F.unix_micros(x.cast("timestamp")) / (per * 1_000_000))
    ey = F.floor(F.unix_micros(y.cast("timestamp")) / (per * 1_000_000))
    return (ey - ex).cast("long")


def week_of_year(col) -> Column:
    """Week number with Sunday-started weeks and week 1 holding 1 January."""
    c = F.to_date(_c(col))
    jan1 = F.make_date(F.year(c), F.lit(1), F.lit(1))
    return (F.floor((F.dayofyear(c) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def month_name(col) -> Column:
    return F.date_format(_c(col), "MMMM")


def weekday_name(col) -> Column:
    return F.date_format(_c(col), "EEEE")


def end_of_month(col, months: int = 0) -> Column:
    """``EOMONTH`` with an offset in months."""
    return F.last_day(F.add_months(F.to_date(_c(col)), months))


def days_in_month(col) -> Column:
    return F.dayofmonth(F.last_day(F.to_date(_c(col))))


def date_from_parts(y, m, d) -> Column:
    """``DATEFROMPARTS``: NULL when a part is NULL; an impossible date is an error (ANSI mode)."""
    return F.make_date(_c(y), _c(m), _c(d))


def time_from_parts(h, mi, s, fraction, scale: int) -> Column:
    """``TIMEFROMPARTS`` as microseconds since midnight; ``scale`` 0-7 digits of ``fraction``."""
    if not 0 <= scale <= 7:
        raise ValueError("scale must be between 0 and 7")
    frac = _c(fraction)
    micros = frac * (10 ** (6 - scale)) if scale <= 6 else F.floor(frac / 10)
    bad = (_c(h) > 23) | (_c(mi) > 59) | (_c(s) > 59) | (frac >= 10 ** scale) if scale > 0 else (
        (_c(h) > 23) | (_c(mi) > 59) | (_c(s) > 59))
    secs = _c(h).cast("long") * 3600 + _c(mi).cast("long") * 60 + _c(s).cast("long")
    val = (secs * 1_000_000 + micros.cast("long")).cast("long")
    return F.when(bad, F.raise_error(F.lit("time part out of range")).cast("long")).otherwise(val)


def datetime_from_parts(y, m, d, h, mi, s, fraction=0, scale: int = 3) -> Column:
    """``DATETIMEFROMPARTS`` / ``DATETIME2FROMPARTS`` as a zone-less timestamp (microsecond precision)."""
    if not 0 <= scale <= 7:
        raise ValueError("scale must be between 0 and 7")
    frac = _c(fraction) if not isinstance(fraction, int) else F.lit(fraction)
    secs = _c(s).cast("decimal(16,6)") + (frac.cast("decimal(16,6)") / (10 ** scale)).cast("decimal(16,6)")
    return F.make_timestamp_ntz(_c(y), _c(m), _c(d), _c(h), _c(mi), secs)


def is_date(col, kind: str = "datetime") -> Column:
    """``ISDATE``: 1 when the text reads as a date in an accepted form and in the type's range, else 0."""
    c = _c(col)
    parsed = F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in PARSE_FORMATS])
    lo, hi = SMALLDATETIME_RANGE if kind == "smalldatetime" else DATETIME_RANGE
    ok = parsed.isNotNull() & F.to_date(parsed).between(F.lit(lo), F.lit(hi))
    return F.coalesce(ok.cast("int"), F.lit(0))


def convert_date(col, style: int, length: int | None = None) -> Column:
    """``CONVERT(varchar(length), d, style)``: formatted text cut to the target length."""
    t = F.date_format(_c(col), DATE_STYLES[style])
    return F.substr(t, F.lit(1), F.lit(length)) if length else t


def parse_date(col, style: int) -> Column:
    """Text in a conversion style to a date (NULL when it does not parse)."""
    return F.to_date(F.try_to_timestamp(_c(col), F.lit(DATE_STYLES[style])))


def long_date(col, culture: str = "en-US") -> Column:
    """``FORMAT(d, 'D', culture)``; month and day names follow the JDK's locale data."""
    return F.to_csv(F.struct(F.to_date(_c(col)).alias("d")),
                    {"dateFormat": LONG_DATE[culture], "locale": culture, "sep": "\u0001"})


def round_to_scale(col, scale: int) -> Column:
    """Round a timestamp to ``scale`` fractional digits (0-6), half up, as a ``DATETIME2(scale)`` store."""
    if not 0 <= scale <= 7:
        raise ValueError("scale must be between 0 and 7")
    if scale >= 6:
        return _c(col)
    unit = 10 ** (6 - scale)
    us = F.unix_micros(_c(col).cast("timestamp"))
    return F.timestamp_micros(F.floor((us + unit // 2) / unit) * unit).cast("timestamp_ntz")


def round_to_minute(col) -> Column:
    """``SMALLDATETIME``: seconds of 29.998 and above round up to the next minute."""
    us = F.unix_micros(_c(col).cast("timestamp"))
    return F.timestamp_micros(F.floor((us + 30_002_000) / 60_000_000) * 60_000_000).cast("timestamp_ntz")


def time_of_day(col) -> Column:
    """``TIME``: microseconds since midnight."""
    us = F.unix_micros(_c(col).cast("timestamp"))
    return F.pmod(us, F.lit(86_400_000_000))


def in_days(col, first, last) -> Column:
    """Timestamp within the whole days ``first``..``last``: a half-open range, so the last day counts whole."""
    lo = F.lit(first) if not isinstance(first, Column) else first
    hi = F.lit(last) if not isinstance(last, Column) else last
    c = _c(col)
    return (c >= F.to_timestamp_ntz(F.to_date(lo).cast("string"))) & (
        c < F.to_timestamp_ntz(F.date_add(F.to_date(hi), 1).cast("string")))


def fiscal_year_label(col, start_month: int = 4) -> Column:
    """Fiscal-year label such as ``2021-2022`` for years starting in ``start_month``."""
    y = F.year(F.add_months(F.to_date(_c(col)), -(start_month - 1)))
    return F.concat_ws("-", y.cast("string"), (y + 1).cast("string"))


def age_years(dob, as_of) -> Column:
    """Whole years of age: the year difference, minus one before the birthday."""
    b, a = F.to_date(_c(dob)), F.to_date(_c(as_of))
    before = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - before.cast("int")).cast("int")


def age_ymd(dob, as_of) -> Column:
    """Age as ``struct(years, months, days, text)``, stepping an anchor date forward."""
    b, a = F.to_date(_c(dob)), F.to_date(_c(as_of))
    years = age_years(b, a)
    anchor = F.add_months(b, years * 12)
    months = ((F.year(a) - F.year(anchor)) * 12 + F.month(a) - F.month(anchor)
              - (F.dayofmonth(a) < F.dayofmonth(anchor)).cast("int"))
    anchor2 = F.add_months(anchor, months)
    days = F.datediff(a, anchor2)
    text = F.format_string("%d Years %d Months %d Days", years, months, days)
    return F.struct(years.alias("years"), months.cast("int").alias("months"), days.alias("days"), text.alias("text"))


def tenure_raise(hired, salary, as_of) -> Column:
    """Raise by tenure: years are month boundaries div 12; up to 3 years 12%, up to 5 15%, under 10 20%, else 5%.

    Returns ``struct(years, pct, new_salary)`` with integer arithmetic.
    """
    years = F.floor(date_diff("month", hired, as_of) / 12).cast("int")
    pct = F.when(years <= 3, 12).when(years <= 5, 15).when(years < 10, 20).otherwise(5)
    s = _c(salary)
    return F.struct(years.alias("years"), pct.alias("pct"),
                    (s + F.floor(s * pct / 100)).cast("long").alias("new_salary"))
