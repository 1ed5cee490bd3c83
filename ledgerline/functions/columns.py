"""Column expressions shared by cleaning and reporting.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The analysis window of the dashboard, cohorts and RFM: purchases from the
# first instant (inclusive) to the second (exclusive).
WINDOW_START = dt.datetime(2017, 1, 1)
WINDOW_END = dt.datetime(2018, 9, 1)

DELIVERED = "delivered"

# Delivery status labels.
ON_TIME, LATE, UNKNOWN = "On Time", "Late", "Unknown"

# Raw timestamps are text in exactly this layout.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SECONDS_PER_DAY = 86400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind.

    ``trim`` only removes spaces; this also removes tabs, line breaks and
    no-break spaces. NULL stays NULL.
    """
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def normalize_lower(c: Column | str) -> Column:
    return F.lower(strip_ws(c))


def normalize_upper(c: Column | str) -> Column:
    return F.upper(strip_ws(c))


def parse_timestamp(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; anything else is NULL.

    Impossible days and hours, zero dates, padding and other layouts give
    NULL instead of an error. The result has no time zone.
    """
    c = col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a ``timestamp_ntz``."""
    return F.trunc(col(ts).cast("date"), "month").cast("timestamp_ntz")


def gross(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Price plus freight, exact; NULL when either is NULL."""
    return col(price) + col(freight)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", col(start), col(end)).cast("int")


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` in days, as a double."""
    return F.timestamp_diff("SECOND", col(start), col(end)) / F.lit(SECONDS_PER_DAY)


def delivery_status(delivered: Column | str, estimated: Column | str) -> Column:
    """'Unknown' without both dates, 'On Time' when delivered by the estimate."""
    d, e = col(delivered), col(estimated)
    return (
        F.when(d.isNull() | e.isNull(), F.lit(UNKNOWN))
        .when(d <= e, F.lit(ON_TIME))
        .otherwise(F.lit(LATE))
    )


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_window(ts: Column | str, start: dt.datetime = WINDOW_START, end: dt.datetime = WINDOW_END) -> Column:
    """Half-open time range ``start <= ts < end``."""
    t = col(ts)
    return (t >= ntz_literal(start)) & (t < ntz_literal(end))


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places.

    Computed in exact integer arithmetic on the hundredths, so no double or
    intermediate decimal rounding can move a value across a half cent:
    ``floor((200·|n| + d) / (2·d))`` hundredths, with the sign of ``n``.
    Both operands must be exact: integers or decimals with at most two
    places. NULL when the denominator is zero or NULL, or the numerator is
    NULL.
    """
    n = numerator.cast("decimal(38,2)")
    d = denominator.cast("decimal(38,2)")
    hundredths = F.call_function("div", F.abs(n) * F.lit(200) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (hundredths != 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, signed.cast("double") / F.lit(100.0))


def round_money(amount: Column) -> Column:
    """An exact decimal amount rounded half away from zero to 2 places, as double."""
    return F.round(amount.cast("decimal(38,2)"), 2).cast("double")


def round_percent(part: Column, whole: Column) -> Column:
    """``100 · part / whole`` rounded half away from zero to 2 places."""
    return round_ratio(part.cast("decimal(38,0)") * F.lit(100), whole)


def exact_double(amount: Column) -> Column:
    """An exact decimal as double, unrounded."""
    return amount.cast("double")
