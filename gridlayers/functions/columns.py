"""Scalar column helpers used across layers, marts and checks."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_of_text(as_of: str | _dt.datetime | _dt.date) -> str:
    if isinstance(as_of, _dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(as_of, _dt.date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    return str(as_of)


def as_of_ts(as_of: str | _dt.datetime | _dt.date) -> Column:
    """The job's reference time as a timestamp literal (UTC session)."""
    return F.to_timestamp(F.lit(_as_of_text(as_of)))


def as_of_date(as_of: str | _dt.datetime | _dt.date) -> Column:
    """The calendar date of the job's reference time."""
    return F.to_date(as_of_ts(as_of))


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, ties to even.

    Uses ``rint(x * 10^d) / 10^d`` on the binary value, the usual behaviour of
    float rounding in columnar SQL engines.
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null instead of failing on a zero divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_of(part: Column, total: Column) -> Column:
    """``100 * part / total`` as a double, null when total is 0."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def is_true(cond: Column) -> Column:
    """``cond`` with null mapped to false."""
    return F.coalesce(cond, F.lit(False))


def not_nan(col: Column) -> Column:
    """True for a non-null, non-NaN value."""
    return col.isNotNull() & ~F.isnan(col)


def day_of_week(ts: Column) -> Column:
    """Day of week with Monday = 1 .. Sunday = 7."""
    return F.weekday(ts) + F.lit(1)


def day_category(dow: Column) -> Column:
    """'weekend' for days 6 and 7 (Monday = 1), else 'weekday'."""
    return F.when(dow.isin(6, 7), "weekend").otherwise("weekday")


def season(month: Column) -> Column:
    """Meteorological season of a month number."""
    return (
        F.when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


def time_period(hour: Column) -> Column:
    """Part of day: night 0-5, morning 6-11, afternoon 12-17, evening 18-23."""
    return (
        F.when(hour.between(0, 5), "night")
        .when(hour.between(6, 11), "morning")
        .when(hour.between(12, 17), "afternoon")
        .when(hour.between(18, 23), "evening")
    )


def rating(value: Column, bands: Sequence[tuple[float, str]], otherwise: str,
           higher_is_better: bool = True) -> Column:
    """Label a value by ordered thresholds.

    With ``higher_is_better`` a band applies when ``value >= threshold``,
    otherwise when ``value <= threshold``; the first matching band wins.
    """
    expr = None
    for threshold, label in bands:
        cond = value >= F.lit(threshold) if higher_is_better else value <= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


# Readable byte sizes use binary units; the largest unit whose value is >= 1.
_SIZE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB"]


def readable_size(num_bytes: Column) -> Column:
    """Bytes as text with two decimals in binary units, e.g. '1.50 MiB'."""
    b = num_bytes.cast("double")
    expr = None
    for power in range(len(_SIZE_UNITS) - 1, 0, -1):
        unit = float(1024**power)
        text = F.format_string(f"%.2f {_SIZE_UNITS[power]}", b / F.lit(unit))
        cond = b >= F.lit(unit)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise(F.format_string("%.2f B", b))
