"""Column expressions shared by the operators: rounding, shares, labels,
calendar helpers and event-time parsing.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from gridlayers.functions.columns import (
    as_of_date,
    as_of_ts,
    count_where,
    day_category,
    day_of_week,
    is_true,
    not_nan,
    pct_of,
    rating,
    readable_size,
    round_half_even,
    safe_div,
    season,
    time_period,
)

__all__ = [
    "as_of_date",
    "as_of_ts",
    "count_where",
    "day_category",
    "day_of_week",
    "is_true",
    "not_nan",
    "pct_of",
    "rating",
    "readable_size",
    "round_half_even",
    "safe_div",
    "season",
    "time_period",
]
