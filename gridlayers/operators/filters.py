"""Row filters and per-row stamps: staging, recency windows, time buckets and
audit columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlayers.functions.columns import as_of_ts

RIVER_MEASURES = ["water_level_m", "flow_rate_m3_s", "power_output_mw"]


def stage_river_flow(df: DataFrame, start_date: str = "2020-01-01", as_of=None) -> DataFrame:
    """Staged river rows: from ``start_date`` on, with time, plant and
    river present; measures as doubles; stamped with ``processed_at``."""
    c = F.col
    kept = df.where(
        (c("timestamp") >= F.to_timestamp(F.lit(start_date)))
        & c("ges_name").isNotNull()
        & c("river_name").isNotNull()
    )
    return kept.select(
        "timestamp", "river_name", "ges_name",
        *[c(m).try_cast("double").alias(m) for m in RIVER_MEASURES],
        as_of_ts(as_of).alias("processed_at"),
    )


def filter_recent(df: DataFrame, col: str, days_back: int = 30, as_of=None,
                  partition_col: str | None = None, partition_format: str | None = None) -> DataFrame:
    """Rows with ``col >= as_of - days_back days``.

    When the table is partitioned by a formatted time value, the same bound is
    also stated on the partition column so whole partitions are pruned at
    planning time (a predicate on the timestamp alone cannot prune them).
    """
    cutoff = as_of_ts(as_of) - F.expr(f"INTERVAL {int(days_back)} DAYS")
    kept = df.where(F.col(col) >= cutoff)
    if partition_col and partition_format:
        kept = kept.where(F.col(partition_col) >= F.date_format(cutoff, partition_format))
    return kept


# Interval names that select a bucket; any other interval means hourly.
BUCKET_INTERVALS = {"1 HOUR": "hour", "1 DAY": "day", "1 MONTH": "month"}


def time_buckets(col: str, interval: str) -> dict[str, Column]:
    """The three bucket columns of ``col`` for an interval, of which one is filled."""
    grain = BUCKET_INTERVALS.get(interval.strip().upper(), "hour")
    ts = F.col(col)
    return {
        "bucket_hour": F.date_trunc("hour", ts) if grain == "hour" else F.lit(None).cast("timestamp"),
        "bucket_day": F.to_date(ts) if grain == "day" else F.lit(None).cast("date"),
        "bucket_month": F.trunc(ts, "month") if grain == "month" else F.lit(None).cast("date"),
    }


def add_time_bucket(df: DataFrame, col: str, interval: str = "1 HOUR") -> DataFrame:
    """Add the hour, day or month bucket of ``col``.

    Exactly one of ``bucket_hour`` (timestamp), ``bucket_day`` (date) and
    ``bucket_month`` (first day of month) is filled; an unknown interval
    behaves as ``1 HOUR``.
    """
    return df.withColumns(time_buckets(col, interval))


def add_audit_columns(df: DataFrame, run_id: str, model_name: str) -> DataFrame:
    """Stamp rows with the run id and model name, keeping ``created_at`` and
    ``updated_at`` as they are."""
    return df.withColumns({"run_id": F.lit(run_id), "model_name": F.lit(model_name)})
