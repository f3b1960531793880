"""Readings that are missing: meters that fell silent, and landed rows that
never reach the enriched layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlayers.functions.columns import as_of_ts
from gridlayers.operators.joins import join_dimension
from gridlayers.operators.layers import reading_rules

HOUR_MICROS = 3_600_000_000


def reading_gaps(readings: DataFrame, as_of, max_gap_hours: float = 24) -> DataFrame:
    """Stretches of more than ``max_gap_hours`` without a reading of a device.

    One row per gap: device_id, gap_start, gap_end, gap_hours and is_open.  A
    device that has been silent for longer than the limit at ``as_of`` has an
    open gap without an end.  Rows without device or time, and rows after
    ``as_of``, don't count.

    Readings within one slice of time as long as the limit are never further
    apart than that, so each device's first and last reading per slice are all
    that has to be put in order; raw rows are only aggregated.
    """
    limit = int(max_gap_hours * HOUR_MICROS)
    now = as_of_ts(as_of)
    slices = (
        readings.where(F.col("device_id").isNotNull() & (F.col("timestamp") <= now))
        .groupBy("device_id", F.expr(f"floor(unix_micros(timestamp) / {limit}D)").alias("slice"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("gap_start"))
    )
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("slice"))
    silent = F.unix_micros(F.coalesce("gap_end", now)) - F.unix_micros("gap_start")
    return (
        slices.withColumn("gap_end", following).withColumn("silent", silent).where(F.col("silent") > limit)
        .select("device_id", "gap_start", "gap_end", (F.col("silent") / HOUR_MICROS).alias("gap_hours"),
                F.col("gap_end").isNull().alias("is_open"))
    )


def rejected_readings(readings: DataFrame, devices: DataFrame, locations: DataFrame) -> DataFrame:
    """Landed readings that the validated or the enriched layer drops.

    ``devices`` and ``locations`` are the validated dimensions.  Adds ``layer``
    (ods: the reading breaks a validation rule; dds: it has no active device or
    no known location) and ``reasons``, the sorted names of the columns that
    break their rule or of the missing partners.  Repeated rows stay.
    """
    broken = F.array_compact(F.array(*[
        F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in sorted(reading_rules().items())]))
    active = devices.where("status = 'active'").select("device_id").distinct().withColumn("_device", F.lit(True))
    known = locations.select("location_id").distinct().withColumn("_location", F.lit(True))
    checked = join_dimension(readings.withColumn("_broken", broken), active, "device_id", "left")
    checked = join_dimension(checked, known, "location_id", "left")
    missing = F.array_compact(F.array(
        F.when(F.col("_device").isNull(), F.lit("device")), F.when(F.col("_location").isNull(), F.lit("location"))))
    invalid = F.size("_broken") > 0
    return (
        checked.withColumn("layer", F.when(invalid, "ods").otherwise("dds"))
        .withColumn("reasons", F.when(invalid, F.col("_broken")).otherwise(missing))
        .where(F.size("reasons") > 0).select(*readings.columns, "layer", "reasons")
    )
