"""Marts (cdm layer) and summary aggregates over enriched readings and feeds.

Every mart is one ``groupBy().agg()``: Spark combines rows map-side before the
shuffle, so a hot device or plant is reduced to one partial row per task and
the shuffle carries only group keys and partial sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlayers.session import ensure_checkpoint_dir
from gridlayers.functions.columns import (
    as_of_date,
    as_of_ts,
    count_where,
    day_category,
    day_of_week,
    pct_of,
    rating,
    round_half_even,
    season,
    time_period,
)
from gridlayers.operators.joins import asof_join, join_dimension

# Anomaly labels counted by the marts: (output prefix, label column, label).
ANOMALY_COUNTS = [
    ("high_consumption", "consumption_anomaly", "high_consumption"),
    ("low_consumption", "consumption_anomaly", "low_consumption"),
    ("voltage_anomaly", "voltage_anomaly", "voltage_anomaly"),
    ("high_temp", "temperature_status", "high_temp"),
    ("low_temp", "temperature_status", "low_temp"),
]

DAILY_KEYS = ["device_id", "location_id", "device_name", "device_type", "manufacturer",
              "location_name", "region", "city", "country"]

# Rating bands: power factor (higher is better), anomaly shares (lower is better).
POWER_FACTOR_BANDS = [(0.95, "excellent"), (0.9, "good"), (0.85, "acceptable")]
CONSUMPTION_STABILITY_BANDS = [(5.0, "excellent"), (10.0, "good"), (20.0, "acceptable")]
VOLTAGE_STABILITY_BANDS = [(1.0, "excellent"), (5.0, "good"), (10.0, "acceptable")]


def _measure_averages() -> list[Column]:
    return [
        F.avg("voltage").alias("avg_voltage"),
        F.avg("current_amp").alias("avg_current"),
        F.avg("power_factor").alias("avg_power_factor"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    ]


def daily_consumption(enriched: DataFrame) -> DataFrame:
    """Daily consumption mart: per day, device and location, energy
    statistics, five anomaly counts and shares, weekend flag and season."""
    c = F.col
    counts = [count_where(c(col) == label).alias(f"{name}_count") for name, col, label in ANOMALY_COUNTS]
    agg = enriched.groupBy(c("day_start").alias("date"), *DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("measurements_count"),
        F.sum("energy_kwh").alias("total_energy_kwh"),
        F.avg("energy_kwh").alias("avg_energy_kwh"),
        F.min("energy_kwh").alias("min_energy_kwh"),
        F.max("energy_kwh").alias("max_energy_kwh"),
        *_measure_averages(),
        *counts,
    )
    percents = {
        f"{name}_percent": round_half_even(pct_of(c(f"{name}_count"), c("measurements_count")))
        for name, _, _ in ANOMALY_COUNTS
    }
    dow = day_of_week(c("date"))
    return agg.withColumns(percents).withColumns(
        {
            "day_of_week": dow,
            "month": F.month("date"),
            "year": F.year("date"),
            "day_category": day_category(dow),
            "season": season(F.month("date")),
        }
    )


def device_performance(enriched: DataFrame) -> DataFrame:
    """Device performance mart: lifetime statistics per device and
    location, active days, daily rates and three ratings.

    Active days are exact distinct days; see :func:`device_active_days_approx`
    for the sketch-based variant.
    """
    c = F.col
    keys = ["device_id", "location_id", "device_name", "device_type", "manufacturer", "model",
            "location_name", "region", "city", "country"]
    events = [count_where(c(col) == label).alias(f"{name}_events") for name, col, label in ANOMALY_COUNTS]
    agg = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_measurements"),
        F.count_distinct("day_start").alias("active_days"),
        F.sum("energy_kwh").alias("total_energy_consumed_kwh"),
        F.avg("energy_kwh").alias("avg_energy_per_measurement_kwh"),
        F.max("energy_kwh").alias("peak_energy_kwh"),
        F.min("energy_kwh").alias("min_energy_kwh"),
        *_measure_averages(),
        *events,
        F.min("timestamp").alias("first_measurement"),
        F.max("timestamp").alias("last_measurement"),
    )
    percents = {
        f"{name}_percent": round_half_even(pct_of(c(f"{name}_events"), c("total_measurements")))
        for name, _, _ in ANOMALY_COUNTS
    }
    period = F.datediff(F.to_date("last_measurement"), F.to_date("first_measurement"))
    out = agg.withColumns(percents).withColumn("measurement_period_days", period)
    first_last = ["first_measurement", "last_measurement"]
    out = out.select(*[c for c in out.columns if c not in first_last and c != "measurement_period_days"],
                     *first_last, "measurement_period_days")
    return out.withColumns(
        {
            "avg_daily_energy_kwh": F.when(c("measurement_period_days") == 0, F.lit(0.0))
            .otherwise(F.try_divide(c("total_energy_consumed_kwh"), c("measurement_period_days").cast("double"))),
            "avg_measurements_per_day": F.try_divide(
                c("total_measurements").cast("double"), c("measurement_period_days").cast("double")
            ),
            "power_factor_rating": rating(c("avg_power_factor"), POWER_FACTOR_BANDS, "poor"),
            "consumption_stability_rating": rating(
                c("high_consumption_percent"), CONSUMPTION_STABILITY_BANDS, "poor", higher_is_better=False
            ),
            "voltage_stability_rating": rating(
                c("voltage_anomaly_percent"), VOLTAGE_STABILITY_BANDS, "poor", higher_is_better=False
            ),
        }
    )


def device_active_days_approx(enriched: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Device mart variant with sketches of active days, whose relative error is ``rsd``.

    A sketch grows with the days it holds, so the many devices with few readings
    take little memory.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    return enriched.groupBy("device_id", "location_id").agg(
        F.count(F.lit(1)).alias("total_measurements"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_micros("day_start"), size)).alias("approx_active_days"),
    )


def exact_percentile(rows: DataFrame, keys, col: str, q: float, name: str) -> DataFrame:
    """Exact percentile (linear interpolation, as Spark's ``percentile``) per
    group without gathering any group into one task.

    Values are range-partitioned on (group keys, value), so every task holds
    sorted slices and a large group spans several tasks.  Each slice is ranked
    locally; the slices' row counts, summed in task order per group, give each
    slice's offset (a window over at most one row per task and group).  Only
    the rows at ranks ``floor(q(n-1))`` and ``ceil(q(n-1))`` survive, and the
    percentile is interpolated from those two values.  Nulls are ignored,
    and a group of nulls gets null; group keys must be non-null.
    """
    c = F.col
    ensure_checkpoint_dir(rows.sparkSession)
    vals = rows.select(*keys, c(col).alias("_v"))
    # Both branches below must see the same slices, so these are stored.
    ordered = vals.repartitionByRange(*[c(k) for k in keys], c("_v").asc_nulls_last()).withColumn(
        "_pid", F.spark_partition_id()).checkpoint()
    local = ordered.withColumn("_r", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(c("_v").asc_nulls_last())) - 1)
    slices = ordered.groupBy("_pid", *keys).agg(F.count("_v").alias("_c"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns({"_off": F.coalesce(F.sum("_c").over(before), F.lit(0)),
                                 "_n": F.sum("_c").over(group)})
    pos = F.lit(float(q)) * (c("_n") - 1).cast("double")
    targets = slices.select("_pid", *keys, "_off", "_n", pos.alias("_pos"), F.floor(pos).alias("_lo"),
                            F.ceil(pos).alias("_hi"))
    rank = c("_r") + c("_off")
    picked = local.join(targets, ["_pid", *keys]).where((rank == c("_lo")) | (rank == c("_hi")))
    ends = picked.groupBy(*keys).agg(
        F.max(F.when(rank == c("_lo"), c("_v"))).alias("_vlo"), F.max(F.when(rank == c("_hi"), c("_v"))).alias("_vhi"),
        F.first("_pos").alias("_pos"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    value = F.when(c("_lo") == c("_hi"), c("_vlo")).otherwise(
        (c("_hi") - c("_pos")) * c("_vlo") + (c("_pos") - c("_lo")) * c("_vhi"))
    return slices.select(*keys).distinct().join(ends.select(*keys, value.alias(name)), list(keys), "left")


#: Readings of an hourly group up to which one task takes its percentile.
CROWDED = 10_000


def _power_columns(df: DataFrame) -> DataFrame:
    c = F.col
    va = c("voltage") * c("current_amp")
    return df.withColumns(
        {
            "_apparent": va,
            "_real": va * c("power_factor"),
            "_reactive": va * F.sqrt(F.lit(1.0) - c("power_factor") * c("power_factor")),
        }
    )


def hourly_consumption_fact(enriched: DataFrame, as_of) -> DataFrame:
    """Hourly consumption fact with electrical power measures, spread and
    exact 95th percentile (linear interpolation).

    Normalised consumption is the mean of kWh over the device's maximum kWh.
    The device is part of the group key, so the maximum is constant within a
    group and the mean of ratios is the group mean over that maximum, never a
    window over a device's rows.  The percentile comes from the same aggregation
    as the other measures.  Only in hours that a hot device fills with over
    ``CROWDED`` readings is it ranked across tasks (:func:`exact_percentile`).
    """
    c = F.col
    rows = _power_columns(enriched).withColumns(
        {"date_key": F.to_date("timestamp"), "hour_key": F.hour("timestamp")})
    keys = ["date_key", "hour_key", "device_id", "location_id", "device_type", "region", "city", "country"]
    rows = rows.withColumn("_group", F.xxhash64(*keys))
    crowded = rows.groupBy("_group").count().where(c("count") > CROWDED).select("_group", F.lit(True).alias("_crowded"))
    rows = rows.join(F.broadcast(crowded), "_group", "left")
    regular = rows.groupBy(*keys).agg(
        F.percentile(F.when(c("_crowded").isNull(), c("energy_kwh")), 0.95).alias("_p95"),
        F.count(F.lit(1)).alias("measurement_count"),
        F.avg("energy_kwh").alias("avg_consumption"),
        F.sum("energy_kwh").alias("total_consumption"),
        F.max("energy_kwh").alias("max_consumption"),
        F.min("energy_kwh").alias("min_consumption"),
        F.avg("voltage").alias("avg_voltage"),
        F.avg("current_amp").alias("avg_current"),
        F.avg("power_factor").alias("avg_power_factor"),
        F.avg("_apparent").alias("avg_apparent_power"),
        F.avg("_real").alias("avg_real_power"),
        F.avg("_reactive").alias("avg_reactive_power"),
        F.stddev_samp("energy_kwh").alias("consumption_stddev"),
        F.min("timestamp").alias("first_measurement_time"),
        F.max("timestamp").alias("last_measurement_time"),
    )
    ranked = exact_percentile(rows.where("_crowded"), keys, "energy_kwh", 0.95, "_ranked")
    agg = regular.join(F.broadcast(ranked), keys, "left").withColumn("consumption_95th_percentile", F.coalesce("_p95", "_ranked"))
    device_max = rows.groupBy("device_id").agg(F.max("energy_kwh").alias("_device_max_kwh"))
    agg = agg.join(device_max, "device_id")
    return agg.select(
        *keys,
        time_period(c("hour_key")).alias("time_period"),
        season(F.month("date_key")).alias("season"),
        "measurement_count", "avg_consumption", "total_consumption", "max_consumption",
        "min_consumption", "avg_voltage", "avg_current", "avg_power_factor", "avg_apparent_power",
        "avg_real_power", "avg_reactive_power",
        F.try_divide(c("avg_consumption"), c("_device_max_kwh")).alias("avg_normalized_consumption"),
        "consumption_stddev", "consumption_95th_percentile", "first_measurement_time", "last_measurement_time",
        as_of_ts(as_of).alias("dbt_updated_at"),
    )


def hourly_energy_p95_approx(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Hourly fact variant with an approximate 95th percentile of energy
    (Greenwald-Khanna sketch, bounded memory per group)."""
    return enriched.groupBy("hour_start", "device_id", "location_id").agg(
        F.count(F.lit(1)).alias("measurement_count"),
        F.percentile_approx("energy_kwh", 0.95, accuracy).alias("p95_energy_kwh"),
    )


def regional_daily_summary(enriched: DataFrame, as_of) -> DataFrame:
    """Daily regional mart per place, device type, part of day and
    season, computed from readings (not from hourly averages).

    A regional group grows with the fleet, so its 95th percentile is ranked
    across tasks (:func:`exact_percentile`);
    distinct devices, locations and device-hours come from a pre-aggregated
    member table.
    """
    c = F.col
    rows = _power_columns(enriched).withColumns(
        {
            "date_key": F.to_date("timestamp"),
            "time_period": time_period(F.hour("timestamp")),
            "season": season(F.month("timestamp")),
        }
    )
    keys = ["date_key", "region", "city", "country", "device_type", "time_period", "season"]
    regular = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_measurements"),
        F.sum("energy_kwh").alias("daily_total_consumption"),
        F.avg("energy_kwh").alias("daily_avg_consumption"),
        F.max("energy_kwh").alias("daily_peak_consumption"),
        F.min("energy_kwh").alias("daily_min_consumption"),
        F.avg("voltage").alias("daily_avg_voltage"),
        F.avg("current_amp").alias("daily_avg_current"),
        F.avg("power_factor").alias("daily_avg_power_factor"),
        F.avg("_real").alias("daily_avg_real_power"),
        F.avg("_apparent").alias("daily_avg_apparent_power"),
        F.avg("_reactive").alias("daily_avg_reactive_power"),
        F.stddev_samp("energy_kwh").alias("daily_consumption_stddev"),
        F.min("timestamp").alias("day_start_time"),
        F.max("timestamp").alias("day_end_time"),
    )
    members = rows.select(*keys, "device_id", "location_id", "hour_start").distinct()
    distinct = members.groupBy(*keys).agg(
        F.count_distinct("device_id").alias("active_devices"),
        F.count_distinct("location_id").alias("active_locations"),
        F.count_distinct("device_id", "hour_start").alias("_device_hours"),
    )
    pct = exact_percentile(rows, keys, "energy_kwh", 0.95, "daily_consumption_95th_percentile")
    agg = regular.join(pct, keys, "left").join(distinct, keys)
    cv = F.try_divide(c("daily_consumption_stddev"), c("daily_avg_consumption"))
    return agg.select(
        *keys,
        "active_devices", "active_locations", "total_measurements", "daily_total_consumption",
        "daily_avg_consumption", "daily_peak_consumption", "daily_min_consumption",
        "daily_avg_voltage", "daily_avg_current", "daily_avg_power_factor", "daily_avg_real_power",
        "daily_avg_apparent_power", "daily_avg_reactive_power", "daily_consumption_stddev",
        "daily_consumption_95th_percentile",
        rating(c("daily_avg_power_factor"), POWER_FACTOR_BANDS, "poor").alias("power_efficiency_rating"),
        F.when(c("daily_avg_consumption") > 200, "high_consumption")
        .when(c("daily_avg_consumption") < 10, "low_consumption")
        .otherwise("normal_consumption").alias("consumption_level"),
        F.when(cv.isNull() | (cv < 0.1), "stable").when(cv < 0.3, "moderate")
        .otherwise("volatile").alias("data_volatility"),
        F.try_divide(c("daily_total_consumption"), c("_device_hours").cast("double"))
        .alias("avg_consumption_per_device_hour"),
        "day_start_time", "day_end_time",
        as_of_ts(as_of).alias("dbt_updated_at"),
    )


def river_daily_summary(clean_river: DataFrame) -> DataFrame:
    """Per date, plant and river: count, mean level, flow and power, min and
    max level."""
    return clean_river.groupBy(F.to_date("timestamp").alias("date"), "ges_name", "river_name").agg(
        F.count(F.lit(1)).alias("measurement_count"),
        F.avg("water_level_m").alias("avg_water_level_m"),
        F.avg("flow_rate_m3_s").alias("avg_flow_rate_m3_s"),
        F.avg("power_output_mw").alias("avg_power_output_mw"),
        F.min("water_level_m").alias("min_water_level_m"),
        F.max("water_level_m").alias("max_water_level_m"),
    )


def energy_daily_totals(validated: DataFrame, start_date: str = "2024-01-01") -> DataFrame:
    """Per date, device and location since ``start_date``: total, count and
    mean of kWh.  The start bound is a plain predicate on ``timestamp``,
    so it reaches the Parquet scan."""
    rows = validated.where(F.col("timestamp") >= F.to_timestamp(F.lit(start_date)))
    return rows.groupBy(F.to_date("timestamp").alias("date"), "device_id", "location_id").agg(
        F.sum("energy_kwh").alias("total_energy_kwh"),
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("energy_kwh").alias("avg_energy_kwh"),
    )


def energy_hourly_totals(validated: DataFrame) -> DataFrame:
    """Per hour, device and location: total kWh."""
    return validated.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "device_id", "location_id").agg(
        F.sum("energy_kwh").alias("total_energy_kwh")
    )


def recent_daily_average(enriched: DataFrame, col: str = "energy_kwh", days: int = 7, as_of=None) -> DataFrame:
    """Daily mean of a measure over the dates since ``as_of - days``."""
    since = F.date_sub(as_of_date(as_of), days)
    rows = enriched.where(F.col("timestamp") >= since.cast("timestamp"))
    return rows.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.avg(col).alias("avg_value"), F.count(F.lit(1)).alias("reading_count")
    )


def daily_counts_on_spine(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Row counts for every date of an inclusive range, 0 on empty days.

    The facts are aggregated to one row per date first; the spine is generated
    by ``sequence`` and holds one row per calendar day, so the final join is
    between two small, calendar-bounded tables.
    """
    start_d, end_d = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    counts = (
        df.where(F.col(ts).isNotNull())
        .select(F.to_date(ts).alias("date"))
        .where(F.col("date").between(start_d, end_d))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )
    spark = df.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(start_d, end_d)).alias("date"))
    return spine.join(F.broadcast(counts), "date", "left").select(
        "date", F.coalesce("reading_count", F.lit(0).cast("bigint")).alias("reading_count")
    )


#: Prices in EUR/MWh that can be real.
PRICE_RANGE = (0, 10_000)


def zone_prices(market: DataFrame, zone: str) -> DataFrame:
    """One price for each time of a trading zone: the mean of its distinct plausible
    prices, so that repeated rows change nothing: (priced_at, price_eur_mwh)."""
    price = F.col("price_eur_mwh")
    known = market.where((F.col("trading_zone") == zone) & price.between(*PRICE_RANGE) & ~F.isnan(price))
    return known.select(F.col("timestamp").alias("priced_at"), price).distinct().groupBy("priced_at").agg(
        F.avg(price).alias("price_eur_mwh"))


def energy_cost_daily(readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Per date, device and location: readings, energy, readings without a price and
    the cost of the others, each at the latest price at or before its time."""
    rows = readings.select("device_id", "location_id", "timestamp", "energy_kwh")
    # There is one price series for all devices, so stretches of time are short.
    priced = asof_join(rows, prices, [], "timestamp", "priced_at", stretch=600)
    return priced.groupBy(F.to_date("timestamp").alias("date"), "device_id", "location_id").agg(
        F.count(F.lit(1)).alias("measurements_count"), F.sum("energy_kwh").alias("total_energy_kwh"),
        F.count_if(F.col("price_eur_mwh").isNull()).alias("unpriced_count"),
        F.sum(F.col("energy_kwh") / 1000 * F.col("price_eur_mwh")).alias("cost_eur"))


def energy_by_version(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Readings of each device by the version of its registry entry that was valid at
    their time; those before the first version, or of unknown devices, have none."""
    rows = readings.select("device_id", "timestamp", "energy_kwh", "power_factor")
    dated = asof_join(rows, versions.select("device_id", "valid_from", "valid_to", "status"), ["device_id"], "timestamp", "valid_from")
    return dated.groupBy("device_id", "valid_from", "valid_to", "status").agg(
        F.count(F.lit(1)).alias("measurements_count"), F.sum("energy_kwh").alias("total_energy_kwh"),
        F.avg("power_factor").alias("avg_power_factor"), F.min("timestamp").alias("first_measurement"),
        F.max("timestamp").alias("last_measurement"))
