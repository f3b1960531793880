"""Meter reading jobs: the layered build and the marts on top of it.

Each job takes ``(spark, source_dir)`` where ``source_dir`` holds the landed
tables, plus keyword parameters (``as_of``, a warehouse root).  Jobs that
publish tables write them under the warehouse and return the stored table, so
lineage is cut at every published layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.operators import layers, marts
from gridlayers.operators.filters import filter_recent, time_buckets
from gridlayers.operators.incremental import snapshot_scd2
from gridlayers.operators.maintenance import content_hash
from gridlayers.operators.reading_losses import reading_gaps, rejected_readings
from gridlayers.session import DEFAULT_AS_OF, ensure_utc
from gridlayers.sources.batches import BatchTable, LoadLedger
from gridlayers.sources.tables import READINGS_COLUMNS, read_table
from gridlayers.sources.warehouse import Warehouse
from gridlayers.sources.writers import write_partitioned

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the layered build.  Views carry the landed table
# names; every statement states the same result as the job beside it.
# ---------------------------------------------------------------------------

ODS_READINGS_SQL = """
SELECT device_id, location_id, "timestamp", energy_kwh, voltage, current_amp, power_factor,
       temperature, humidity, raw_data,
       TIMESTAMPTZ '2024-10-01 00:00:00+00' AS inserted_at, 'raw_data' AS source,
       energy_kwh * voltage * current_amp * power_factor AS calculated_power_w,
       CASE WHEN temperature > 80 THEN 'high_temp' WHEN temperature < 0 THEN 'low_temp'
            ELSE 'normal_temp' END AS temperature_status,
       CASE WHEN humidity > 80 THEN 'high_humidity' WHEN humidity < 20 THEN 'low_humidity'
            ELSE 'normal_humidity' END AS humidity_status
FROM energy_consumption_raw
WHERE device_id IS NOT NULL AND location_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND NOT isnan(energy_kwh) AND energy_kwh > 0
  AND NOT isnan(voltage) AND voltage BETWEEN 180 AND 250
  AND NOT isnan(current_amp) AND current_amp > 0
  AND NOT isnan(power_factor) AND power_factor BETWEEN 0.5 AND 1.0
  AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 100
  AND NOT isnan(humidity) AND humidity BETWEEN 0 AND 100
"""

ODS_DEVICES_SQL = """
SELECT d.*, TIMESTAMPTZ '2024-10-01 00:00:00+00' AS inserted_at, 'raw_data' AS source,
       CASE WHEN device_type IN ('electricity_meter', 'solar_panel', 'wind_turbine') THEN 'energy_generation'
            WHEN device_type = 'battery' THEN 'energy_storage' ELSE 'other' END AS device_category,
       CASE WHEN last_maintenance_date < DATE '2023-10-01' THEN 'maintenance_overdue'
            WHEN last_maintenance_date < DATE '2024-04-01' THEN 'maintenance_due_soon'
            ELSE 'maintenance_ok' END AS maintenance_status,
       CAST(date_diff('day', installation_date, DATE '2024-10-01') AS INTEGER) AS days_since_installation
FROM devices_raw d
WHERE device_id IS NOT NULL AND device_name IS NOT NULL AND device_type IS NOT NULL
  AND location_id IS NOT NULL AND manufacturer IS NOT NULL AND model IS NOT NULL
  AND installation_date IS NOT NULL
  AND status IN ('active', 'inactive', 'maintenance', 'error')
"""

ODS_LOCATIONS_SQL = """
SELECT l.*, TIMESTAMPTZ '2024-10-01 00:00:00+00' AS inserted_at, 'raw_data' AS source,
       CASE WHEN country = 'Russia' THEN 'domestic' ELSE 'international' END AS location_type,
       CASE WHEN region IN ('North', 'South', 'East', 'West', 'Central') THEN 'main_region'
            ELSE 'other_region' END AS region_category,
       CAST(CASE timezone WHEN 'Europe/Moscow' THEN 3 WHEN 'Europe/Kaliningrad' THEN 2
                 WHEN 'Asia/Vladivostok' THEN 10 ELSE 0 END AS INTEGER) AS timezone_offset_hours
FROM locations_raw l
WHERE location_id IS NOT NULL AND location_name IS NOT NULL AND region IS NOT NULL
  AND city IS NOT NULL AND timezone IS NOT NULL AND country IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

DDS_READINGS_SQL = f"""
WITH r AS ({ODS_READINGS_SQL}), d AS ({ODS_DEVICES_SQL}), l AS ({ODS_LOCATIONS_SQL})
SELECT r.device_id, r.location_id, r."timestamp", r.energy_kwh, r.energy_kwh * 1000 AS energy_wh,
       r.voltage, r.current_amp, r.power_factor,
       r.calculated_power_w / (r.voltage * r.current_amp) AS actual_power_factor,
       r.voltage * r.current_amp AS apparent_power_va, r.calculated_power_w,
       r.temperature, r.humidity, r.temperature_status, r.humidity_status,
       CASE WHEN r.energy_kwh > 200 THEN 'high_consumption' WHEN r.energy_kwh < 10 THEN 'low_consumption'
            ELSE 'normal_consumption' END AS consumption_anomaly,
       CASE WHEN r.voltage > 240 OR r.voltage < 200 THEN 'voltage_anomaly' ELSE 'normal_voltage' END
            AS voltage_anomaly,
       d.device_name, d.device_type, d.device_category, d.manufacturer, d.model,
       d.status AS device_status, d.maintenance_status AS device_maintenance_status,
       l.location_name, l.region, l.city, l.country, l.location_type, l.region_category,
       l.timezone_offset_hours,
       date_trunc('hour', r."timestamp") AS hour_start, date_trunc('day', r."timestamp") AS day_start,
       CAST(date_trunc('month', r."timestamp") AS DATE) AS month_start,
       CAST(isodow(r."timestamp") AS INTEGER) AS day_of_week,
       CAST(hour(r."timestamp") AS INTEGER) AS hour_of_day,
       r.inserted_at, r.source
FROM r JOIN d ON r.device_id = d.device_id AND d.status = 'active'
       JOIN l ON r.location_id = l.location_id
"""


def _anomaly_sql(suffix: str, total: str) -> str:
    parts = []
    for name, col, label in marts.ANOMALY_COUNTS:
        parts.append(f"CAST(count_if(coalesce({col} = '{label}', false)) AS BIGINT) AS {name}_{suffix}")
    for name, col, label in marts.ANOMALY_COUNTS:
        parts.append(
            f"round_even(100.0::DOUBLE * count_if(coalesce({col} = '{label}', false)) / {total} * 100, 0) / 100"
            f" AS {name}_percent"
        )
    return ",\n       ".join(parts)


DAILY_CONSUMPTION_MART_SQL = f"""
WITH e AS ({DDS_READINGS_SQL})
SELECT day_start AS date, device_id, location_id, device_name, device_type, manufacturer,
       location_name, region, city, country,
       count(*) AS measurements_count, sum(energy_kwh) AS total_energy_kwh,
       avg(energy_kwh) AS avg_energy_kwh, min(energy_kwh) AS min_energy_kwh,
       max(energy_kwh) AS max_energy_kwh, avg(voltage) AS avg_voltage, avg(current_amp) AS avg_current,
       avg(power_factor) AS avg_power_factor, avg(temperature) AS avg_temperature,
       avg(humidity) AS avg_humidity,
       {_anomaly_sql("count", "count(*)")},
       CAST(isodow(day_start) AS INTEGER) AS day_of_week, CAST(month(day_start) AS INTEGER) AS month,
       CAST(year(day_start) AS INTEGER) AS year,
       CASE WHEN isodow(day_start) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_category,
       CASE WHEN month(day_start) IN (12, 1, 2) THEN 'winter' WHEN month(day_start) IN (3, 4, 5) THEN 'spring'
            WHEN month(day_start) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM e
GROUP BY ALL
"""

DEVICE_PERFORMANCE_MART_SQL = f"""
WITH e AS ({DDS_READINGS_SQL}),
a AS (
SELECT device_id, location_id, device_name, device_type, manufacturer, model, location_name, region,
       city, country,
       count(*) AS total_measurements, count(DISTINCT day_start) AS active_days,
       sum(energy_kwh) AS total_energy_consumed_kwh, avg(energy_kwh) AS avg_energy_per_measurement_kwh,
       max(energy_kwh) AS peak_energy_kwh, min(energy_kwh) AS min_energy_kwh,
       avg(voltage) AS avg_voltage, avg(current_amp) AS avg_current, avg(power_factor) AS avg_power_factor,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       {_anomaly_sql("events", "count(*)")},
       min("timestamp") AS first_measurement, max("timestamp") AS last_measurement,
       CAST(date_diff('day', CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE)) AS INTEGER)
            AS measurement_period_days
FROM e GROUP BY ALL)
SELECT *,
       CASE WHEN measurement_period_days = 0 THEN 0.0
            ELSE total_energy_consumed_kwh / measurement_period_days END AS avg_daily_energy_kwh,
       CASE WHEN measurement_period_days = 0 THEN NULL
            ELSE total_measurements::DOUBLE / measurement_period_days END AS avg_measurements_per_day,
       CASE WHEN avg_power_factor >= 0.95 THEN 'excellent' WHEN avg_power_factor >= 0.9 THEN 'good'
            WHEN avg_power_factor >= 0.85 THEN 'acceptable' ELSE 'poor' END AS power_factor_rating,
       CASE WHEN high_consumption_percent <= 5 THEN 'excellent' WHEN high_consumption_percent <= 10 THEN 'good'
            WHEN high_consumption_percent <= 20 THEN 'acceptable' ELSE 'poor' END
            AS consumption_stability_rating,
       CASE WHEN voltage_anomaly_percent <= 1 THEN 'excellent' WHEN voltage_anomaly_percent <= 5 THEN 'good'
            WHEN voltage_anomaly_percent <= 10 THEN 'acceptable' ELSE 'poor' END AS voltage_stability_rating
FROM a
"""

ENERGY_DAILY_TOTALS_SQL = f"""
WITH r AS ({ODS_READINGS_SQL})
SELECT CAST("timestamp" AS DATE) AS date, device_id, location_id, sum(energy_kwh) AS total_energy_kwh,
       count(*) AS reading_count, avg(energy_kwh) AS avg_energy_kwh
FROM r WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
GROUP BY ALL
"""

ENERGY_HOURLY_TOTALS_SQL = f"""
WITH r AS ({ODS_READINGS_SQL})
SELECT date_trunc('hour', "timestamp") AS hour_start, device_id, location_id,
       sum(energy_kwh) AS total_energy_kwh
FROM r GROUP BY ALL
"""

RECENT_DAILY_AVERAGE_SQL = f"""
WITH e AS ({DDS_READINGS_SQL})
SELECT CAST("timestamp" AS DATE) AS date, avg(energy_kwh) AS avg_value, count(*) AS reading_count
FROM e WHERE CAST("timestamp" AS DATE) >= DATE '2024-09-24'
GROUP BY ALL
"""

DAILY_READING_COUNTS_SPINE_SQL = """
WITH spine AS (SELECT CAST(d AS DATE) AS date
               FROM range(DATE '2023-09-25', DATE '2024-10-06', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST("timestamp" AS DATE) AS date, count(*) AS n FROM energy_consumption_raw
      WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT spine.date, CAST(coalesce(c.n, 0) AS BIGINT) AS reading_count
FROM spine LEFT JOIN c ON spine.date = c.date
"""

LOCATION_DIMENSION_SQL = """
SELECT location_id, location_name, region, city, timezone, latitude, longitude, address, postal_code,
       country, latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates,
       coalesce(address IS NOT NULL AND trim(address) <> '', false) AS has_address,
       CASE WHEN is_active = 1 THEN 'active' ELSE 'inactive' END AS business_status,
       TIMESTAMPTZ '2024-10-01 00:00:00+00' AS updated_at
FROM location_catalog
"""

RECENT_READINGS_FILTER_SQL = """
SELECT * FROM energy_consumption_raw WHERE "timestamp" >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
"""

READINGS_TIME_BUCKET_SQL = """
SELECT i.interval, device_id, "timestamp", energy_kwh,
       CASE WHEN i.interval NOT IN ('1 DAY', '1 MONTH') THEN date_trunc('hour', "timestamp") END AS bucket_hour,
       CASE WHEN i.interval = '1 DAY' THEN CAST("timestamp" AS DATE) END AS bucket_day,
       CASE WHEN i.interval = '1 MONTH' THEN CAST(date_trunc('month', "timestamp") AS DATE) END AS bucket_month
FROM energy_consumption_raw,
     (VALUES ('1 HOUR'), ('1 DAY'), ('1 MONTH'), ('15 MINUTE')) i(interval)
"""


_TIME_PERIOD_SQL = """CASE WHEN hour("timestamp") BETWEEN 0 AND 5 THEN 'night'
            WHEN hour("timestamp") BETWEEN 6 AND 11 THEN 'morning'
            WHEN hour("timestamp") BETWEEN 12 AND 17 THEN 'afternoon' ELSE 'evening' END"""
_SEASON_SQL = """CASE WHEN month("timestamp") IN (12, 1, 2) THEN 'winter' WHEN month("timestamp") IN (3, 4, 5) THEN 'spring'
            WHEN month("timestamp") IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END"""

HOURLY_CONSUMPTION_FACT_SQL = f"""
WITH e AS ({DDS_READINGS_SQL}),
m AS (SELECT device_id, max(energy_kwh) AS device_max FROM e GROUP BY device_id)
SELECT CAST("timestamp" AS DATE) AS date_key, CAST(hour("timestamp") AS INTEGER) AS hour_key, e.device_id,
       location_id, device_type, region, city, country,
       {_TIME_PERIOD_SQL} AS time_period,
       {_SEASON_SQL} AS season,
       count(*) AS measurement_count, avg(energy_kwh) AS avg_consumption, sum(energy_kwh) AS total_consumption,
       max(energy_kwh) AS max_consumption, min(energy_kwh) AS min_consumption, avg(voltage) AS avg_voltage,
       avg(current_amp) AS avg_current, avg(power_factor) AS avg_power_factor,
       avg(voltage * current_amp) AS avg_apparent_power,
       avg(voltage * current_amp * power_factor) AS avg_real_power,
       avg(voltage * current_amp * sqrt(1.0 - power_factor * power_factor)) AS avg_reactive_power,
       avg(energy_kwh / device_max) AS avg_normalized_consumption,
       stddev_samp(energy_kwh) AS consumption_stddev,
       quantile_cont(energy_kwh, 0.95) AS consumption_95th_percentile,
       min("timestamp") AS first_measurement_time, max("timestamp") AS last_measurement_time,
       TIMESTAMPTZ '2024-10-01 00:00:00+00' AS dbt_updated_at
FROM e JOIN m ON e.device_id = m.device_id
GROUP BY ALL
"""

REGIONAL_DAILY_SUMMARY_SQL = f"""
WITH e AS ({DDS_READINGS_SQL}),
r AS (SELECT *, CAST("timestamp" AS DATE) AS date_key, {_TIME_PERIOD_SQL} AS time_period,
             {_SEASON_SQL} AS season FROM e),
a AS (
SELECT date_key, region, city, country, device_type, time_period, season,
       count(DISTINCT device_id) AS active_devices, count(DISTINCT location_id) AS active_locations,
       count(*) AS total_measurements, sum(energy_kwh) AS daily_total_consumption,
       avg(energy_kwh) AS daily_avg_consumption, max(energy_kwh) AS daily_peak_consumption,
       min(energy_kwh) AS daily_min_consumption, avg(voltage) AS daily_avg_voltage,
       avg(current_amp) AS daily_avg_current, avg(power_factor) AS daily_avg_power_factor,
       avg(voltage * current_amp * power_factor) AS daily_avg_real_power,
       avg(voltage * current_amp) AS daily_avg_apparent_power,
       avg(voltage * current_amp * sqrt(1.0 - power_factor * power_factor)) AS daily_avg_reactive_power,
       stddev_samp(energy_kwh) AS daily_consumption_stddev,
       quantile_cont(energy_kwh, 0.95) AS daily_consumption_95th_percentile,
       count(DISTINCT (device_id, hour_start)) AS device_hours,
       min("timestamp") AS day_start_time, max("timestamp") AS day_end_time
FROM r GROUP BY date_key, region, city, country, device_type, time_period, season)
SELECT date_key, region, city, country, device_type, time_period, season, active_devices, active_locations,
       total_measurements, daily_total_consumption, daily_avg_consumption, daily_peak_consumption,
       daily_min_consumption, daily_avg_voltage, daily_avg_current, daily_avg_power_factor, daily_avg_real_power,
       daily_avg_apparent_power, daily_avg_reactive_power, daily_consumption_stddev,
       daily_consumption_95th_percentile,
       CASE WHEN daily_avg_power_factor >= 0.95 THEN 'excellent' WHEN daily_avg_power_factor >= 0.9 THEN 'good'
            WHEN daily_avg_power_factor >= 0.85 THEN 'acceptable' ELSE 'poor' END AS power_efficiency_rating,
       CASE WHEN daily_avg_consumption > 200 THEN 'high_consumption'
            WHEN daily_avg_consumption < 10 THEN 'low_consumption' ELSE 'normal_consumption' END AS consumption_level,
       CASE WHEN daily_consumption_stddev IS NULL OR daily_consumption_stddev / daily_avg_consumption < 0.1
            THEN 'stable' WHEN daily_consumption_stddev / daily_avg_consumption < 0.3 THEN 'moderate'
            ELSE 'volatile' END AS data_volatility,
       daily_total_consumption / device_hours AS avg_consumption_per_device_hour,
       day_start_time, day_end_time, TIMESTAMPTZ '2024-10-01 00:00:00+00' AS dbt_updated_at
FROM a
"""

ENERGY_COST_DAILY_SQL = f"""
WITH r AS ({ODS_READINGS_SQL}),
p AS (SELECT "timestamp" AS priced_at, avg(DISTINCT price_eur_mwh) AS price FROM market_data
      WHERE trading_zone = 'NW-EU' AND price_eur_mwh BETWEEN 0 AND 10000 AND "timestamp" IS NOT NULL GROUP BY 1)
SELECT CAST(r."timestamp" AS DATE) AS date, r.device_id, r.location_id, count(*) AS measurements_count,
       sum(energy_kwh) AS total_energy_kwh, count(*) - count(price) AS unpriced_count,
       sum(energy_kwh / 1000 * price) AS cost_eur
FROM r ASOF LEFT JOIN p ON r."timestamp" >= p.priced_at
GROUP BY ALL
"""

READINGS_PARTITIONED_WRITE_SQL = """
SELECT *, strftime("timestamp", '%Y-%m') AS partition_value FROM energy_consumption_raw
"""


# ---------------------------------------------------------------------------
# Lazy composition of the layers (no writes).
# ---------------------------------------------------------------------------

def validated_readings(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw readings stamped and validated (ods rows), as one lazy plan."""
    raw = layers.stamp_raw(read_table(spark, source_dir, "energy_consumption_raw"), as_of)
    return layers.clean_readings(raw)


def validated_devices(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = layers.stamp_raw(read_table(spark, source_dir, "devices_raw"), as_of)
    return layers.clean_devices(raw, as_of)


def validated_locations(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = layers.stamp_raw(read_table(spark, source_dir, "locations_raw"), as_of)
    return layers.clean_locations(raw)


def enriched_readings(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """dds rows as one lazy plan over the landed tables."""
    return layers.enrich_readings(
        validated_readings(spark, source_dir, as_of),
        validated_devices(spark, source_dir, as_of),
        validated_locations(spark, source_dir, as_of),
    )


# ---------------------------------------------------------------------------
# Published layers.
# ---------------------------------------------------------------------------

LANDED = {"readings": "energy_consumption_raw", "devices": "devices_raw", "locations": "locations_raw"}
RAW_TABLES = {"readings": "raw_energy_consumption", "devices": "raw_devices", "locations": "raw_locations"}
ODS_TABLES = {"readings": "ods_energy_consumption", "devices": "ods_devices", "locations": "ods_locations"}
DDS_TABLE = ("dds", "dds_energy_consumption")


def validated(kind: str, raw: DataFrame, as_of) -> DataFrame:
    """Validated rows of a stamped table of this kind."""
    if kind == "readings":
        return layers.clean_readings(raw)
    if kind == "devices":
        return layers.clean_devices(raw, as_of)
    return layers.clean_locations(raw)


def publish_raw_and_ods_frames(wh: Warehouse, frames: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                               batch: int | None = None) -> dict[str, DataFrame]:
    """Write stamped raw tables and validated ods tables from landed frames.

    With a ``batch`` number the frames are added to each layer, unless it has that
    batch; the returned frames are then the validated batch rows only.
    """
    out: dict[str, DataFrame] = {}
    for kind, landed in frames.items():
        raw, ods = BatchTable(wh, "raw", RAW_TABLES[kind]), BatchTable(wh, "ods", ODS_TABLES[kind])
        stamped = layers.stamp_raw(landed, as_of)
        if batch is None:
            out[kind] = ods.replace(validated(kind, raw.replace(stamped), as_of))
        else:
            raw.put(stamped, batch)
            out[kind] = validated(kind, stamped, as_of)
            ods.put(out[kind], batch)
    return out


def publish_raw_and_ods(spark: SparkSession, source_dir: str, wh: Warehouse, as_of=DEFAULT_AS_OF,
                        tables=("readings", "devices", "locations")) -> dict[str, DataFrame]:
    """Write the stamped raw tables and the validated ods tables."""
    frames = {kind: read_table(spark, source_dir, LANDED[kind]) for kind in tables}
    return publish_raw_and_ods_frames(wh, frames, as_of)


def dds_table(wh: Warehouse) -> BatchTable:
    return BatchTable(wh, *DDS_TABLE, partition_by=["month_start"], sort_by=["timestamp", "device_id"])


def publish_dds(wh: Warehouse, ods: dict[str, DataFrame]) -> DataFrame:
    """Write the enriched reading layer, partitioned by month of reading.

    Each task writes and sorts the rows it has: enriched rows are wide, and moving
    them once more would cost more than the joins.
    """
    return dds_table(wh).replace(layers.enrich_readings(ods["readings"], ods["devices"], ods["locations"]))


DAILY_MART = ("cdm", "cdm_energy_consumption_daily")
MART_PARTITION = "month_key"


def with_mart_partition(mart: DataFrame) -> DataFrame:
    """Add the mart's partition column: the first day of the row's month."""
    return mart.withColumn(MART_PARTITION, F.trunc(F.to_date("date"), "month"))


def publish_daily_mart(wh: Warehouse, dds: DataFrame) -> DataFrame:
    """Write the daily mart partitioned by month, fully replacing it.

    Mart rows are already aggregated (one per device, location and day), so
    hash-spreading them on (month, device) is free of hot keys and needs no
    sampling pass over the aggregation.
    """
    mart = with_mart_partition(marts.daily_consumption(dds))
    stored = wh.write(mart, *DAILY_MART, partition_by=[MART_PARTITION], cluster_by=["device_id"])
    return stored.drop(MART_PARTITION)


def full_rebuild(wh: Warehouse, readings: DataFrame, devices: DataFrame, locations: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace raw, ods, dds and the daily mart from landed frames."""
    ods = publish_raw_and_ods_frames(wh, {"readings": readings, "devices": devices,
                                          "locations": locations}, as_of)
    return publish_daily_mart(wh, publish_dds(wh, ods))


def refresh_mart_days(wh: Warehouse, changed: DataFrame) -> DataFrame:
    """Recompute the daily mart for every date in the enriched rows ``changed``.

    The days (at most one per calendar day) become literal filters, so the dds and
    mart scans prune to the touched months.  Months holding those dates are staged
    (new rows plus the month's untouched days) and swapped in with dynamic
    partition overwrite; every other month keeps its files.  Returns the whole mart.
    """
    # Days travel as text: timestamps would reach the driver in its own time zone.
    found = changed.select(F.date_format("day_start", "yyyy-MM-dd").alias("day")).distinct().collect()
    if not found:
        return wh.read(*DAILY_MART).drop(MART_PARTITION)
    days = [F.lit(r["day"]).cast("date") for r in found if r["day"]]
    months = [F.lit(m).cast("date") for m in sorted({r["day"][:7] + "-01" for r in found if r["day"]})]
    dds = wh.read(*DDS_TABLE).where(F.col("month_start").cast("date").isin(*months) & F.col("day_start").cast("date").isin(*days))
    recomputed = with_mart_partition(marts.daily_consumption(dds))

    mart = wh.read(*DAILY_MART)
    kept = mart.where(F.col(MART_PARTITION).isin(*months) & ~F.to_date("date").isin(*days))
    merged = recomputed.unionByName(kept.select(*recomputed.columns))
    staged = wh.write(merged, "staging", "cdm_energy_consumption_daily_refresh",
                      partition_by=[MART_PARTITION], cluster_by=[])
    # The staged files hold few months each, so their rows can stay together.
    wh.write(staged, *DAILY_MART, partition_by=[MART_PARTITION], dynamic=True)
    return wh.read(*DAILY_MART).drop(MART_PARTITION)


def refresh_daily_mart(wh: Warehouse, batch_readings: DataFrame, as_of=DEFAULT_AS_OF, load: str | None = None) -> DataFrame:
    """Add a delivery of landed readings and refresh the daily mart in place.

    The readings are stamped, validated and enriched against the stored ods
    dimensions and added to raw, ods and dds; then the mart's rows of their dates
    are recomputed from all dds rows of those dates.  ``load`` names the delivery
    (by default a fingerprint of its rows).  A delivery that was loaded changes
    nothing, and one that stopped halfway is completed; a full rebuild forgets
    all deliveries.  Returns the whole mart.
    """
    load = load or "readings " + batch_readings.agg(content_hash(batch_readings)).first()[0]
    ledger = LoadLedger(wh, "readings")
    number = ledger.number(load)
    if not (ledger.is_finished(number) and dds_table(wh).has(number)):
        ods = publish_raw_and_ods_frames(wh, {"readings": batch_readings}, as_of, number)
        enriched = layers.enrich_readings(
            ods["readings"], wh.read("ods", ODS_TABLES["devices"]), wh.read("ods", ODS_TABLES["locations"]))
        enriched = wh.write(enriched, "staging", "dds_energy_consumption_batch")
        dds_table(wh).put(enriched, number)
        refresh_mart_days(wh, enriched)
        ledger.finish(load, number)
    return wh.read(*DAILY_MART).drop(MART_PARTITION)


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------

def ods_readings_build(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                       warehouse: str | None = None) -> DataFrame:
    """Publish the raw and validated (ods) reading tables; returns ods rows."""
    ensure_utc(spark)
    return publish_raw_and_ods(spark, source_dir, Warehouse(spark, warehouse), as_of, ("readings",))["readings"]


def ods_devices_build(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      warehouse: str | None = None) -> DataFrame:
    """Publish the raw and validated (ods) device tables; returns ods rows."""
    ensure_utc(spark)
    return publish_raw_and_ods(spark, source_dir, Warehouse(spark, warehouse), as_of, ("devices",))["devices"]


def ods_locations_build(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        warehouse: str | None = None) -> DataFrame:
    """Publish the raw and validated (ods) location tables; returns ods rows."""
    ensure_utc(spark)
    return publish_raw_and_ods(spark, source_dir, Warehouse(spark, warehouse), as_of, ("locations",))["locations"]


def dds_readings_build(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                       warehouse: str | None = None) -> DataFrame:
    """Publish raw, ods and the enriched (dds) reading table; returns dds rows."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    return publish_dds(wh, publish_raw_and_ods(spark, source_dir, wh, as_of))


def meter_daily_mart_build(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           warehouse: str | None = None) -> DataFrame:
    """Scheduled full rebuild: raw -> ods -> dds -> daily consumption mart.

    Every layer is replaced; the mart is stored partitioned by month so that
    an incremental refresh can later replace only the months it touches.
    """
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    dds = publish_dds(wh, publish_raw_and_ods(spark, source_dir, wh, as_of))
    return publish_daily_mart(wh, dds)


def device_performance_mart_build(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                  warehouse: str | None = None) -> DataFrame:
    """Rebuild the device performance mart from the landed tables."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    return wh.write(marts.device_performance(enriched_readings(spark, source_dir, as_of)),
                    "cdm", "cdm_device_performance")


def device_active_days_approx(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Device activity with sketch-based distinct days."""
    ensure_utc(spark)
    return marts.device_active_days_approx(enriched_readings(spark, source_dir, as_of))


# Enriched columns the hourly fact and the regional mart read.
MART_INPUT_COLUMNS = ["timestamp", "hour_start", "device_id", "location_id", "device_type", "region", "city",
                          "country", "energy_kwh", "voltage", "current_amp", "power_factor"]


def hourly_consumption_fact(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            warehouse: str | None = None) -> DataFrame:
    """Hourly consumption fact, stored partitioned by month of ``date_key``.

    The narrow enriched columns are staged once, as for the regional mart,
    because the fact makes several passes (statistics, ranked percentile).
    """
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    rows = wh.write(enriched_readings(spark, source_dir, as_of).select(*MART_INPUT_COLUMNS),
                    "staging", "hourly_fact_input")
    fact = marts.hourly_consumption_fact(rows, as_of)
    fact = fact.withColumn("month_key", F.trunc("date_key", "month"))
    return wh.write(fact, "cdm", "fct_hourly_consumption", partition_by=["month_key"],
                    cluster_by=["device_id"]).drop("month_key")


def hourly_energy_p95_approx(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly energy with a sketch-based 95th percentile."""
    ensure_utc(spark)
    return marts.hourly_energy_p95_approx(enriched_readings(spark, source_dir, as_of))


def regional_daily_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           warehouse: str | None = None) -> DataFrame:
    """Daily regional mart from enriched readings.

    The mart makes several passes (regular statistics, distinct members, the
    ranked percentile), so the narrow enriched columns it needs are staged
    once as a table; every pass then scans that table instead of re-running
    the scan and joins.
    """
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    rows = wh.write(enriched_readings(spark, source_dir, as_of).select(*MART_INPUT_COLUMNS),
                    "staging", "regional_daily_input")
    return marts.regional_daily_summary(rows, as_of)


def energy_daily_totals(spark: SparkSession, source_dir: str, start_date: str = "2024-01-01",
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily kWh totals of validated readings since a start date."""
    ensure_utc(spark)
    return marts.energy_daily_totals(validated_readings(spark, source_dir, as_of), start_date)


def energy_hourly_totals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly kWh totals of validated readings."""
    ensure_utc(spark)
    return marts.energy_hourly_totals(validated_readings(spark, source_dir, as_of))


def recent_daily_average(spark: SparkSession, source_dir: str, col: str = "energy_kwh", days: int = 7,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """BI query: daily mean of a measure over the last ``days`` days."""
    ensure_utc(spark)
    return marts.recent_daily_average(enriched_readings(spark, source_dir, as_of), col, days, as_of)


def daily_reading_counts_spine(spark: SparkSession, source_dir: str, start: str = "2023-09-25",
                               end: str = "2024-10-05") -> DataFrame:
    """Reading counts for every date of a range, zero on empty days."""
    ensure_utc(spark)
    return marts.daily_counts_on_spine(read_table(spark, source_dir, "energy_consumption_raw"),
                                       "timestamp", start, end)


def location_dimension_build(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Location dimension from the curated catalogue."""
    ensure_utc(spark)
    return layers.build_location_dim(read_table(spark, source_dir, "location_catalog"), as_of)


def readings_partitioned_write(spark: SparkSession, source_dir: str, grain: str = "monthly",
                               sort_by: str = "timestamp", shard_by: str = "device_id",
                               warehouse: str | None = None) -> DataFrame:
    """Store readings partitioned by a time grain, spread on a hash key and
    sorted within files; returns the stored table with its partition value."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    readings = read_table(spark, source_dir, "energy_consumption_raw")
    return write_partitioned(readings, wh.path("raw", "energy_consumption_partitioned"),
                             ts_col="timestamp", grain=grain, sort_by=[sort_by], shard_by=[shard_by])


def recent_readings_filter(spark: SparkSession, source_dir: str, days_back: int = 30, as_of=DEFAULT_AS_OF,
                           monthly_copy: tuple[str, str] | None = None, warehouse: str | None = None) -> DataFrame:
    """Readings of the last ``days_back`` days.

    The bound reaches the scan of the landed table.  With ``monthly_copy``, the
    layer and name of a copy that :func:`readings_partitioned_write` stored by
    month, whole months outside the window are never opened.
    """
    ensure_utc(spark)
    if monthly_copy is None:
        return filter_recent(read_table(spark, source_dir, "energy_consumption_raw"), "timestamp", days_back, as_of)
    kept = filter_recent(Warehouse(spark, warehouse).read(*monthly_copy), "timestamp", days_back, as_of,
                         partition_col="partition_value", partition_format="yyyy-MM")
    return kept.select(*READINGS_COLUMNS)


def meter_reading_gaps(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, max_gap_hours: float = 24) -> DataFrame:
    """Outages per meter, those that are silent at ``as_of`` included."""
    ensure_utc(spark)
    return reading_gaps(read_table(spark, source_dir, "energy_consumption_raw"), as_of, max_gap_hours)


def rejected_readings_quarantine(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                 warehouse: str | None = None) -> DataFrame:
    """Store every landed reading that never reaches the enriched layer, with
    the layer that drops it and all reasons; returns the stored table."""
    ensure_utc(spark)
    landed = {kind: read_table(spark, source_dir, name) for kind, name in LANDED.items()}
    rejected = rejected_readings(landed["readings"], layers.clean_devices(landed["devices"], as_of),
                                 layers.clean_locations(landed["locations"]))
    return Warehouse(spark, warehouse).write(rejected, "quarantine", "rejected_readings")


def readings_time_bucket(spark: SparkSession, source_dir: str,
                         intervals=("1 HOUR", "1 DAY", "1 MONTH", "15 MINUTE")) -> DataFrame:
    """Readings with an hour, day or month bucket, once per requested interval."""
    ensure_utc(spark)
    readings = read_table(spark, source_dir, "energy_consumption_raw")
    buckets = F.array(*(
        F.struct(F.lit(i).alias("interval"), *(c.alias(name) for name, c in time_buckets("timestamp", i).items())) for i in intervals))
    return readings.select("device_id", "timestamp", "energy_kwh", F.explode(buckets).alias("b")).select(
        "b.interval", "device_id", "timestamp", "energy_kwh", "b.bucket_hour", "b.bucket_day", "b.bucket_month")


def energy_cost_daily(spark: SparkSession, source_dir: str, zone: str = "NW-EU", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily cost of validated readings per device and location, each reading priced
    at its time by one zone's market price."""
    ensure_utc(spark)
    return marts.energy_cost_daily(validated_readings(spark, source_dir, as_of),
                                   marts.zone_prices(read_table(spark, source_dir, "market_data"), zone))


def energy_by_registry_version(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validated consumption before and after each change of a device's registry entry."""
    ensure_utc(spark)
    versions = snapshot_scd2(None, read_table(spark, source_dir, "device_registry"), "device_id", payload=["status"])
    return marts.energy_by_version(validated_readings(spark, source_dir, as_of), versions)
