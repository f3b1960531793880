"""Refinement of meter readings: raw -> ods (validated) -> dds (enriched).

* :func:`stamp_raw` copies landed rows into the raw layer with load metadata.
* :func:`clean_readings`, :func:`clean_devices`, :func:`clean_locations`
  drop implausible rows and add labels (the ods layer).
* :func:`derive_reading_metrics` and :func:`enrich_readings` join readings to
  active devices and known locations and add power and calendar columns
  (the dds layer).
* :func:`build_location_dim` turns the curated catalogue into a dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlayers.functions.columns import (
    as_of_date,
    as_of_ts,
    day_of_week,
    not_nan,
)
from gridlayers.operators.joins import fits_broadcast_all, join_dimension

# Validation ranges of the ods reading layer (inclusive bounds).
VOLTAGE_RANGE = (180.0, 250.0)
POWER_FACTOR_RANGE = (0.5, 1.0)
TEMPERATURE_RANGE = (-50.0, 100.0)
HUMIDITY_RANGE = (0.0, 100.0)

# Device statuses accepted by the ods device layer (exact, case-sensitive).
VALID_DEVICE_STATUSES = ["active", "inactive", "maintenance", "error"]
# Device types that generate energy, and the one that stores it.
GENERATION_DEVICE_TYPES = ["electricity_meter", "solar_panel", "wind_turbine"]
STORAGE_DEVICE_TYPES = ["battery"]

# Regions counted as main regions, and UTC offsets of known time zones.
MAIN_REGIONS = ["North", "South", "East", "West", "Central"]
TIMEZONE_OFFSET_HOURS = {"Europe/Moscow": 3, "Europe/Kaliningrad": 2, "Asia/Vladivostok": 10}
DOMESTIC_COUNTRY = "Russia"


def stamp_raw(df: DataFrame, as_of, source: str = "raw_data") -> DataFrame:
    """Raw layer row: the landed columns plus ``inserted_at`` and ``source``."""
    return df.withColumns({"inserted_at": as_of_ts(as_of), "source": F.lit(source)})


def reading_rules() -> dict[str, Column]:
    """What a validated reading must satisfy, by the column that is checked.

    A null outcome breaks the rule, as a null or NaN measure does.
    """
    c = F.col
    within = lambda name, bounds: not_nan(c(name)) & c(name).between(*bounds)
    return {
        "device_id": c("device_id").isNotNull(),
        "location_id": c("location_id").isNotNull(),
        "timestamp": c("timestamp").isNotNull(),
        "energy_kwh": not_nan(c("energy_kwh")) & (c("energy_kwh") > 0),
        "voltage": within("voltage", VOLTAGE_RANGE),
        "current_amp": not_nan(c("current_amp")) & (c("current_amp") > 0),
        "power_factor": within("power_factor", POWER_FACTOR_RANGE),
        "temperature": within("temperature", TEMPERATURE_RANGE),
        "humidity": within("humidity", HUMIDITY_RANGE),
    }


def clean_readings(df: DataFrame) -> DataFrame:
    """Validated readings.

    Keeps rows with device, location and time present, positive energy and
    current, and voltage, power factor, temperature and humidity inside their
    ranges.  Null or NaN measures fail.  Adds ``calculated_power_w`` and the
    temperature and humidity bands.
    """
    c = F.col
    valid = reduce(Column.__and__, reading_rules().values())
    return df.where(valid).withColumns(
        {
            "calculated_power_w": c("energy_kwh") * c("voltage") * c("current_amp") * c("power_factor"),
            "temperature_status": F.when(c("temperature") > 80, "high_temp")
            .when(c("temperature") < 0, "low_temp")
            .otherwise("normal_temp"),
            "humidity_status": F.when(c("humidity") > 80, "high_humidity")
            .when(c("humidity") < 20, "low_humidity")
            .otherwise("normal_humidity"),
        }
    )


def clean_devices(df: DataFrame, as_of) -> DataFrame:
    """Validated devices: complete rows with a known status, plus
    category, maintenance status and age in days at ``as_of``."""
    c = F.col
    required = ["device_id", "device_name", "device_type", "location_id", "manufacturer",
                "model", "installation_date"]
    valid = F.lit(True)
    for name in required:
        valid = valid & c(name).isNotNull()
    valid = valid & c("status").isin(*VALID_DEVICE_STATUSES)
    now = as_of_ts(as_of)
    maintained = c("last_maintenance_date").cast("timestamp")
    return df.where(valid).withColumns(
        {
            "device_category": F.when(c("device_type").isin(*GENERATION_DEVICE_TYPES), "energy_generation")
            .when(c("device_type").isin(*STORAGE_DEVICE_TYPES), "energy_storage")
            .otherwise("other"),
            "maintenance_status": F.when(maintained < now - F.expr("INTERVAL 1 YEAR"), "maintenance_overdue")
            .when(maintained < now - F.expr("INTERVAL 6 MONTHS"), "maintenance_due_soon")
            .otherwise("maintenance_ok"),
            "days_since_installation": F.datediff(as_of_date(as_of), c("installation_date")),
        }
    )


def clean_locations(df: DataFrame) -> DataFrame:
    """Validated locations: required fields present and coordinates on
    the globe; adds location type, region category and UTC offset."""
    c = F.col
    valid = F.lit(True)
    for name in ["location_id", "location_name", "region", "city", "timezone", "country"]:
        valid = valid & c(name).isNotNull()
    valid = valid & c("latitude").between(-90.0, 90.0) & c("longitude").between(-180.0, 180.0)
    offset = F.lit(0)
    for zone, hours in reversed(list(TIMEZONE_OFFSET_HOURS.items())):
        offset = F.when(c("timezone") == zone, F.lit(hours)).otherwise(offset)
    return df.where(valid).withColumns(
        {
            "location_type": F.when(c("country") == DOMESTIC_COUNTRY, "domestic").otherwise("international"),
            "region_category": F.when(c("region").isin(*MAIN_REGIONS), "main_region").otherwise("other_region"),
            "timezone_offset_hours": offset.cast("int"),
        }
    )


def derive_reading_metrics(df: DataFrame) -> DataFrame:
    """Per-reading power, anomaly and calendar columns."""
    c = F.col
    ts = c("timestamp")
    return df.withColumns(
        {
            "energy_wh": c("energy_kwh") * 1000,
            "apparent_power_va": c("voltage") * c("current_amp"),
            "actual_power_factor": F.try_divide(c("calculated_power_w"), c("voltage") * c("current_amp")),
            "consumption_anomaly": F.when(c("energy_kwh") > 200, "high_consumption")
            .when(c("energy_kwh") < 10, "low_consumption")
            .otherwise("normal_consumption"),
            "voltage_anomaly": F.when((c("voltage") > 240) | (c("voltage") < 200), "voltage_anomaly")
            .otherwise("normal_voltage"),
            "hour_start": F.date_trunc("hour", ts),
            "day_start": F.date_trunc("day", ts),
            "month_start": F.trunc(ts, "month"),
            "day_of_week": day_of_week(ts),
            "hour_of_day": F.hour(ts),
        }
    )


DDS_COLUMNS = [
    "device_id", "location_id", "timestamp", "energy_kwh", "energy_wh", "voltage",
    "current_amp", "power_factor", "actual_power_factor", "apparent_power_va",
    "calculated_power_w", "temperature", "humidity", "temperature_status",
    "humidity_status", "consumption_anomaly", "voltage_anomaly", "device_name",
    "device_type", "device_category", "manufacturer", "model", "device_status",
    "device_maintenance_status", "location_name", "region", "city", "country",
    "location_type", "region_category", "timezone_offset_hours", "hour_start",
    "day_start", "month_start", "day_of_week", "hour_of_day", "inserted_at", "source",
]


def enrich_readings(
    readings: DataFrame,
    devices: DataFrame,
    locations: DataFrame,
    keep_unknown_location: bool = False,
    device_broadcast_rows: int = 200_000,
    location_broadcast_rows: int = 200_000,
) -> DataFrame:
    """Enriched readings.

    Validated readings are joined to *active* devices on ``device_id`` and to
    locations on the reading's own ``location_id``.  A repeated dimension key
    multiplies rows.  Readings without a match are dropped, unless
    ``keep_unknown_location`` keeps readings of unknown locations with empty
    location attributes.

    Dimensions are broadcast only when their row count is under the given
    bound; above it the join is a shuffle join that spreads frequent keys, such
    as a device with a large part of all readings, over many tasks.
    """
    dev = devices.where(F.col("status") == "active").select(
        "device_id", "device_name", "device_type", "device_category", "manufacturer", "model",
        F.col("status").alias("device_status"),
        F.col("maintenance_status").alias("device_maintenance_status"),
    )
    loc = locations.select(
        "location_id", "location_name", "region", "city", "country", "location_type",
        "region_category", "timezone_offset_hours",
    )
    dev_small, loc_small = fits_broadcast_all([dev, loc], [device_broadcast_rows, location_broadcast_rows])
    joined = join_dimension(readings, dev, "device_id", "inner", small=dev_small)
    if keep_unknown_location:
        joined = join_dimension(joined, loc, "location_id", "left", small=loc_small)
        joined = joined.fillna({"location_name": "", "region": "", "city": "", "country": "",
                                "location_type": "", "region_category": "",
                                "timezone_offset_hours": 0})
    else:
        joined = join_dimension(joined, loc, "location_id", "inner", small=loc_small)
    return derive_reading_metrics(joined).select(*DDS_COLUMNS)


def build_location_dim(catalog: DataFrame, as_of) -> DataFrame:
    """Location dimension from the curated catalogue."""
    c = F.col
    return catalog.select(
        "location_id", "location_name", "region", "city", "timezone", "latitude", "longitude",
        "address", "postal_code", "country",
        (c("latitude").isNotNull() & c("longitude").isNotNull()).alias("has_coordinates"),
        F.coalesce(c("address").isNotNull() & (F.trim(c("address")) != ""), F.lit(False)).alias("has_address"),
        F.when(c("is_active") == 1, "active").otherwise("inactive").alias("business_status"),
        as_of_ts(as_of).alias("updated_at"),
    )
