"""Validated and enriched layers on hand-built rows at every threshold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlayers.operators import layers
from gridlayers.plans import meter
from gridlayers.sources.tables import SCHEMAS
from gridlayers.sources.warehouse import Warehouse

AS_OF = "2024-10-01 00:00:00"
NAN = float("nan")


def _reading(i, **kw):
    base = dict(device_id=1, location_id=1, timestamp=dt.datetime(2024, 3, 4, 10, 15), energy_kwh=50.0,
                voltage=220.0, current_amp=5.0, power_factor=0.9, temperature=20.0, humidity=50.0,
                raw_data='{"i": %d}' % i)
    base.update(kw)
    return tuple(base[c] for c in ["device_id", "location_id", "timestamp", "energy_kwh", "voltage", "current_amp",
                                   "power_factor", "temperature", "humidity", "raw_data"])


def test_clean_readings_bounds_nulls_and_nan(spark):
    cases = [
        ("ok", {}), ("v180", {"voltage": 180.0}), ("v250", {"voltage": 250.0}),
        ("v179", {"voltage": 179.99}), ("v251", {"voltage": 250.01}),
        ("pf05", {"power_factor": 0.5}), ("pf1", {"power_factor": 1.0}), ("pf12", {"power_factor": 1.2}),
        ("t-50", {"temperature": -50.0}), ("t100", {"temperature": 100.0}), ("t-999", {"temperature": -999.0}),
        ("h0", {"humidity": 0.0}), ("h100", {"humidity": 100.0}), ("h120", {"humidity": 120.0}),
        ("e0", {"energy_kwh": 0.0}), ("eneg", {"energy_kwh": -1.0}), ("enan", {"energy_kwh": NAN}),
        ("cnan", {"current_amp": NAN}), ("c0", {"current_amp": 0.0}), ("vnull", {"voltage": None}),
        ("dnull", {"device_id": None}), ("lnull", {"location_id": None}), ("tsnull", {"timestamp": None}),
    ]
    rows = [_reading(i, **kw) for i, (_, kw) in enumerate(cases)]
    df = spark.createDataFrame(rows, SCHEMAS["energy_consumption_raw"])
    kept = {r["raw_data"] for r in layers.clean_readings(df).collect()}
    expected_ok = {"ok", "v180", "v250", "pf05", "pf1", "t-50", "t100", "h0", "h100"}
    assert kept == {'{"i": %d}' % i for i, (name, _) in enumerate(cases) if name in expected_ok}


def test_reading_bands_and_power(spark):
    rows = [_reading(0, temperature=80.0, humidity=80.0), _reading(1, temperature=80.5, humidity=80.5),
            _reading(2, temperature=-0.5, humidity=19.5), _reading(3, temperature=0.0, humidity=20.0)]
    df = layers.clean_readings(spark.createDataFrame(rows, SCHEMAS["energy_consumption_raw"]))
    got = {r["raw_data"]: (r["temperature_status"], r["humidity_status"], r["calculated_power_w"])
           for r in df.collect()}
    assert got['{"i": 0}'][:2] == ("normal_temp", "normal_humidity")
    assert got['{"i": 1}'][:2] == ("high_temp", "high_humidity")
    assert got['{"i": 2}'][:2] == ("low_temp", "low_humidity")
    assert got['{"i": 3}'][:2] == ("normal_temp", "normal_humidity")
    assert got['{"i": 0}'][2] == 50.0 * 220.0 * 5.0 * 0.9


def test_clean_devices_status_maintenance_and_age(spark):
    schema = SCHEMAS["devices_raw"]
    d = dt.date
    rows = [
        (1, "a", "solar_panel", 1, "m", "x", d(2024, 9, 1), d(2023, 9, 30), "active", "{}"),
        (2, "b", "battery", 1, "m", "x", d(2024, 9, 1), d(2023, 10, 1), "inactive", "{}"),
        (3, "c", "Solar_Panel", 1, "m", "x", d(2024, 9, 1), d(2024, 3, 31), "maintenance", "{}"),
        (4, "d", "meter", 1, "m", "x", d(2024, 9, 1), d(2024, 4, 1), "error", "{}"),
        (5, "e", "wind_turbine", 1, "m", "x", d(2024, 9, 1), None, "active", "{}"),
        (6, "f", "battery", 1, "m", "x", d(2024, 9, 1), None, "Active", "{}"),
        (7, "g", "battery", 1, "m", "x", d(2024, 9, 1), None, "active ", "{}"),
        (8, "h", "battery", 1, "m", "x", d(2024, 9, 1), None, "retired", "{}"),
        (9, None, "battery", 1, "m", "x", d(2024, 9, 1), None, "active", "{}"),
        (10, "j", "battery", 1, "m", "x", None, None, "active", "{}"),
    ]
    out = {r["device_id"]: r for r in layers.clean_devices(spark.createDataFrame(rows, schema), AS_OF).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    assert out[1]["maintenance_status"] == "maintenance_overdue"
    assert out[2]["maintenance_status"] == "maintenance_due_soon"
    assert out[3]["maintenance_status"] == "maintenance_due_soon"
    assert out[4]["maintenance_status"] == "maintenance_ok"
    assert out[5]["maintenance_status"] == "maintenance_ok"
    assert [out[i]["device_category"] for i in (1, 2, 3, 4, 5)] == [
        "energy_generation", "energy_storage", "other", "other", "energy_generation"]
    assert out[1]["days_since_installation"] == 30


def test_clean_locations_coordinates_and_labels(spark):
    schema = SCHEMAS["locations_raw"]
    rows = [
        (1, "a", "North", "c", None, 90.0, -180.0, "Europe/Moscow", "Russia", "{}"),
        (2, "b", " North", "c", "", -90.0, 180.0, "Europe/Kaliningrad", "russia", "{}"),
        (3, "c", "Arctic", "c", "x", 95.5, 10.0, "Asia/Vladivostok", "Russia", "{}"),
        (4, "d", "north", "c", "x", 10.0, -181.0, "UTC", "Russia", "{}"),
        (5, "e", "Central", "c", "x", None, 10.0, "UTC", "Russia", "{}"),
        (6, "f", "South", "c", "x", 10.0, 10.0, "", "Kazakhstan", "{}"),
        (7, "g", "South", "c", "x", 10.0, 10.0, None, "Kazakhstan", "{}"),
    ]
    out = {r["location_id"]: r for r in layers.clean_locations(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {1, 2, 6}
    assert (out[1]["location_type"], out[1]["region_category"], out[1]["timezone_offset_hours"]) == (
        "domestic", "main_region", 3)
    assert (out[2]["location_type"], out[2]["region_category"], out[2]["timezone_offset_hours"]) == (
        "international", "other_region", 2)
    assert out[6]["timezone_offset_hours"] == 0


def test_enrich_keeps_active_known_and_multiplies_repeated_keys(spark):
    readings = spark.createDataFrame(
        [_reading(0, device_id=1, location_id=1), _reading(1, device_id=2, location_id=1),
         _reading(2, device_id=1, location_id=99), _reading(3, device_id=3, location_id=2,
                                                            timestamp=dt.datetime(2024, 3, 10, 23, 59))],
        SCHEMAS["energy_consumption_raw"])
    readings = layers.clean_readings(layers.stamp_raw(readings, AS_OF))
    d = dt.date(2024, 1, 1)
    devices = spark.createDataFrame(
        [(1, "a", "battery", 5, "m", "x", d, None, "active", "{}"),
         (2, "b", "battery", 5, "m", "x", d, None, "inactive", "{}"),
         (3, "c", "battery", 5, "m", "x", d, None, "active", "{}"),
         (3, "c2", "battery", 5, "m", "x", d, None, "active", "{}")], SCHEMAS["devices_raw"])
    devices = layers.clean_devices(layers.stamp_raw(devices, AS_OF), AS_OF)
    locations = spark.createDataFrame(
        [(1, "l1", "North", "c", "a", 1.0, 1.0, "UTC", "Russia", "{}"),
         (2, "l2", "South", "c", "a", 1.0, 1.0, "UTC", "Russia", "{}")], SCHEMAS["locations_raw"])
    locations = layers.clean_locations(layers.stamp_raw(locations, AS_OF))
    out = layers.enrich_readings(readings, devices, locations)
    rows = out.collect()
    assert sorted((r["device_id"], r["location_id"]) for r in rows) == [(1, 1), (3, 2), (3, 2)]
    assert out.columns == layers.DDS_COLUMNS
    r = [x for x in rows if x["device_id"] == 3][0]
    assert r["day_of_week"] == 7 and r["hour_of_day"] == 23
    assert r["month_start"] == dt.date(2024, 3, 1)
    assert r["day_start"] == dt.datetime(2024, 3, 10)
    kept_unknown = layers.enrich_readings(readings, devices, locations, keep_unknown_location=True)
    assert kept_unknown.where(F.col("location_id") == 99).count() == 1


def test_location_dimension_flags(spark):
    rows = [(1, "a", "r", "c", "UTC", 1.0, 2.0, "  ", None, "Russia", 1),
            (2, "b", "r", "c", "UTC", None, 2.0, "street", "", "Russia", 0)]
    out = {r["location_id"]: r for r in layers.build_location_dim(
        spark.createDataFrame(rows, SCHEMAS["location_catalog"]), AS_OF).collect()}
    assert (out[1]["has_coordinates"], out[1]["has_address"], out[1]["business_status"]) == (True, False, "active")
    assert (out[2]["has_coordinates"], out[2]["has_address"], out[2]["business_status"]) == (False, True, "inactive")


def test_size_checks_in_one_job(spark):
    from gridlayers.operators.joins import fits_broadcast_all

    a, b = spark.range(5), spark.range(50)
    assert fits_broadcast_all([a, b, b.limit(0)], [5, 10, 0]) == [True, False, True]


def test_enriched_rows_are_stored_where_they_are(spark, tmp_path, monkeypatch):
    rows = spark.sql("SELECT 1L AS device_id, timestamp'2024-01-02' AS timestamp, date'2024-01-01' AS month_start")
    monkeypatch.setattr(layers, "enrich_readings", lambda *_: rows)
    monkeypatch.setattr(type(rows), "repartitionByRange", lambda *_: pytest.fail("moved"))
    assert meter.publish_dds(Warehouse(spark, str(tmp_path)), dict.fromkeys(meter.ODS_TABLES)).count() == 1
