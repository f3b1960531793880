"""Marts checked against brute-force Python over hand-built enriched rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlayers.functions import round_half_even
from gridlayers.operators import layers, marts
from gridlayers.sources.tables import SCHEMAS

AS_OF = "2024-10-01 00:00:00"


def _enriched(spark, rows):
    readings = spark.createDataFrame(rows, SCHEMAS["energy_consumption_raw"])
    readings = layers.clean_readings(layers.stamp_raw(readings, AS_OF))
    d = dt.date(2024, 1, 1)
    devices = spark.createDataFrame(
        [(i, f"dev{i}", "solar_panel", 1, "m", "x", d, None, "active", "{}") for i in range(1, 5)],
        SCHEMAS["devices_raw"])
    locations = spark.createDataFrame(
        [(i, f"loc{i}", "North", f"c{i}", "a", 1.0, 1.0, "UTC", "Russia", "{}") for i in range(1, 4)],
        SCHEMAS["locations_raw"])
    return layers.enrich_readings(readings, layers.clean_devices(layers.stamp_raw(devices, AS_OF), AS_OF),
                                  layers.clean_locations(layers.stamp_raw(locations, AS_OF)))


def _row(dev, loc, ts, kwh, volt=220.0, temp=20.0, pf=0.9):
    return (dev, loc, ts, kwh, volt, 5.0, pf, temp, 50.0, "{}")


def test_daily_consumption_counts_percent_and_calendar(spark):
    sat = dt.datetime(2024, 8, 3, 23, 59)
    sun = dt.datetime(2024, 8, 4, 0, 1)
    rows = [_row(1, 1, sat, 250.0), _row(1, 1, sat, 5.0), _row(1, 1, sat, 100.0, volt=245.0),
            _row(1, 1, sat, 100.0, temp=85.0), _row(1, 1, sun, 100.0, temp=-5.0),
            _row(2, 1, dt.datetime(2024, 1, 15, 12), 100.0)]
    out = {(r["device_id"], r["date"]): r for r in marts.daily_consumption(_enriched(spark, rows)).collect()}
    r = out[(1, dt.datetime(2024, 8, 3))]
    assert r["measurements_count"] == 4
    assert (r["high_consumption_count"], r["low_consumption_count"], r["voltage_anomaly_count"],
            r["high_temp_count"], r["low_temp_count"]) == (1, 1, 1, 1, 0)
    assert r["high_consumption_percent"] == 25.0
    assert (r["day_of_week"], r["day_category"], r["season"]) == (6, "weekend", "summer")
    assert out[(1, dt.datetime(2024, 8, 4))]["day_of_week"] == 7
    assert out[(2, dt.datetime(2024, 1, 15))]["season"] == "winter"
    assert out[(2, dt.datetime(2024, 1, 15))]["day_category"] == "weekday"


def test_percent_rounds_half_to_even(spark):
    # Exact binary ties go to even; near-ties follow the binary value times 100.
    assert spark.range(1).select(
        round_half_even(F.lit(12.125)).alias("a"), round_half_even(F.lit(12.135)).alias("b"),
        round_half_even(F.lit(0.545)).alias("c")).first() == (12.12, 12.14, 0.55)


def test_device_performance_periods_and_ratings(spark):
    one_day = [_row(1, 1, dt.datetime(2024, 5, 1, h), 100.0, pf=0.96) for h in range(3)]
    two_days = [_row(2, 2, dt.datetime(2024, 5, 1, 23, 59), 300.0, volt=245.0),
                _row(2, 2, dt.datetime(2024, 5, 3, 0, 1), 100.0)]
    out = {r["device_id"]: r for r in marts.device_performance(_enriched(spark, one_day + two_days)).collect()}
    assert out[1]["measurement_period_days"] == 0
    assert out[1]["avg_daily_energy_kwh"] == 0.0 and out[1]["avg_measurements_per_day"] is None
    assert out[1]["power_factor_rating"] == "excellent"
    assert out[1]["consumption_stability_rating"] == "excellent"
    assert out[2]["measurement_period_days"] == 2 and out[2]["active_days"] == 2
    assert out[2]["avg_daily_energy_kwh"] == 200.0 and out[2]["avg_measurements_per_day"] == 1.0
    assert out[2]["high_consumption_percent"] == 50.0
    assert out[2]["consumption_stability_rating"] == "poor"
    assert out[2]["voltage_stability_rating"] == "poor"


def test_hourly_fact_percentile_stddev_and_normalisation(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in np.round(rng.uniform(1, 150, 37), 2)]
    rows = [_row(1, 1, dt.datetime(2024, 2, 1, 7, i), v) for i, v in enumerate(values)]
    rows += [_row(1, 1, dt.datetime(2024, 2, 2, 19, 0), 300.0), _row(3, 1, dt.datetime(2024, 2, 1, 3, 0), 40.0)]
    out = marts.hourly_consumption_fact(_enriched(spark, rows), AS_OF).collect()
    hour = [r for r in out if r["device_id"] == 1 and r["hour_key"] == 7][0]
    assert hour["measurement_count"] == 37
    assert math.isclose(hour["consumption_95th_percentile"], float(np.percentile(values, 95)), rel_tol=1e-12)
    assert math.isclose(hour["consumption_stddev"], float(np.std(values, ddof=1)), rel_tol=1e-9)
    assert math.isclose(hour["avg_normalized_consumption"], float(np.mean(values) / 300.0), rel_tol=1e-9)
    assert hour["time_period"] == "morning" and hour["season"] == "winter"
    single = [r for r in out if r["device_id"] == 3][0]
    assert single["consumption_stddev"] is None and single["time_period"] == "night"
    assert single["consumption_95th_percentile"] == 40.0


def test_regional_summary_matches_brute_force(spark):
    rows = [_row(1 + i % 3, 1 + i % 2, dt.datetime(2024, 6, 1, 8 + i % 4, i), 10.0 + i) for i in range(24)]
    out = marts.regional_daily_summary(_enriched(spark, rows), AS_OF).collect()
    for r in out:
        members = [x for x in rows if f"c{x[1]}" == r["city"]]
        assert r["total_measurements"] == len(members)
        assert r["active_devices"] == len({x[0] for x in members})
        assert r["avg_consumption_per_device_hour"] == sum(x[3] for x in members) / len(
            {(x[0], x[2].replace(minute=0)) for x in members})
        assert math.isclose(r["daily_consumption_95th_percentile"],
                            float(np.percentile([x[3] for x in members], 95)))
        assert r["time_period"] == "morning" and r["season"] == "summer"


def test_p95_approx_within_rank_bound(spark):
    rng = np.random.default_rng(3)
    values = [float(v) for v in rng.uniform(0.5, 500, 400)]
    rows = [_row(1, 1, dt.datetime(2024, 2, 1, 7, 0, i % 60, i), v, volt=220.0) for i, v in enumerate(values)]
    got = marts.hourly_energy_p95_approx(_enriched(spark, rows)).first()
    ranked = sorted(values)
    n = len(ranked)
    ranks = [i + 1 for i, v in enumerate(ranked) if v == got["p95_energy_kwh"]]
    assert ranks and abs(ranks[0] - math.ceil(0.95 * n)) <= math.ceil(0.01 * n)


def test_daily_counts_spine_includes_empty_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 5),), (dt.datetime(2024, 1, 2, 6),), (None,)],
                               "timestamp timestamp")
    out = {r["date"]: r["reading_count"] for r in marts.daily_counts_on_spine(
        df, "timestamp", "2024-01-01", "2024-01-03").collect()}
    assert out == {dt.date(2024, 1, 1): 0, dt.date(2024, 1, 2): 2, dt.date(2024, 1, 3): 0}


def test_exact_percentile_matches_numpy_across_many_tasks(spark):
    rng = np.random.default_rng(11)
    groups = {"a": rng.uniform(0, 100, 1500), "b": rng.integers(0, 5, 40).astype(float), "c": np.array([7.0]),
              "d": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(16)
    for q in (0.95, 0.5, 0.0, 1.0):
        got = {r["g"]: r["p"] for r in marts.exact_percentile(df, ["g"], "v", q, "p").collect()}
        builtin = {r["g"]: r["p"] for r in df.groupBy("g").agg(F.percentile("v", q).alias("p")).collect()}
        for g, vs in groups.items():
            assert math.isclose(got[g], float(np.percentile(vs, q * 100)), rel_tol=1e-12, abs_tol=1e-12)
            assert got[g] == builtin[g]


def test_exact_percentile_splits_hot_groups(spark):
    rng = np.random.default_rng(5)
    hot = [("hot", float(v)) for v in rng.uniform(0, 10, 300)]
    cold = [(f"g{i}", float(v)) for i in range(20) for v in rng.uniform(0, 10, 5)]
    df = spark.createDataFrame(hot + cold + [("nulls", None)], "g string, v double").repartition(6)
    got = {r["g"]: r["p"] for r in marts.exact_percentile(df, ["g"], "v", 0.95, "p").collect()}
    want = {r["g"]: r["p"] for r in df.groupBy("g").agg(F.percentile("v", 0.95).alias("p")).collect()}
    assert got == want


def test_exact_percentile_without_exchange_reuse(spark):
    df = spark.range(2000).select(F.lit("a").alias("g"), (F.col("id") * 0.5).alias("v")).repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert marts.exact_percentile(df, ["g"], "v", 0.95, "p").first()["p"] == pytest.approx(1999 * 0.95 / 2)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_active_days_of_a_year_are_counted_closely(spark):
    rows = spark.range(300).selectExpr("id % 3 AS device_id", "1 AS location_id", "timestamp'2024-01-01' + make_dt_interval(CAST(id AS int)) AS day_start")
    found = marts.device_active_days_approx(rows.unionAll(rows)).collect()
    assert [(r["total_measurements"], r["approx_active_days"]) for r in found] == [(200, 100)] * 3


def test_crowded_hours_have_the_same_percentile(spark, monkeypatch):
    rows = [_row(d, 1, dt.datetime(2024, 8, 3, 12), float(k * k)) for d, n in ((1, 9), (2, 3)) for k in range(1, n + 1)]
    found = []
    for most in (5, 100):
        monkeypatch.setattr(marts, "CROWDED", most)
        out = marts.hourly_consumption_fact(_enriched(spark, rows), AS_OF).collect()
        found.append({r["device_id"]: r["consumption_95th_percentile"] for r in out})
    assert found[0] == pytest.approx(found[1]) and found[0][1] == pytest.approx(np.percentile([k * k for k in range(1, 10)], 95))
