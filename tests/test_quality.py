"""Data-quality checks on small hand-built tables: empty tables, all-null and
NaN columns, null predicates, unknown checks, one-scan suites."""

from __future__ import annotations

import datetime as dt
import math

from gridlayers.operators import quality
from gridlayers.operators.quality import ColumnTests, ErrorRateRule, SuiteCheck

from .helpers import plan_text

AS_OF = "2024-10-01 00:00:00"
NAN = float("nan")


def _values(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_completeness_counts_nan_as_present_and_fails_empty(spark):
    r = quality.check_completeness(_values(spark, [1.0, NAN, None, 2.0]), "x", 0.75).first()
    assert (r["total_rows"], r["valid_rows"], r["pct"], r["result"]) == (4, 3, 75.0, "PASS")
    empty = quality.check_completeness(_values(spark, []), "x").first()
    assert empty["pct"] is None and empty["result"] == "FAIL"


def test_uniqueness_counts_nulls_against(spark):
    r = quality.check_uniqueness(_values(spark, [1.0, 1.0, None, 2.0]), "x", 0.5).first()
    assert (r["distinct_values"], r["duplicate_rows"], r["pct"], r["result"], r["strict_result"]) == (
        2, 2, 50.0, "PASS", "FAIL")


def test_value_range_null_and_nan_invalid(spark):
    r = quality.check_value_range(_values(spark, [180.0, 250.0, NAN, None]), "x", 180, 250).first()
    assert (r["valid_rows"], r["pct"], r["result"]) == (2, 50.0, "FAIL")
    ok = quality.check_value_range(_values(spark, [180.0]), "x", 180, 250).first()
    assert ok["result"] == "PASS"
    assert quality.check_value_range(_values(spark, []), "x", 180, 250).first()["result"] == "FAIL"


def test_date_format_requires_real_dates(spark):
    texts = spark.createDataFrame([("2024-01-31T10:00:00",), ("2024-02-30 10:00",), ("2024-01-31",),
                                   ("31/01/2024 10:00",), (None,), ("2024-01-31X",)], "t string")
    r = quality.check_date_format(texts, "t").first()
    assert (r["total_rows"], r["valid_rows"], r["result"]) == (6, 2, "FAIL")


def test_referential_integrity_with_repeated_parent_keys(spark):
    fact = _values(spark, [1.0, 1.0, 2.0, 3.0, None]).selectExpr("CAST(x AS BIGINT) AS device_id")
    parent = _values(spark, [1.0, 1.0, 2.0]).selectExpr("CAST(x AS BIGINT) AS device_id")
    r = quality.check_referential_integrity(fact, "device_id", parent, "device_id", 0.6).first()
    assert (r["total_rows"], r["valid_rows"], r["pct"], r["result"]) == (5, 3, 60.0, "PASS")


def test_no_duplicates_skips_null_parts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b")], "k bigint, v string")
    r = quality.check_no_duplicates(df, ["k", "v"]).first()
    assert (r["total_rows"], r["distinct_keys"], r["result"]) == (4, 2, "FAIL")


def test_consistency_null_outcome_invalid(spark):
    df = spark.createDataFrame([(1.0, 2.0), (-1.0, 2.0), (None, 2.0), (NAN, 1.0)], "p double, v double")
    r = quality.check_consistency(df, "p >= 0 AND v > 0").first()
    assert (r["total_rows"], r["valid_rows"]) == (4, 2)


def test_error_rate_kinds(spark):
    df = spark.createDataFrame([(170.0, "{a}", 1.0), (None, None, None), (220.0, "x", -1.0), (220.0, "{}", 2.0)],
                               "voltage double, raw_data string, energy_kwh double")
    rules = [ErrorRateRule("range_check", "voltage < 180 OR voltage > 250"),
             ErrorRateRule("format_check", "raw_data LIKE '{%}'"),
             ErrorRateRule("business_rule", "energy_kwh > 0")]
    out = {r["kind"]: r for r in quality.check_error_rate(df, rules, max_pct=25).collect()}
    assert out["range_check"]["bad_rows"] == 2 and out["range_check"]["result"] == "FAIL"
    assert out["format_check"]["bad_rows"] == 1 and out["format_check"]["result"] == "PASS"
    assert out["business_rule"]["bad_rows"] == 1


def test_profile_nan_semantics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (3.0, NAN), (None, 5.0)], "a double, b double")
    out = {r["column_name"]: r for r in quality.profile_columns(df, ["a", "b"]).collect()}
    assert (out["a"]["row_count"], out["a"]["non_null_count"], out["a"]["mean_value"]) == (3, 2, 2.0)
    assert math.isclose(out["a"]["stddev_value"], math.sqrt(2))
    assert math.isnan(out["b"]["mean_value"]) and math.isnan(out["b"]["max_value"])
    assert out["b"]["min_value"] == 1.0 and out["b"]["non_null_count"] == 3


def test_suite_one_scan_and_unknown_check(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, 200.0, None, 1.0), (1, 170.0, 50.0, -1.0), (2, 220.0, 40.0, 2.0)],
                          "device_id bigint, voltage double, humidity double, energy_kwh double") \
        .write.parquet(path)
    df = spark.read.parquet(path)
    config = [SuiteCheck("humidity", "completeness", 60.0), SuiteCheck("device_id", "uniqueness", 100.0),
              SuiteCheck("voltage", "range_check", 100.0, 180.0, 250.0),
              SuiteCheck("energy_kwh", "business_rule", 50.0, rule="energy_kwh > 0"),
              SuiteCheck("timestamp", "freshness", 100.0)]
    res = quality.run_dq_suite(df, "t", config, AS_OF)
    out = {r["test_type"]: r for r in res.collect()}
    assert (out["completeness"]["failed_rows"], out["completeness"]["result"]) == (1, "PASS")
    assert (out["uniqueness"]["failed_rows"], out["uniqueness"]["result"]) == (1, "FAIL")
    assert out["range_check"]["failed_rows"] == 1
    assert out["business_rule"]["success_pct"] == round(200 / 3, 2) and out["business_rule"]["result"] == "PASS"
    assert (out["freshness"]["result"], out["freshness"]["total_rows"], out["freshness"]["success_pct"]) == (
        "ERROR", 0, None)
    assert out["freshness"]["test_name"] == "freshness_timestamp"
    assert out["completeness"]["test_date"] == dt.date(2024, 10, 1)
    assert plan_text(res).count("FileScan") == 1


def test_auto_column_tests_rules(spark):
    df = spark.createDataFrame([(1, 2, -1.0, 3.0, "x"), (1, None, 2.0, None, None)],
                               "device_id bigint, location_id bigint, price_eur_mwh double, humidity double, "
                               "email string")
    out = {(r["column_name"], r["test"]): r["failed_rows"] for r in quality.auto_column_tests({"t": df}).collect()}
    assert out[("device_id", "unique")] == 2
    assert ("location_id", "unique") not in out
    assert out[("price_eur_mwh", "non_negative")] == 1
    assert [k for k in out if k[0] == "humidity"] == [("humidity", "not_null")]
    assert out[("email", "email_format")] == 2


def test_column_test_failures_rows_and_unique(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(t, "r", "g", 1001.0, 5.0, None), (t, " ", "g", 10.0, 5.0, 1.0), (t, " ", "g", NAN, -1.0, 1.0)],
        "timestamp timestamp, river_name string, ges_name string, water_level_m double, flow_rate_m3_s double, "
        "power_output_mw double")
    tests = ColumnTests(["power_output_mw"], ["river_name"], {"water_level_m": (0.0, 1000.0),
                                                             "flow_rate_m3_s": (0.0, 10000.0)},
                        ("ges_name", "timestamp", "river_name"))
    got = sorted(((r["failed_test"], r["water_level_m"] if r["water_level_m"] == r["water_level_m"] else "nan")
                  for r in quality.column_test_failures(df, tests).collect()), key=str)
    assert got == sorted([("range_water_level_m", 1001.0), ("not_null_power_output_mw", 1001.0),
                          ("not_empty_river_name", 10.0), ("not_empty_river_name", "nan"),
                          ("range_water_level_m", "nan"), ("range_flow_rate_m3_s", "nan"),
                          ("unique_key", 10.0), ("unique_key", "nan")], key=str)


def test_row_dq_score(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 5.0), (1, None, NAN), (None, None, None)],
                               "device_id bigint, timestamp timestamp, energy_kwh double")
    got = [(r["has_value"], r["value_in_range"], r["valid_date"], r["row_dq_score"])
           for r in quality.row_dq_score(df).collect()]
    assert sorted(got) == sorted([(1, 1, 1, 1.0), (1, 0, 0, 1 / 3), (0, 0, 0, 0.0)])


def test_range_violation_counts_has_zero_rows(spark):
    df = spark.createDataFrame([(10.0, 10.0, NAN), (None, 20000.0, 5.0)],
                               "water_level_m double, flow_rate_m3_s double, power_output_mw double")
    out = {r["test_name"]: r["failed_records"] for r in quality.range_violation_counts(df).collect()}
    assert out == {"water_level_range": 1, "flow_rate_range": 1, "power_output_range": 1}
