"""Physical plans: no Python UDFs, filters and pruning reach the scan, one
shuffle for a dedup, suites in one scan."""

from __future__ import annotations

import re

import pytest
from gridlayers.plans import feeds, meter, operations, quality

from .helpers import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [meter.enriched_readings, meter.validated_readings, quality.dq_suite_results, quality.dq_dashboard,
        quality.auto_column_tests, feeds.duplicate_key_report, feeds.feed_dedup_report, feeds.river_daily_summary,
        operations.run_failure_alert, meter.regional_daily_summary]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf_small, job):
    df = job(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in text for node in PYTHON_NODES)


@pytest.fixture()
def long_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_start_date_is_pushed_to_the_scan(spark, sf_small, long_plans):
    df = meter.energy_daily_totals(spark, sf_small)
    df.collect()
    text = plan_text(df)
    pushed = re.search(r"PushedFilters: \[[^\]]*\]", text).group(0)
    assert "GreaterThanOrEqual(timestamp,2024-01-01" in pushed and "GreaterThan(energy_kwh,0.0)" in pushed


def test_single_column_check_reads_one_column(spark, sf_small):
    df = quality.check_completeness(spark, sf_small)
    df.collect()
    assert "ReadSchema: struct<humidity:double>" in plan_text(df)


def test_recent_filter_prunes_month_partitions(spark, sf_small, warehouse, long_plans):
    meter.readings_partitioned_write(spark, sf_small)
    df = meter.recent_readings_filter(spark, sf_small, monthly_copy=("raw", "energy_consumption_partitioned"))
    found = df.count()
    assert 0 < found == meter.recent_readings_filter(spark, sf_small).count()
    df.collect()
    text = plan_text(df)
    assert re.search(r"PartitionFilters: \[isnotnull\(partition_value#\d+\), \(partition_value#\d+ >= 2024-09\)\]",
                     text)


def test_recent_filter_reaches_the_scan(spark, sf_small, long_plans):
    df = meter.recent_readings_filter(spark, sf_small)
    df.collect()
    assert "GreaterThanOrEqual(timestamp,2024-09-01" in plan_text(df)
