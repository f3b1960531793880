"""Joins that deal a frequent key over several tasks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridlayers.operators.joins import asof_join, join_dimension, join_spreading_frequent_keys
from gridlayers.operators.layers import enrich_readings
from gridlayers.operators.marts import energy_by_version
from gridlayers.plans import meter

from .helpers import assert_same_rows


@pytest.fixture()
def fixed_partitions(spark):
    """Partitions as planned, so that a test can see what each task gets."""
    names = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_spread_join_equals_a_plain_one(spark, how):
    fact = spark.sql("SELECT CASE WHEN id % 3 = 0 THEN 1 WHEN id % 3 = 1 THEN id % 50 WHEN id % 2 = 0 THEN null ELSE 2 END AS k, id % 7 AS v FROM range(3000)")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (7, "d"), (None, "e"), (99, "f")], "k long, name string")
    got = join_spreading_frequent_keys(fact, dim, "k", how, pieces=20)
    want = fact.join(dim, "k", how)
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()


def test_no_task_gets_all_rows_of_a_frequent_key(spark, fixed_partitions):
    fact = spark.sql("SELECT CASE WHEN id % 3 = 0 THEN 1000 ELSE id END AS device_id, id AS t FROM range(9000)")
    dim = spark.range(9000).select(F.col("id").alias("device_id"), F.lit("x").alias("name"))
    joined = join_dimension(fact, dim, "device_id", small=False)
    tasks = joined.where("device_id = 1000").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 3001 and max(r["count"] for r in tasks) < 3001 / 2


def test_enriched_readings_without_broadcasts(spark, sf_small, fixed_partitions):
    readings = meter.validated_readings(spark, sf_small)
    devices = meter.validated_devices(spark, sf_small)
    locations = meter.validated_locations(spark, sf_small)
    want = enrich_readings(readings, devices, locations)
    got = enrich_readings(readings, devices, locations, device_broadcast_rows=0, location_broadcast_rows=0)
    assert got.exceptAll(want).isEmpty() and got.count() == want.count() > 0
    per_task = got.groupBy("device_id", F.spark_partition_id().alias("task")).count()
    hot = per_task.groupBy("device_id").agg(F.sum("count").alias("n"), F.max("count").alias("most")).orderBy(F.desc("n")).first()
    assert hot["most"] < hot["n"]


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_asof_join_equals_a_walk_over_sorted_rows(spark, keys):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    time = lambda: start + dt.timedelta(minutes=5 * rng.randrange(3000))
    left = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, time(), time(), time(), start - dt.timedelta(days=900)]), i % 7) for i in range(500)]
    left += left[:40]  # repeated rows stay
    right = {(rng.choice([1, 2, 5]) if keys else 0, time()): rng.randrange(99) for _ in range(60)}
    right[1 if keys else 0, left[0][1] or start] = 500  # a tie in time counts
    want = []
    for k, t, v in left:
        older = [(u, x) for (key, u), x in right.items() if t is not None and u <= t and (not keys or key == k)]
        want.append((k, t, v, *max(older, default=(None, None))))
    df = spark.createDataFrame([(k, t, x) for (k, t), x in right.items()] + [(1, None, 7)], "k long, since timestamp, value long")
    if not keys:
        df = df.drop("k")
    got = asof_join(spark.createDataFrame(left, "k long, t timestamp, v long"), df, keys, "t", "since")
    assert got.columns == ["k", "t", "v", "since", "value"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_energy_by_version_before_and_after_a_change(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    readings = [(1, day(1), 1.0, 0.5), (1, day(2), 2.0, 0.7), (1, day(2), 2.0, 0.9), (1, day(9), 4.0, 1.0), (2, day(5), 8.0, 1.0)]
    versions = [(1, day(2), day(5), "active"), (1, day(5), None, "error"), (3, day(1), None, "active")]
    got = energy_by_version(
        spark.createDataFrame(readings, "device_id long, timestamp timestamp, energy_kwh double, power_factor double"),
        spark.createDataFrame(versions, "device_id long, valid_from timestamp, valid_to timestamp, status string"))
    assert_same_rows(got.collect(), [
        (1, None, None, None, 1, 1.0, 0.5, day(1), day(1)), (1, day(2), day(5), "active", 2, 4.0, 0.8, day(2), day(2)),
        (1, day(5), None, "error", 1, 4.0, 1.0, day(9), day(9)), (2, None, None, None, 1, 8.0, 1.0, day(5), day(5))])


def test_all_readings_have_at_most_one_version(spark, sf_small):
    rows = meter.energy_by_registry_version(spark, sf_small).agg(F.sum("measurements_count")).first()[0]
    assert rows == meter.validated_readings(spark, sf_small).count()
