"""Incremental loads: first run loads all, replays add nothing, upserts and
type-2 history keep their laws; rows include ties, nulls and repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridlayers.operators import incremental

from .helpers import assert_same_rows

SCHEMA = "device_id bigint, status string, location_id bigint, created_at timestamp, updated_at timestamp"
D = dt.datetime


def _reg(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


ROWS = [
    (1, "active", 10, D(2023, 1, 1), D(2024, 1, 1)),
    (1, "error", 10, D(2023, 1, 1), D(2024, 3, 1)),
    (1, "error", 10, D(2023, 1, 1), D(2024, 3, 1)),       # exact repeat
    (1, "maintenance", 11, D(2023, 1, 1), D(2024, 3, 1)),  # same time, other payload
    (2, "active", 20, D(2023, 5, 1), D(2024, 7, 1)),
    (3, "active", 30, D(2023, 5, 1), None),                # no cursor
    (4, "inactive", 40, D(2023, 5, 1), D(2024, 8, 1)),
]


def test_incremental_append_first_run_and_replay(spark):
    source = _reg(spark, ROWS)
    empty = source.limit(0)
    first = incremental.incremental_append(empty, source)
    assert_same_rows(first.collect(), [r for r in ROWS if r[4] is not None])
    target = empty.unionByName(first)
    assert incremental.incremental_append(target, source).count() == 0
    partial = source.where(F.col("updated_at") < D(2024, 6, 1))
    assert sorted(r["device_id"] for r in incremental.incremental_append(partial, source).collect()) == [2, 4]


def test_delete_insert_replaces_keys_and_is_replay_safe(spark):
    target = _reg(spark, [r for r in ROWS if r[4] is not None and r[4] < D(2024, 6, 1)])
    source = _reg(spark, [(1, "retired", 12, D(2023, 1, 1), D(2024, 9, 1)), (5, "active", 50, D(2024, 1, 1),
                                                                          D(2024, 9, 2))])
    out = incremental.delete_insert(target, source, ["device_id"])
    assert sorted((r["device_id"], r["status"]) for r in out.collect()) == [(1, "retired"), (5, "active")]
    again = incremental.delete_insert(out, source, ["device_id"])
    assert_same_rows(again.collect(), out.collect())


def test_upsert_updates_only_time_columns(spark):
    target = incremental.latest_per_key(_reg(spark, ROWS[:4]), ["device_id"])
    source = _reg(spark, [(1, "retired", 99, D(2023, 2, 2), D(2024, 9, 1)),
                          (1, "retired", 98, D(2023, 2, 2), D(2024, 8, 1)),
                          (6, "active", 60, D(2024, 1, 1), D(2024, 9, 3))])
    out = {r["device_id"]: r for r in incremental.upsert(target, source, ["device_id"], "2024-10-01 00:00:00")
           .collect()}
    assert out[1]["status"] == "maintenance" and out[1]["location_id"] == 11
    assert out[1]["updated_at"] == D(2024, 9, 1) and out[1]["created_at"] == D(2023, 2, 2)
    assert out[1]["loaded_at"] == D(2024, 10, 1)
    assert out[6]["status"] == "active" and out[6]["loaded_at"] == D(2024, 10, 1)
    untouched = incremental.upsert(_reg(spark, [ROWS[4]]), source.limit(0), ["device_id"], "2024-10-01 00:00:00")
    assert untouched.first()["loaded_at"] is None


def test_scd2_chains_versions_without_gaps(spark):
    rows = ROWS + [(2, "error", 20, D(2023, 5, 1), D(2024, 7, 1, 12)), (2, "active", 20, D(2023, 5, 1),
                                                                          D(2024, 7, 3))]
    hist = incremental.snapshot_scd2(None, _reg(spark, rows), "device_id", "updated_at",
                                     ["status", "location_id"]).collect()
    by_dev = {}
    for r in hist:
        by_dev.setdefault(r["device_id"], []).append(r)
    assert set(by_dev) == {1, 2, 4}
    for versions in by_dev.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert sum(r["is_current"] for r in versions) == 1 and versions[-1]["is_current"]
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]
    assert len(by_dev[1]) == 2 and len(by_dev[2]) == 3
    extended = incremental.snapshot_scd2(
        spark.createDataFrame(hist), _reg(spark, [(4, "active", 41, D(2023, 5, 1), D(2024, 9, 9))]),
        "device_id", "updated_at", ["status", "location_id"])
    four = sorted((r["valid_from"], r["valid_to"]) for r in extended.where("device_id = 4").collect())
    assert four == [(D(2024, 8, 1), D(2024, 9, 9)), (D(2024, 9, 9), None)]


def test_insert_missing_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b")], "location_id bigint, name string")
    source = spark.createDataFrame([(2, "x"), (3, "c")], "location_id bigint, name string")
    added = incremental.insert_missing(target, source, ["location_id"])
    assert added.collect() == [(3, "c")]
    assert incremental.insert_missing(target.unionByName(added), source, ["location_id"]).count() == 0


def test_lookback_picks_up_late_rows_in_keyed_loads(spark):
    target = _reg(spark, [(1, "active", 10, D(2023, 1, 1), D(2024, 5, 31))])
    late = _reg(spark, [(2, "active", 20, D(2023, 1, 1), D(2024, 5, 30)), (1, "error", 10, D(2023, 1, 1),
                                                                         D(2024, 6, 2))])
    strict = incremental.delete_insert(target, late, ["device_id"])
    assert sorted(r["device_id"] for r in strict.collect()) == [1]
    wide = incremental.delete_insert(target, late, ["device_id"], lookback=dt.timedelta(days=2))
    assert sorted((r["device_id"], r["status"]) for r in wide.collect()) == [(1, "error"), (2, "active")]
    again = incremental.delete_insert(wide, late, ["device_id"], lookback=dt.timedelta(days=2))
    assert_same_rows(again.collect(), wide.collect())
