"""Upkeep of stored tables: only affected partitions are rewritten, rows move
between partitions, retention and compaction keep rows, backups round-trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridlayers.operators import maintenance
from gridlayers.sources.tables import SCHEMAS
from gridlayers.sources.warehouse import Warehouse
from gridlayers.sources.writers import partition_value

from .helpers import assert_same_rows

D = dt.datetime
MARKET = [
    (D(2024, 1, 5), "A", -5.0, 10.0), (D(2024, 1, 6), "A", 5.0, 10.0), (D(2024, 2, 1), "B", 1500.0, 20.0),
    (D(2024, 3, 1), "A", None, 1.0), (D(2024, 3, 1), "A", None, 1.0), (None, "C", -1.0, 2.0),
]


def _stored(spark, root, rows=MARKET):
    wh = Warehouse(spark, root)
    df = spark.createDataFrame(rows, SCHEMAS["market_data"]).withColumn("m", partition_value("timestamp"))
    maintenance.store_table(wh, df, "w", "market", partition_by=["m"], sort_by=["timestamp"])
    return wh


def _files(wh, part):
    return sorted(p for p, _ in wh.data_files("w", "market") if f"m={part}" in p)


def test_delete_rewrites_only_affected_partitions(spark, tmp_path):
    wh = _stored(spark, str(tmp_path))
    before_feb, before_mar = _files(wh, "2024-02"), _files(wh, "2024-03")
    out = maintenance.delete_where(wh, "w", "market", "price_eur_mwh < 0", "m")
    assert_same_rows(out.drop("m").collect(), [r for r in MARKET if not (r[2] is not None and r[2] < 0)])
    assert _files(wh, "2024-02") == before_feb and _files(wh, "2024-03") == before_mar
    assert "__HIVE_DEFAULT_PARTITION__" not in wh.list_partition_values("w", "market", "m")


def test_update_swaps_values_and_moves_rows(spark, tmp_path):
    wh = _stored(spark, str(tmp_path))
    out = maintenance.update_where(wh, "w", "market", {"price_eur_mwh": "volume_mwh", "volume_mwh": "price_eur_mwh"},
                                   "price_eur_mwh > 1000", "m", partition_value("timestamp"))
    got = {(r["trading_zone"], r["price_eur_mwh"], r["volume_mwh"]) for r in out.collect()}
    assert ("B", 20.0, 1500.0) in got and out.count() == len(MARKET)
    moved = maintenance.update_where(wh, "w", "market", {"timestamp": "timestamp + INTERVAL 40 DAYS"},
                                     "trading_zone = 'B'", "m", partition_value("timestamp"))
    assert moved.where("trading_zone = 'B'").select("m").first()[0] == "2024-03"
    assert moved.count() == len(MARKET)


def test_retention_drops_whole_expired_months(spark, tmp_path):
    wh = _stored(spark, str(tmp_path))
    kept_before = _files(wh, "2024-03")
    out = maintenance.apply_retention(wh, "w", "market", "m", days_to_keep=30, as_of="2024-03-15 00:00:00")
    assert sorted({r["m"] for r in out.collect()}, key=str) == sorted(["2024-02", "2024-03", None], key=str)
    assert _files(wh, "2024-03") == kept_before


def test_compaction_keeps_rows_and_sorts(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = [(D(2024, 1, 1 + i % 28, i % 24), f"r{i % 3}", f"g{i % 5}", float(i), 1.0, 2.0) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMAS["river_flow"]).withColumn("m", partition_value("timestamp"))
    wh.write(df.repartition(12), "w", "river", partition_by=["m"])
    before = len(wh.data_files("w", "river"))
    out = maintenance.compact_table(wh, "w", "river", "m", ["timestamp", "ges_name"])
    assert_same_rows(out.drop("m").collect(), rows)
    files = wh.data_files("w", "river")
    assert len(files) <= before
    for path, _ in files:
        stamps = [(r[0], r[1]) for r in spark.read.parquet(path).select("timestamp", "ges_name").collect()]
        assert stamps == sorted(stamps)


def test_upkeep_of_a_table_that_another_run_wrote(spark, tmp_path):
    folder = os.path.join(str(tmp_path), "w", "old")
    rows = [(1, "2020-01"), (2, "2020-01"), (3, "2023-12"), (4, None)]
    Warehouse(spark, str(tmp_path)).write(spark.createDataFrame(rows, "v int, m string"), "w", "old", partition_by=["m"])
    wh = Warehouse(spark, str(tmp_path))
    values = lambda df: sorted(r["v"] for r in df.collect())
    assert values(maintenance.delete_where(wh, "w", "old", "v = 3", "m")) == [1, 2, 4]
    assert os.path.isdir(os.path.join(folder, "m=2023-12"))  # its files are left to the storage
    assert values(maintenance.apply_retention(wh, "w", "old", "m", days_to_keep=1, as_of="2024-01-01 00:00:00")) == [4]
    assert wh.list_partition_values("w", "old", "m") == ["__HIVE_DEFAULT_PARTITION__"]
    again = spark.createDataFrame([(5, "2020-01"), (6, "2024-01")], "v int, m string")
    assert values(wh.write(again, "w", "old", mode="append", partition_by=["m"])) == [4, 5, 6]


def test_updated_rows_leave_an_emptied_partition(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write(spark.createDataFrame([(1, "a"), (2, "b")], "v int, m string"), "w", "t", partition_by=["m"])
    out = maintenance.update_where(wh, "w", "t", {"v": "v + 10"}, "v = 1", "m", F.when(F.col("v") > 10, "b").otherwise(F.col("m")))
    assert sorted(tuple(r) for r in out.collect()) == [(2, "b"), (11, "b")]


def test_replaced_partitions_take_all_source_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write(spark.createDataFrame([(15, "a"), (1, "b")], "k int, m string"), "w", "t", partition_by=["m"])
    source = spark.createDataFrame([(10, "a"), (20, "a"), (30, "a"), (2, "b")], "k int, m string")
    out = maintenance.replace_partitions(wh, "w", "t", source, "m", merge_key="k")
    assert sorted(r["k"] for r in out.collect()) == [1, 10, 20, 30]


def test_fingerprint_sees_a_null_change_places(spark):
    one, two = (spark.createDataFrame([r], "a int, b int") for r in ((None, 5), (5, None)))
    assert maintenance.table_fingerprint(one).first() != maintenance.table_fingerprint(two).first()


def test_backup_compare_restore(spark, tmp_path):
    from gridlayers.plans.operations import compare_table_with_backup, restore_table

    wh = Warehouse(spark, str(tmp_path))
    df = spark.createDataFrame(MARKET, SCHEMAS["market_data"])
    manifest = maintenance.backup_table(wh, df, "market", "n1")
    assert manifest.where("backup_name = 'n1'").first()["row_count"] == len(MARKET)
    same = compare_table_with_backup(wh, df, "market")
    assert all(r["same"] for r in same.collect()) and not same.first()["restore_needed"]
    damaged = df.where(F.col("trading_zone") != "B").unionByName(df.where(F.col("timestamp").isNull()))
    diff = {r["month"]: r for r in compare_table_with_backup(wh, damaged, "market", "n1").collect()}
    assert diff[dt.date(2024, 2, 1)]["live_rows"] == 0 and diff[None]["live_rows"] == 2
    assert diff[dt.date(2024, 1, 1)]["same"] and not diff[None]["same"]
    restored = restore_table(wh, damaged, "market", ("w", "market_restored"))
    assert_same_rows(restored.collect(), MARKET)
    for i in range(2, 10):
        maintenance.backup_table(wh, df, "market", f"n{i}", keep=7)
    kept = wh.read("backups", "manifest").where("table_name = 'market' AND retained").count()
    assert kept == 7


def test_evolve_schema_layout_and_rounding(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), "r", "g", 1.005, 2.0, 3.0), (None, None, None, float("nan"), None, None),
                                (D(2024, 1, 2), "r", "g", -2.675, 2.0, 3.0)], SCHEMAS["river_flow"])
    out = maintenance.evolve_schema(df, add=[("quality_flag", "string", "ges_name")], drop=["power_output_mw"],
                                    retype={"water_level_m": "decimal(10,2)"})
    assert out.columns == ["timestamp", "river_name", "ges_name", "quality_flag", "water_level_m", "flow_rate_m3_s"]
    vals = [r["water_level_m"] for r in out.collect()]
    # Ties round half away from zero on the shortest decimal form of the value.
    assert vals[1] is None and str(vals[0]) == "1.01" and str(vals[2]) == "-2.68"


def test_deletes_add_up(spark, tmp_path):
    wh = _stored(spark, str(tmp_path))
    maintenance.delete_where(wh, "w", "market", "price_eur_mwh < 0", "m")
    out = maintenance.delete_where(wh, "w", "market", "price_eur_mwh > 1000", "m")
    assert sorted(r["price_eur_mwh"] or 0 for r in out.collect()) == [0, 0, 5.0]


def test_covered_partitions_without_rows_are_dropped(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, m string"), "w", "t", partition_by=["m"])
    out = maintenance.replace_partitions(wh, "w", "t", spark.createDataFrame([(9, "a")], "k int, m string"), "m", covered=["a", "b"])
    assert sorted(r["k"] for r in out.collect()) == [3, 9]


def test_each_partition_gets_the_files_that_it_needs(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.range(20_000).select(F.rand(1).alias("v"), F.when(F.col("id") < 400, "a").when(F.col("id") < 800, "b").otherwise("c").alias("m"))
    wh.write(rows.repartition(6), "w", "t", partition_by=["m"])
    files = lambda m: sorted(p for p, _ in wh.data_files("w", "t") if f"m={m}" in p)
    others = files("a") + files("c")
    maintenance.compact_table(wh, "w", "t", "m", ["v"], partition="b", target_file_bytes=40_000)
    assert files("a") + files("c") == others and len(files("b")) == 1
    done = files("b")
    maintenance.compact_table(wh, "w", "t", "m", ["v"], target_file_bytes=40_000, only_scattered=True)
    assert files("b") == done and len(files("a")) == 1 and 2 <= len(files("c")) <= 6
    assert wh.read("w", "t").count() == 20_000


def test_upkeep_run_reports_each_month(spark, tmp_path):
    from gridlayers.plans.operations import store_monthly, upkeep_run

    wh = Warehouse(spark, str(tmp_path))
    store_monthly(wh, spark.createDataFrame(MARKET, SCHEMAS["market_data"]), ("w", "market"))
    run = lambda: sorted((tuple(r) for r in upkeep_run(wh, "w", 30, "2024-03-15 00:00:00", {"market": ["timestamp"]}).collect()), key=str)
    feb, mar = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    kept = [("market", feb, 1, 1), ("market", mar, 2, 2), ("market", None, 1, 1)]
    assert run() == sorted([*kept, ("market", dt.date(2024, 1, 1), 2, 0)], key=str)
    assert run() == sorted(kept, key=str)
    assert Warehouse(spark, str(tmp_path)).read("w", "market").count() == 4


def test_history_rewrites_only_parts_with_changes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    schema = "id long, updated_at timestamp, status string"
    merge = lambda rows: maintenance.merge_history(wh, "dds", "h", spark.createDataFrame(rows, schema), "id", payload=["status"], parts=8)
    days = lambda *d: [D(2024, 1, i) for i in d]
    first = [(k, day, f"s{day.day}") for k in range(40) for day in days(1, 5)] + [(3, None, "x")]
    assert merge(first).count() == 80
    files = {p for p, _ in wh.data_files("dds", "h")}
    assert merge(first).count() == 80 and {p for p, _ in wh.data_files("dds", "h")} == files
    got = merge([(7, D(2024, 1, 3), "late"), (7, D(2024, 1, 9), "new"), (7, D(2024, 1, 5), "known")])
    versions = [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["status"]) for r in got.where("id = 7").orderBy("valid_from").collect()]
    assert versions == [(1, 3, "s1"), (3, 5, "late"), (5, 9, "s5"), (9, None, "new")]
    assert got.count() == 82 and got.where("is_current").count() == 40
    left = {p for p, _ in wh.data_files("dds", "h")} & files
    assert len(left) == len(files) - 1
