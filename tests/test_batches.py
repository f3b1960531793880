"""Tables that grow by batches: each counts once, and folders stay few."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridlayers.sources.batches import BatchTable, with_number
from gridlayers.sources.warehouse import SLOT, Warehouse


def _rows(spark, batch, n=3):
    return spark.range(n).select(F.lit(f"2024-0{batch % 3 + 1}").alias("month"), F.lit(batch).alias("batch"), "id")


def test_ranges_of_numbers():
    ranges = []
    for n in [5, 1, 3, 2, 9, 4, 3]:
        ranges = with_number(ranges, n)
    assert ranges == [[1, 5], [9, 9]]


def test_many_batches_in_few_folders(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    table = BatchTable(wh, "raw", "t", partition_by=["month"], sort_by=["id"], slots=3)
    for batch in range(30):
        assert table.put(_rows(spark, batch), batch)
        assert not table.put(_rows(spark, batch), batch)
    assert sorted(r["batch"] for r in wh.read("raw", "t").collect()) == sorted(list(range(30)) * 3)
    assert sum(f.startswith(SLOT) for f in os.listdir(table.path)) <= 3 * 4
    assert wh.read("raw", "t").where("month = '2024-02'").count() == 30
    assert not table.put(_rows(spark, 99), 7) and table.has(29) and not table.has(30)


def test_a_failed_batch_leaves_the_table_as_it_was(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    table = BatchTable(wh, "raw", "t", slots=2)
    for batch in range(5):
        with pytest.raises(Exception):
            table.put(_rows(spark, batch).withColumn("id", F.raise_error("stopped").cast("long")), batch)
        assert table.put(_rows(spark, batch), batch)
        assert table.read().count() == 3 * (batch + 1)


def test_a_description_cut_off_halfway_is_ignored(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    table = BatchTable(wh, "raw", "t")
    for batch in (0, 1):
        table.put(_rows(spark, batch), batch)
    fs, path = wh._fs_path(f"{table.path}/_schema.next.json")  # where the third version goes
    out = fs.create(path, True)
    out.write(bytearray(b'{"schema": {"ty'))
    out.close()
    assert table.read().count() == 6
    table.put(_rows(spark, 2), 2)
    assert table.read().count() == 9


def test_folded_rows_and_a_fresh_start(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    newest = lambda df: df.groupBy("id").agg(F.max("batch").alias("batch")).select("batch", "id")
    table = BatchTable(wh, "cdm", "t", fold=newest, slots=4)
    for batch in range(21):
        table.put(_rows(spark, batch).select("batch", "id"), batch)
    assert table.read().count() <= 3 * (4 + 1)
    assert {tuple(r) for r in newest(table.read()).collect()} == {(20, 0), (20, 1), (20, 2)}
    assert table.replace(_rows(spark, 50).select("batch", "id")).count() == 3
    assert table.put(_rows(spark, 1).select("batch", "id"), 1) and table.read().count() == 6
    assert table.replace(_rows(spark, 51).select("batch", "id")).count() == 3


def test_newest_batch_is_read_alone(spark, tmp_path):
    table = BatchTable(Warehouse(spark, str(tmp_path)), "raw", "t", slots=2)
    for batch in range(5):
        table.put(spark.createDataFrame([(batch,)], "n long"), batch)
        assert [r["n"] for r in table.newest().collect()] == [batch]
    assert table.read().count() == 5
