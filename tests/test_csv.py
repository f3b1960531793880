"""CSV loads of files that several tasks read."""

from __future__ import annotations

import csv
import random

from pyspark.sql import functions as F

from gridlayers.sources.csv import load_csv, write_csv


def test_a_large_file_with_quoted_line_breaks(spark, tmp_path):
    rng = random.Random(2)
    texts = ["plain", 'say "hi"', "two\nlines", "\n\n", "a,b", "Ж" * 9, "x\n" * 150 + '"', None, 'end"\n"']
    rows = [(i, rng.choice(texts), rng.choice([None, 0.5, -3.0])) for i in range(900)]
    for name, ending in (("unix", "\n"), ("other", "\r\n")):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=ending)
            writer.writerow(["id", "name", "value"])
            writer.writerows(rows)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3000")
    try:
        for name in ("unix", "other"):
            path = str(tmp_path / f"{name}.csv")
            assert spark.read.text(path).rdd.getNumPartitions() > 5
            got = load_csv(spark, path, "id long, name string, value double")
            assert sorted(map(tuple, got.collect())) == rows
    finally:
        spark.conf.set(setting, before)


def test_files_without_rows_and_round_trip(spark, tmp_path):
    schema = "id long, name string"
    path = str(tmp_path / "out")
    df = spark.createDataFrame([(1, "a\n\"b\""), (2, None), (None, "é, ü")], schema)
    write_csv(df.repartition(2), path)
    assert sorted(map(tuple, load_csv(spark, path, schema).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    write_csv(df.where(F.lit(False)), path)
    assert load_csv(spark, path, schema).count() == 0
