"""Partitioned writes and publication of results as tables or views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlayers.sources.warehouse import write_table

# Partition value format of each time grain; unknown grains fall back to monthly.
GRAIN_FORMATS = {
    "hourly": "yyyy-MM-dd HH",
    "daily": "yyyy-MM-dd",
    "monthly": "yyyy-MM",
    "yearly": "yyyy",
}


def partition_value(ts_col: str, grain: str = "monthly", hash_cols: Sequence[str] = (),
                    buckets: int = 16):
    """Expression of a row's partition: a formatted UTC time or a hash bucket."""
    if grain == "hash":
        return F.pmod(F.xxhash64(*hash_cols), F.lit(buckets)).cast("string")
    fmt = GRAIN_FORMATS.get(grain, GRAIN_FORMATS["monthly"])
    return F.date_format(F.col(ts_col), fmt)


def write_partitioned(
    df: DataFrame,
    path: str,
    ts_col: str = "timestamp",
    grain: str = "monthly",
    sort_by: Sequence[str] = ("timestamp",),
    shard_by: Sequence[str] = (),
    buckets: int = 16,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` with one folder per partition value and return it re-read.

    Rows are range-partitioned on (partition value, hash of the shard key,
    sort key) before the write.  Range partitioning samples the data, so a hot
    shard key whose rows span a long time range is split over several tasks
    instead of landing in one; each task writes few partition folders, and
    rows are sorted by the sort key within every file.
    """
    part = partition_value(ts_col, grain, shard_by, buckets)
    staged = df.withColumn("partition_value", part)
    range_keys = [F.col("partition_value")]
    if shard_by:
        range_keys.append(F.xxhash64(*shard_by))
    range_keys.extend(F.col(c) for c in sort_by)
    staged = staged.repartitionByRange(*range_keys)
    return write_table(df.sparkSession, staged, path, mode=mode, partition_by=["partition_value"],
                       sort_by=list(sort_by))


def materialize(df: DataFrame, kind: str = "table", name: str | None = None, path: str | None = None):
    """Publish a result.

    ``table`` writes a fully replaced Parquet table at ``path``; ``view``
    registers a temporary view ``name``; ``ephemeral`` returns ``df`` unchanged
    so callers inline it into their own plan.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        return write_table(df.sparkSession, df, path, mode="overwrite")
    return df
