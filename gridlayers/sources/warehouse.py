"""Layered Parquet warehouse: one folder per ``layer/table``.

Tables are plain Parquet folders, optionally Hive-partitioned.  Every table
keeps a copy of its schema in ``_schema.json`` so that reads never infer types
and an empty table still reads back with its columns.  Writes that replace a
table are full overwrites; writes that touch only some partitions use dynamic
partition overwrite, so untouched partitions keep their files.  Tables that grow
by numbered batches have a layout of their own (``gridlayers.sources.batches``)
and are read in the same way.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlayers.session import warehouse_root

#: A table's description is written to these files in turn, so that one of them
#: is whole at any time.
SCHEMA_FILES = ("_schema.json", "_schema.next.json")
#: Partition folder of each part of a table that grows by batches.
SLOT = "batch_slot"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_name(column: str) -> Column:
    """A partition's value as its folder names it."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))


class Warehouse:
    """A folder of layered Parquet tables."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    # -- paths and metadata -------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def exists(self, layer: str, name: str) -> bool:
        return self.load_description(self.path(layer, name)) is not None

    def save_description(self, path: str, description: dict) -> None:
        """Store what readers need to know of a table; the greatest ``version`` counts."""
        fs, p = self._fs_path(f"{path}/{SCHEMA_FILES[description.get('version', 0) % 2]}")
        out = fs.create(p, True)
        out.write(bytearray(json.dumps(description).encode("utf-8")))
        out.close()

    def load_description(self, path: str) -> dict | None:
        """The newest whole description of a table, None if there is no table."""
        found = []
        for file in SCHEMA_FILES:
            fs, p = self._fs_path(f"{path}/{file}")
            if fs.exists(p):
                stream = fs.open(p)
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                stream.close()
                try:
                    found.append(json.loads(text))
                except ValueError:  # a writer stopped halfway; the other file is whole
                    continue
        return max(found, key=lambda d: d.get("version", 0), default=None)

    def _save_schema(self, path: str, schema: T.StructType, partition_by: Sequence[str],
                     dropped: Sequence[str] = ()) -> None:
        self.save_description(path, {"schema": schema.jsonValue(), "partition_by": list(partition_by), "dropped": sorted(dropped)})

    def _load_schema(self, path: str) -> tuple[T.StructType, list[str], list[str]] | None:
        """Schema, partition columns and dropped partitions of a table."""
        meta = self.load_description(path)
        if meta is None:
            return None
        return T.StructType.fromJson(meta["schema"]), list(meta.get("partition_by", [])), list(meta.get("dropped", []))

    def schema(self, layer: str, name: str) -> T.StructType:
        found = self._load_schema(self.path(layer, name))
        if found is None:
            raise FileNotFoundError(self.path(layer, name))
        return found[0]

    # -- reads and writes ---------------------------------------------------
    def read_path(self, path: str) -> DataFrame:
        """Read a table folder with its stored schema and column order."""
        meta = self.load_description(path)
        if meta is None:
            return self.spark.read.parquet(path)
        schema = T.StructType.fromJson(meta["schema"])
        reader = self.spark.read.schema(schema)
        if "slots" in meta:
            if not meta["slots"]:
                return self.spark.createDataFrame([], schema)
            df = reader.option("basePath", path).parquet(*[f"{path}/{SLOT}={slot}" for slot in meta["slots"]])
        else:
            df = reader.parquet(path)
        if meta.get("dropped"):
            df = df.where(~partition_name(meta["partition_by"][0]).isin(*meta["dropped"]))
        return df.select(*[f"`{f.name}`" for f in schema.fields])

    def read(self, layer: str, name: str) -> DataFrame:
        return self.read_path(self.path(layer, name))

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str | Column] = (),
        cluster_by: Sequence[str | Column] | None = None,
        dynamic: bool = False,
    ) -> DataFrame:
        """Write ``df`` as ``layer/name`` and return the stored table.

        ``cluster_by`` spreads rows before writing so each task writes few
        partition folders: a non-empty list hash-partitions on the partition
        columns plus those keys; an empty list range-partitions on the
        partition columns and ``sort_by`` (sampled boundaries split a large
        partition over several tasks).  ``sort_by`` orders rows within each
        file so Parquet statistics can skip row groups.  ``dynamic`` replaces only the
        partitions present in ``df``.
        """
        path = self.path(layer, name)
        return write_table(self.spark, df, path, mode, partition_by, sort_by, cluster_by,
                           dynamic, self)

    def drop_partitions(self, layer: str, name: str, values: Sequence[str | None]) -> None:
        """Take partitions out of a table, by its metadata.

        Readers no longer see them, whichever process wrote them.  The files
        stay for the storage lifecycle to remove; later writes to such a
        partition replace them.
        """
        path = self.path(layer, name)
        schema, partition_by, dropped = self._load_schema(path)
        names = {NULL_PARTITION if v is None else str(v) for v in values}
        self._save_schema(path, schema, partition_by, {*dropped, *names})

    def list_partition_values(self, layer: str, name: str, column: str) -> list[str]:
        fs, p = self._fs_path(self.path(layer, name))
        if not fs.exists(p):
            return []
        prefix = column + "="
        out = []
        for status in fs.listStatus(p):
            n = status.getPath().getName()
            if status.isDirectory() and n.startswith(prefix):
                out.append(n[len(prefix):])
        found = self._load_schema(self.path(layer, name))
        return sorted(set(out) - set(found[2] if found else ()))

    def data_files(self, layer: str, name: str) -> list[tuple[str, int]]:
        """(path, size) of every Parquet file of a table."""
        return list_data_files(self.spark, self.path(layer, name))


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        n = st.getPath().getName()
        if n.endswith(".parquet") and not n.startswith((".", "_")):
            out.append((st.getPath().toString(), int(st.getLen())))
    return out


def arranged(df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str | Column] = (),
             cluster_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Rows dealt to tasks and sorted for a write (see :meth:`Warehouse.write`)."""
    if cluster_by:
        df = df.repartition(*partition_by, *cluster_by)
    elif cluster_by is not None and (partition_by or sort_by):
        df = df.repartitionByRange(*partition_by, *sort_by)
    if sort_by or partition_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    return df


def write_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str | Column] = (),
    cluster_by: Sequence[str | Column] | None = None,
    dynamic: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write a DataFrame as a Parquet table folder and read it back."""
    wh = warehouse or Warehouse(spark, root=path.rsplit("/", 1)[0])
    schema = df.schema
    out = arranged(df, partition_by, sort_by, cluster_by)
    found = wh._load_schema(path) if mode == "append" or dynamic else None
    dropped = set(found[2]) if found and partition_by else set()
    if dropped:
        back = {r[0] for r in df.select(partition_name(partition_by[0])).distinct().collect()} & dropped
        dropped -= back
        if back and mode == "append":
            # Old files of a dropped partition must not return with new rows.
            again = partition_name(partition_by[0]).isin(*back)
            out.where(again).write.mode("overwrite").option("compression", "zstd").partitionBy(*partition_by).option(
                "partitionOverwriteMode", "dynamic").parquet(path)
            out = out.where(~again)
    writer = out.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    wh._save_schema(path, schema, partition_by, dropped)
    return wh.read_path(path)
