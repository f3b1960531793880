"""Shared storage that the corpus operators use between steps."""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the cluster's shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/corpus-{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files that outlive any executor, and what was
    computed for ``df`` is computed once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@lru_cache(1)
def _package_file() -> str:
    """A ZIP file with this package, made once by each process."""
    package = Path(__file__).resolve().parents[1]
    path = os.path.join(tempfile.mkdtemp(), f"{package.name}.zip")
    with zipfile.ZipFile(path, "w") as out:
        for file in package.rglob("*.py"):
            out.write(file, file.relative_to(package.parent))
    return path


def share_package(spark: SparkSession) -> None:
    """Let executors import this package where it is not installed."""
    path = _package_file()
    if os.path.basename(path) not in spark.sparkContext._python_includes:
        spark.sparkContext.addPyFile(path)


#: Bytes of rows that go to Python at once: texts are long, and every core of an
#: executor holds such a batch more than once.
BATCH_BYTES = 16 << 20


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder."""
    share_package(spark)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(setting).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(setting, str(BATCH_BYTES))
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def return_free_memory() -> None:
    """Give memory that this process has freed back to the machine.

    Spark keeps Python processes for later stages, and the C library keeps what it
    freed; only some C libraries can return it.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def row_key() -> Column:
    """Names a document by its doc_id and text, in the order of doc_id.

    Ids may repeat with other texts; rows that agree in both are copies.
    """
    number = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, "0")
    return F.concat(number, F.lit(":"), F.hex(F.xxhash64("text")))
