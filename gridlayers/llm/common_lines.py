"""Remove lines that many documents share: menus, notices, licence texts.

Lines are compared by their keys: without white space at either end and with A-Z
in lower case.  A key that enough documents hold stays only in the document with
the largest id, so that each text survives somewhere.  All steps are built-in
Spark functions: lines are exploded and hashed, documents are counted for each
hash, and what is left of a document is put together by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.llm.storage import corpus_table, staged
from gridlayers.operators.joins import join_spreading_frequent_keys

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: White space of ASCII, which is cut off both ends of a line.
SPACE = " \t\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower(line: Column) -> Column:
    """A-Z in lower case; ``lower`` would change other letters as well."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, CAPITALS, CAPITALS.lower()))


def _marks(places: Column) -> Column:
    """True at each of the sorted ``places``, false between them."""
    def up_to(place: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(-1)).otherwise(F.get(places, i - 1))
        return F.concat(F.array_repeat(F.lit(False), place - before - 1), F.array(F.lit(True)))
    return F.flatten(F.transform(places, up_to))


def without_common_lines(
    docs: DataFrame,
    key: str = "doc_id",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Text of each document without the lines that other documents share.

    A line goes if its key has at least ``min_chars`` code points, is found in at
    least ``min_documents`` documents, and this is not the one with the largest
    ``key``.  Returns ``key``, text, n_lines (before) and n_dropped, one row for
    each row of ``docs``; other columns are left out.  A null or empty text is
    one empty line.  Rows with the same ``key`` count as one document; so do
    those without one, which come before all others.
    """
    docs = docs.select(F.col(key).alias("id"), F.col("text"), F.xxhash64("text").alias("version"))
    lines = docs.select("id", "version", F.posexplode(_lines(F.col("text"))).alias("place", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(SPACE))).where(F.char_length("line") >= min_chars)
    # Two hashes with different seeds: 128 bits, so that no two lines share them.
    lines = lines.withColumn("line", _lower(F.col("line"))).select(
        "id", "version", "place", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    documents = F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))
    common = staged(
        lines.groupBy("h", "g").agg(documents.alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents).drop("documents"), "common-lines")
    dropped = (
        join_spreading_frequent_keys(lines, common, ["h", "g"], spread_by=["id", "place"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.array_sort(F.collect_set("place")).alias("places"))
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("version").eqNullSafe(F.col("_version"))
    marked = docs.join(dropped, same, "left").select(
        "id", _lines(F.col("text")).alias("lines"), _marks(F.col("places")).alias("marks"))
    kept = F.filter("lines", lambda line, i: ~F.coalesce(F.get("marks", i), F.lit(False)))
    return marked.withColumn("kept", F.when(F.col("marks").isNull(), F.col("lines")).otherwise(kept)).select(
        F.col("id").alias(key), F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


def common_lines_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """What common lines leave of all stored documents, with a digest of the text."""
    left = without_common_lines(corpus_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
