"""CSV exports and loads with a declared schema.

Exports are UTF-8 with a header row; fields holding commas, quotes or line
breaks are quoted, and null is an empty unquoted field.  Loads never infer
types: the declared schema decides them.

A quoted field may go on over several lines, so a line alone doesn't tell whether it
begins a record: it does if an even number of quotes comes before it.  Quotes are
counted for each block of a file, which lets several tasks read a large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header.

    Empty strings are written quoted (``""``) and nulls as empty fields, so
    the two stay distinguishable for readers that honour quoting.
    """
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false").csv(path))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, without their headers: (record)."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.rtrim("value", F.lit("\r")).alias("line"))
    lines = lines.withColumn("quotes", F.char_length("line") - F.char_length(F.replace("line", F.lit('"'), F.lit(""))))
    # One row for each block: quotes before it.
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("all"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    above = Window.partitionBy("file", "block").orderBy("place")
    inside = F.coalesce(F.sum("quotes").over(above.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = (
        lines.join(blocks, ["file", "block"])
        .withColumn("begins", (F.col("before") + inside) % 2 == 0)
        .withColumn("header", (F.col("block") == 0) & (F.row_number().over(above) == 1))
        .withColumn("first", F.last(F.when(F.col("begins"), F.col("place")), ignorenulls=True).over(above))
    )
    # A record that a block cuts goes on with the lines before the next block's first record.
    firsts = lines.groupBy("file", "block").agg(F.max("first").alias("last"))
    firsts = firsts.select("file", "block", F.last("last", ignorenulls=True).over(earlier).alias("open"))
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    cut = lines.where(~whole).join(firsts, ["file", "block"]).groupBy("file", F.coalesce("first", "open").alias("first")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "line"))), lambda x: x["line"]), "\n").alias("record"),
        F.max("header").alias("header"))
    return lines.where(whole & ~F.col("header") & (F.col("line") != "")).select(F.col("line").alias("record")).unionByName(
        cut.where(~F.col("header")).select("record"))


def load_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with a header, quoted fields and UTF-8 text by ``schema``."""
    options = {**CSV_OPTIONS, "mode": "FAILFAST", "nullValue": ""}
    return csv_records(spark, path).select(F.from_csv("record", schema, options).alias("r")).select("r.*")
