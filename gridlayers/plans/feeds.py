"""Feed jobs: scheduled dedup of the river and market feeds with their views,
tests and reports; feed summaries and checks; market API loads; JSON encoding
for topics; CSV loads of the location catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.operators import dedup, marts, monitoring, quality
from gridlayers.functions.columns import as_of_ts
from gridlayers.operators.filters import stage_river_flow
from gridlayers.operators.maintenance import content_hash
from gridlayers.session import DEFAULT_AS_OF, ensure_utc
from gridlayers.sources.batches import BatchTable, LoadLedger
from gridlayers.sources.csv import load_csv, write_csv
from gridlayers.sources.feeds import (
    RIVER_FEED,
    SENSOR_FEED,
    decode_json_rows,
    encode_json_rows,
    flatten_market_payload,
    parse_lines,
    split_lines,
    time_text_of,
)
from gridlayers.sources.tables import SCHEMAS, read_table
from gridlayers.sources.warehouse import Warehouse

CLEAN_RIVER = ("dds", "dds_river_flow_clean")
CLEAN_MARKET = ("dds", "dds_market_data_clean")

FEED_DEDUP_REPORT_SQL = """
SELECT 'river_flow' AS feed, count(*) AS rows_before,
       count_if(coalesce(ges_name IS NULL OR "timestamp" IS NULL OR river_name IS NULL, false)) AS null_key_rows,
       count(DISTINCT (ges_name, "timestamp", river_name)) FILTER (
           WHERE ges_name IS NOT NULL AND "timestamp" IS NOT NULL AND river_name IS NOT NULL) AS rows_after,
       count(*) - count_if(coalesce(ges_name IS NULL OR "timestamp" IS NULL OR river_name IS NULL, false))
       - count(DISTINCT (ges_name, "timestamp", river_name)) FILTER (
           WHERE ges_name IS NOT NULL AND "timestamp" IS NOT NULL AND river_name IS NOT NULL) AS duplicates_removed
FROM river_flow
UNION ALL
SELECT 'market_data', count(*), count_if(coalesce("timestamp" IS NULL OR trading_zone IS NULL, false)),
       count(DISTINCT ("timestamp", trading_zone)) FILTER (WHERE "timestamp" IS NOT NULL AND trading_zone IS NOT NULL),
       count(*) - count_if(coalesce("timestamp" IS NULL OR trading_zone IS NULL, false))
       - count(DISTINCT ("timestamp", trading_zone)) FILTER (WHERE "timestamp" IS NOT NULL AND trading_zone IS NOT NULL)
FROM market_data
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT ges_name, "timestamp", river_name, count(*) AS duplicate_count FROM river_flow
WHERE ges_name IS NOT NULL AND "timestamp" IS NOT NULL AND river_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'market_data', "timestamp", trading_zone, count(*) FROM market_data
WHERE "timestamp" IS NOT NULL AND trading_zone IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

RIVER_FLOW_STAGING_SQL = """
SELECT "timestamp", river_name, ges_name, water_level_m, flow_rate_m3_s, power_output_mw,
       TIMESTAMPTZ '2024-10-01 00:00:00+00' AS processed_at
FROM river_flow
WHERE "timestamp" >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND ges_name IS NOT NULL AND river_name IS NOT NULL
"""

LATEST_ROWS_CHECK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, ges_name ASC NULLS LAST,
            river_name ASC NULLS LAST, water_level_m ASC NULLS LAST, flow_rate_m3_s ASC NULLS LAST,
            power_output_mw ASC NULLS LAST) AS INTEGER) AS rank,
       "timestamp", river_name, ges_name, water_level_m, flow_rate_m3_s, power_output_mw,
       (SELECT count(*) FROM river_flow) AS table_rows
FROM river_flow
ORDER BY rank LIMIT 5
"""


# ---------------------------------------------------------------------------
# Dedup runs.
# ---------------------------------------------------------------------------

def publish_clean_river(wh: Warehouse, river: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the clean river table, partitioned by month of event time."""
    clean = dedup.dedup_river_flow(river, as_of).withColumn("month", F.date_format("timestamp", "yyyy-MM"))
    return wh.write(clean, *CLEAN_RIVER, partition_by=["month"], cluster_by=[],
                    sort_by=["timestamp", "ges_name"]).drop("month")


def publish_clean_market(wh: Warehouse, market: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the clean market table, partitioned by month of event time."""
    clean = dedup.dedup_market_data(market, as_of).withColumn("month", F.date_format("timestamp", "yyyy-MM"))
    return wh.write(clean, *CLEAN_MARKET, partition_by=["month"], cluster_by=[],
                    sort_by=["timestamp", "trading_zone"]).drop("month")


def river_flow_dedup_run(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """Scheduled dedup of the landed river feed.

    Replaces the clean table (one row per plant, time and river), publishes
    the ordered view ``dds_river_flow_view``, asserts the duplicate-key test
    finds nothing and stores the before/after report.  Returns the clean table.
    """
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    river = read_table(spark, source_dir, "river_flow")
    clean = publish_clean_river(wh, river, as_of)
    dedup.river_flow_view(clean).createOrReplaceTempView("dds_river_flow_view")
    leftover = dedup.duplicate_keys(clean, dedup.RIVER_KEYS).limit(1).count()
    if leftover:
        raise AssertionError("duplicate keys remain in the clean river table")
    wh.write(dedup.dedup_report(river, dedup.RIVER_KEYS, "river_flow"), "reports", "river_flow_dedup_report")
    return clean


def market_data_dedup_run(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          warehouse: str | None = None) -> DataFrame:
    """Scheduled dedup of the landed market feed: clean table (one row per
    time and zone), ordered view ``dds_market_data_view`` and duplicate-key
    test.  Returns the clean table."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    market = read_table(spark, source_dir, "market_data")
    clean = publish_clean_market(wh, market, as_of)
    dedup.market_data_view(clean).createOrReplaceTempView("dds_market_data_view")
    if dedup.duplicate_keys(clean, dedup.MARKET_KEYS).limit(1).count():
        raise AssertionError("duplicate keys remain in the clean market table")
    return clean


def merge_river_batch(wh: Warehouse, batch: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge a batch of landed river rows into the clean table (see :func:`merge_feed_batch`)."""
    return merge_feed_batch(wh, CLEAN_RIVER, batch, dedup.RIVER_KEYS, dedup.RIVER_PAYLOAD, ["timestamp", "ges_name"], as_of)


def merge_market_batch(wh: Warehouse, batch: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge a batch of landed market rows into the clean table (see :func:`merge_feed_batch`)."""
    return merge_feed_batch(wh, CLEAN_MARKET, batch, dedup.MARKET_KEYS, dedup.MARKET_PAYLOAD, ["timestamp", "trading_zone"], as_of)


def merge_feed_batch(wh: Warehouse, table: tuple[str, str], batch: DataFrame, keys: Sequence[str], payload: Sequence[str],
                     sort_by: Sequence[str], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge a batch of landed feed rows into a clean table.

    One row is added for each batch key not yet clean; clean rows never
    change.  Only months that gain rows are rewritten: their current rows and
    the new ones are staged, then swapped in by dynamic partition overwrite.
    Returns the clean table after the merge.
    """
    stored = wh.read(*table)
    # The time is part of the key, so only the batch's months can hold its keys.
    touched = batch.where(F.col("timestamp").isNotNull()).select(F.date_format("timestamp", "yyyy-MM").alias("month"))
    touched = [r["month"] for r in touched.distinct().collect()]
    if not touched:
        return stored.drop("month")
    fresh = dedup.merge_new_keys(stored.where(F.col("month").isin(*touched)), batch, keys, payload)
    fresh = fresh.select(*keys, *payload, as_of_ts(as_of).alias("inserted_at"),
                         F.lit(dedup.CLEAN_SOURCE).alias("source"), F.date_format("timestamp", "yyyy-MM").alias("month"))
    fresh = wh.write(fresh, "staging", f"{table[1]}__new")
    months = [r[0] for r in fresh.select("month").distinct().collect()]
    if not months:
        return stored.drop("month")
    current = stored.where(F.col("month").isin(*months))
    staged = wh.write(current.unionByName(fresh.select(*current.columns)), "staging",
                      f"{table[1]}__merge", partition_by=["month"], cluster_by=[])
    wh.write(staged, *table, partition_by=["month"], cluster_by=[], sort_by=sort_by, dynamic=True)
    return wh.read(*table).drop("month")


def feed_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Before/after report of both feed dedups: rows, null-key rows, keys kept
    and duplicates removed."""
    ensure_utc(spark)
    river = dedup.dedup_report(read_table(spark, source_dir, "river_flow"), dedup.RIVER_KEYS, "river_flow")
    market = dedup.dedup_report(read_table(spark, source_dir, "market_data"), dedup.MARKET_KEYS, "market_data")
    return river.unionByName(market)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys seen more than once in either landed feed, in the river layout."""
    ensure_utc(spark)
    return dedup.duplicate_key_report(read_table(spark, source_dir, "river_flow"),
                                      read_table(spark, source_dir, "market_data"))


def latest_rows_check(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Ingest check: newest ``n`` river rows with the table's row count."""
    ensure_utc(spark)
    river = read_table(spark, source_dir, "river_flow")
    return monitoring.latest_rows(river, n, "timestamp",
                                  ["ges_name", "river_name", "water_level_m", "flow_rate_m3_s", "power_output_mw"])


def river_flow_staging(spark: SparkSession, source_dir: str, start_date: str = "2020-01-01",
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged river rows from a start date, stamped with the processing time."""
    ensure_utc(spark)
    return stage_river_flow(read_table(spark, source_dir, "river_flow"), start_date, as_of)


def river_daily_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per date, plant and river summary of the clean river feed."""
    ensure_utc(spark)
    return marts.river_daily_summary(dedup.dedup_river_flow(read_table(spark, source_dir, "river_flow"), as_of))


def range_violation_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failed-record count per range rule of the clean river feed."""
    ensure_utc(spark)
    clean = dedup.dedup_river_flow(read_table(spark, source_dir, "river_flow"), as_of)
    return quality.range_violation_counts(clean)


def column_test_failures(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """Column tests of the clean river table (severity warn): every failing
    row with its test is stored in the test-results table and returned; a
    failure never stops the job."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    clean = dedup.dedup_river_flow(read_table(spark, source_dir, "river_flow"), as_of).drop("inserted_at", "source")
    failures = quality.column_test_failures(clean, quality.RIVER_COLUMN_TESTS)
    return wh.write(failures, "test_results", "dds_river_flow_clean_failures")


def market_column_test_failures(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                warehouse: str | None = None) -> DataFrame:
    """Column tests of the clean market table (severity warn): failing rows with
    their tests are stored and returned; a failure never stops the job."""
    ensure_utc(spark)
    clean = dedup.dedup_market_data(read_table(spark, source_dir, "market_data"), as_of).select(
        "timestamp", "trading_zone", "price_eur_mwh", "volume_mwh")
    failures = quality.column_test_failures(clean, quality.MARKET_COLUMN_TESTS)
    return Warehouse(spark, warehouse).write(failures, "test_results", "dds_market_data_clean_failures")


def river_timestamp_format_check(spark: SparkSession, source_dir: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Format check of the time text of every parseable river-topic line."""
    ensure_utc(spark)
    msgs = read_table(spark, source_dir, "feed_messages").where(F.col("topic") == RIVER_FEED.topic)
    lines = split_lines(msgs).withColumn("_v", F.try_parse_json("line"))
    objects = lines.where(F.col("_v").isNotNull() & F.ltrim("line").startswith("{"))
    texts = objects.select(time_text_of(F.col("_v")).alias("timestamp"))
    return quality.check_date_format(texts, "timestamp", fmt, name="date_format_timestamp")


def market_api_load(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                    warehouse: str | None = None) -> DataFrame:
    """Flatten stored market API responses and add the price items to the ods
    market table; dropped items are counted per response.  The same responses
    are added only once.  Returns the rows of this load."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    responses = read_table(spark, source_dir, "market_api_responses")
    load = "responses " + responses.agg(content_hash(responses)).first()[0]
    ledger, table = LoadLedger(wh, "market_api"), BatchTable(wh, "ods", "market_data", sort_by=["timestamp"])
    number = ledger.number(load)
    rows, dropped = flatten_market_payload(responses, as_of)
    loaded = wh.write(rows, "staging", "market_api_batch")
    table.put(loaded.drop("response_id"), number)
    ledger.finish(load, number)
    wh.write(dropped, "reports", "market_api_dropped_items")
    return loaded


def feed_json_encode(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Encode landed market rows as single-line JSON messages and write them
    to a text sink (one message per line); returns the messages."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    messages = encode_json_rows(read_table(spark, source_dir, "market_data"))
    path = wh.path("topics", "energy_data_5min")
    messages.write.mode("overwrite").text(path)
    return spark.read.schema("value string").text(path)


def decode_market_messages(messages: DataFrame) -> DataFrame:
    """Decode JSON messages back into market rows with the declared market
    schema (the inverse of :func:`feed_json_encode`, microseconds kept)."""
    parsed = messages.select(F.from_json("value", SCHEMAS["market_data"]).alias("m"))
    return parsed.select("m.*")


CATALOG_SCHEMA = SCHEMAS["location_catalog"]


def export_catalog_csv(df: DataFrame, path: str) -> None:
    """Write the location catalogue as UTF-8 CSV with a header."""
    write_csv(df, path)


def catalog_csv_load(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV export of the location catalogue by its declared schema."""
    return load_csv(spark, path, CATALOG_SCHEMA)


def decoded_feed(spark: SparkSession, source_dir: str, topic: str, fields) -> DataFrame:
    """Batch decode of one topic's lines with reasons (for audits and tests)."""
    msgs = read_table(spark, source_dir, "feed_messages").where(F.col("topic") == topic)
    return parse_lines(split_lines(msgs), fields)


def sensor_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sensor and UTC date of the sensor topic: readings and mean
    temperature, humidity and pressure, with the day's temperature range.

    Lines are decoded exactly as the sensor ingest does (same quarantine
    rules), so the summary describes what the raw sensor table holds.
    """
    ensure_utc(spark)
    msgs = read_table(spark, source_dir, "feed_messages").where(F.col("topic") == SENSOR_FEED.topic)
    rows, _ = decode_json_rows(msgs, SENSOR_FEED.fields)
    return rows.groupBy("sensor_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("pressure").alias("avg_pressure"),
    )


def market_daily_price_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per trading zone and UTC date of the clean market feed: prices kept,
    mean, minimum and maximum price and total volume."""
    ensure_utc(spark)
    clean = dedup.dedup_market_data(read_table(spark, source_dir, "market_data"), as_of)
    return clean.groupBy("trading_zone", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("prices"),
        F.avg("price_eur_mwh").alias("avg_price_eur_mwh"),
        F.min("price_eur_mwh").alias("min_price_eur_mwh"),
        F.max("price_eur_mwh").alias("max_price_eur_mwh"),
        F.sum("volume_mwh").alias("total_volume_mwh"),
    )


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic and reason: rejected lines and the topic records they came
    from, for the ingest monitoring report."""
    ensure_utc(spark)
    msgs = read_table(spark, source_dir, "feed_messages")
    _, rejects = decode_json_rows(msgs, {"timestamp": "timestamp"})
    return rejects.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("rejected_lines"),
        F.count_distinct("partition", "offset").alias("affected_records"),
    )
