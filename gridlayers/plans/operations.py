"""Operational jobs: scheduler alerts, query and storage reports, reference
loads, registry history and upkeep of stored tables (deletes, updates, schema
changes, retention, compaction, backups and restores)."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.operators import incremental, maintenance, monitoring
from gridlayers.operators.filters import add_audit_columns
from gridlayers.session import DEFAULT_AS_OF, ensure_utc, source_tag
from gridlayers.sources.tables import read_table
from gridlayers.sources.warehouse import Warehouse
from gridlayers.sources.writers import partition_value

JOB_STATUS_ALERT_SQL = """
WITH w AS (SELECT * FROM job_runs
           WHERE start_date BETWEEN TIMESTAMPTZ '2024-09-30 00:00:00+00' AND TIMESTAMPTZ '2024-10-01 00:00:00+00')
SELECT dag_id, count(*) AS total_runs,
       CAST(count_if(coalesce(state = 'success', false)) AS BIGINT) AS success_count,
       CAST(count_if(coalesce(state = 'failed', false)) AS BIGINT) AS failed_count,
       CAST(count_if(coalesce(state = 'running', false)) AS BIGINT) AS running_count,
       CAST(count_if(coalesce(state = 'queued', false)) AS BIGINT) AS queued_count
FROM w GROUP BY ROLLUP (dag_id)
"""

RUN_FAILURE_ALERT_SQL = """
WITH f AS (SELECT dag_id, count(*) AS failed_count FROM job_runs
           WHERE start_date BETWEEN TIMESTAMPTZ '2024-09-30 00:00:00+00' AND TIMESTAMPTZ '2024-10-01 00:00:00+00'
             AND state = 'failed'
           GROUP BY dag_id),
t AS (SELECT sum(failed_count) AS total_failures, count(*) AS n FROM f)
SELECT f.dag_id, f.failed_count, CAST(t.total_failures AS BIGINT) AS total_failures,
       CAST(t.n - least(t.n, 10) AS BIGINT) AS jobs_not_shown
FROM f, t ORDER BY f.dag_id LIMIT 10
"""

SLOWEST_QUERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY query_duration_ms DESC, event_time ASC, query_id ASC) AS INTEGER) AS rank,
       query_id, event_time, query, query_duration_ms, memory_usage, "user"
FROM query_log WHERE type = 'QueryFinish' AND query LIKE '%river%'
ORDER BY rank LIMIT 10
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'energy_consumption_raw' AS table_name, count(*) AS row_count FROM energy_consumption_raw
UNION ALL SELECT 'devices_raw', count(*) FROM devices_raw
UNION ALL SELECT 'locations_raw', count(*) FROM locations_raw
"""

AUDIT_COLUMNS_STAMP_SQL = """
SELECT device_id, created_at, updated_at, 'run-2024-10-01' AS run_id, 'device_registry' AS model_name
FROM device_registry
"""

STORED_RIVER = ("warehouse", "river_flow")
MONTH = "partition_value"
#: Stored feed tables and the columns that order their files.
FEED_TABLES = {
    "energy_consumption_raw": ["timestamp", "device_id"],
    "river_flow": ["timestamp", "ges_name"],
    "market_data": ["timestamp", "trading_zone"],
}


def job_status_alert_run(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """Scheduler summary of the last 24 hours: runs per job by state and an
    all-jobs row; the alert message lines are written to the alerts folder."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    report = monitoring.run_status_report(read_table(spark, source_dir, "job_runs"), as_of)
    report = wh.write(report, "reports", "job_status_summary")
    lines = monitoring.format_run_status_message(report).orderBy("_last", "dag_id").select("line")
    lines.write.mode("overwrite").text(wh.path("alerts", "job_status"))
    return report


def run_failure_alert(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Jobs with failed runs in the last 24 hours, first ``k`` by name."""
    ensure_utc(spark)
    return monitoring.run_failure_alert(read_table(spark, source_dir, "job_runs"), as_of, k)


def slowest_queries(spark: SparkSession, source_dir: str, k: int = 10, like: str | None = "%river%") -> DataFrame:
    """Top ``k`` finished queries by duration, filtered by a LIKE pattern."""
    ensure_utc(spark)
    return monitoring.slowest_queries(read_table(spark, source_dir, "query_log"), k, like)


def table_row_counts(spark: SparkSession, source_dir: str,
                     tables=("energy_consumption_raw", "devices_raw", "locations_raw")) -> DataFrame:
    """One labelled row count per landed table."""
    return monitoring.table_row_counts({t: read_table(spark, source_dir, t) for t in tables})


STORAGE_TABLES = ("energy_consumption_raw", "devices_raw", "device_registry", "river_flow", "market_data",
                  "feed_messages", "dq_test_summary", "job_runs", "query_log")


def table_storage_stats(spark: SparkSession, source_dir: str, k: int = 10, tables=STORAGE_TABLES) -> DataFrame:
    """Rows, bytes and readable size per landed table, largest first."""
    return monitoring.table_storage_stats({t: read_table(spark, source_dir, t) for t in tables}, k)


def audit_columns_stamp(spark: SparkSession, source_dir: str, run_id: str = "run-2024-10-01",
                        model_name: str = "device_registry") -> DataFrame:
    """Registry rows stamped with a run id and model name."""
    ensure_utc(spark)
    reg = read_table(spark, source_dir, "device_registry").select("device_id", "created_at", "updated_at")
    return add_audit_columns(reg, run_id, model_name)


LOCATION_COLUMNS = ["location_id", "location_name", "region", "city", "address", "latitude", "longitude",
                    "timezone", "country"]


def load_reference_locations(wh: Warehouse, catalog: DataFrame, table: tuple[str, str] = ("raw", "locations_raw")) -> DataFrame:
    """Idempotent daily load of reference locations: catalogue locations whose id
    the stored location table lacks are appended to it; replays add nothing.
    Returns the table after the load."""
    rows = catalog.select(*LOCATION_COLUMNS, F.lit("{}").alias("raw_data"))
    missing = incremental.insert_missing(wh.read(*table), rows, ["location_id"])
    missing = wh.write(missing, "staging", f"{table[1]}__missing")
    return wh.write(missing, *table, mode="append")


def registry_snapshot_scd2(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Type-2 history of the device registry, written as the history table.

    The history of a registry source is kept across runs: new change times
    open versions and close the previous ones, and a rerun over the same
    registry leaves it unchanged.
    """
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    return maintenance.merge_history(
        wh, "dds", f"device_registry_history_{source_tag(source_dir)}", read_table(spark, source_dir, "device_registry"),
        key="device_id", payload=["status", "location_id", "serial_number"])


def store_monthly(wh: Warehouse, df: DataFrame, table: tuple[str, str], sort_by=("timestamp",)) -> DataFrame:
    """Store a feed by month, as the upkeep jobs expect it."""
    stored = df.withColumn(MONTH, partition_value("timestamp", "monthly"))
    return maintenance.store_table(wh, stored, *table, partition_by=[MONTH], sort_by=list(sort_by))


def upkeep_run(wh: Warehouse, layer: str = "warehouse", days_to_keep: int = 90, as_of=DEFAULT_AS_OF,
               tables: Mapping[str, Sequence[str]] = FEED_TABLES) -> DataFrame:
    """Regular upkeep of stored monthly feed tables: drops months that ended before
    the cutoff, for every later reader, and puts small files of the others together.
    Returns the rows of each table and month before and after."""
    reports = [
        maintenance.upkeep_table(wh, layer, name, MONTH, sort_by, days_to_keep, as_of).select(F.lit(name).alias("table_name"), "*")
        for name, sort_by in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def evolve_schema(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the river table with a new layout: ``quality_flag`` added after
    ``ges_name``, ``power_output_mw`` dropped, ``water_level_m`` as
    decimal(10,2)."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    river = read_table(spark, source_dir, "river_flow")
    evolved = maintenance.evolve_schema(river, add=[("quality_flag", "string", "ges_name")],
                                        drop=["power_output_mw"], retype={"water_level_m": "decimal(10,2)"})
    return wh.write(evolved, *STORED_RIVER)


BACKUP_TABLES = ("energy_consumption_raw", "river_flow", "market_data", "dq_test_summary")


def backup_name(as_of=DEFAULT_AS_OF) -> str:
    stamp = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    return "nightly_" + stamp.strftime("%Y%m%d")


def backup_run(spark: SparkSession, source_dir: str, name: str | None = None, keep: int = 7,
               tables=BACKUP_TABLES, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Nightly backup: each table is copied to a named zstd snapshot, verified
    and recorded in the manifest, which retains the newest ``keep`` names.
    Returns the manifest rows of this run."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    snap = name or backup_name(as_of)
    manifest = maintenance.backup_tables(wh, {t: read_table(spark, source_dir, t) for t in tables}, snap, keep)
    return manifest.where(F.col("backup_name") == snap).where(F.col("table_name").isin(*tables)).select(
        "table_name", "backup_name", "row_count", "content_hash")


def latest_backup_name(wh: Warehouse, table: str) -> str | None:
    """Newest retained snapshot name of a table, from the manifest."""
    if not wh.exists("backups", "manifest"):
        return None
    row = (wh.read("backups", "manifest").where((F.col("table_name") == table) & F.col("retained"))
           .orderBy(F.col("created_at").desc(), F.col("backup_name").desc()).select("backup_name").first())
    return row[0] if row else None


def compare_table_with_backup(wh: Warehouse, live: DataFrame, table: str, name: str | None = None) -> DataFrame:
    """Per month, compare a live table with a named (default: latest)
    snapshot and say whether a restore is needed."""
    snap_name = name or latest_backup_name(wh, table)
    if snap_name is None:
        raise FileNotFoundError(f"no snapshot of {table}")
    return maintenance.compare_with_backup(live, wh.read(f"backups/{table}", snap_name))


def restore_table(wh: Warehouse, live: DataFrame, table: str, target: tuple[str, str], name: str | None = None,
                  force: bool = False) -> DataFrame:
    """Restore a table from its named or latest snapshot unless the
    comparison finds nothing to do (or ``force``); the restored row count is
    checked against the manifest.  Returns the table after the run."""
    snap_name = name or latest_backup_name(wh, table)
    if snap_name is None:
        raise FileNotFoundError(f"no snapshot of {table}")
    snapshot = wh.read(f"backups/{table}", snap_name)
    needed = force or bool(maintenance.compare_with_backup(live, snapshot).select("restore_needed").first()[0])
    if not needed:
        return live
    restored = wh.write(snapshot, *target)
    expected = (wh.read("backups", "manifest")
                .where((F.col("table_name") == table) & (F.col("backup_name") == snap_name))
                .select("row_count").first()[0])
    if restored.count() != expected:
        raise RuntimeError(f"restored {table} does not match the manifest row count")
    return restored

