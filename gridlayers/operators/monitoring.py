"""Operational reports: scheduler run summaries and failure alerts, storage
statistics, ingest checks and slow-query reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlayers.functions.columns import as_of_ts, count_where, readable_size

# Run states counted separately by the run summary.
RUN_STATES = ["success", "failed", "running", "queued"]


def runs_in_window(runs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Runs whose start lies in ``[as_of - hours, as_of]``; no start, no run."""
    end = as_of_ts(as_of)
    start = end - F.expr(f"INTERVAL {int(hours)} HOURS")
    return runs.where(F.col("start_date").between(start, end))


def run_status_report(runs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Runs per job by state over the last ``hours``, plus one total row
    (``dag_id`` null) from the same aggregation via ``rollup``."""
    window = runs_in_window(runs, as_of, hours)
    counts = [count_where(F.col("state") == s).alias(f"{s}_count") for s in RUN_STATES]
    return window.rollup("dag_id").agg(F.count(F.lit(1)).alias("total_runs"), *counts)


def run_failure_alert(runs: DataFrame, as_of, k: int = 10, hours: int = 24) -> DataFrame:
    """Jobs with failed runs: the first ``k`` by job name, with the total
    failures of all failing jobs and how many jobs were left out."""
    failed = runs_in_window(runs, as_of, hours).where(F.col("state") == "failed")
    per_job = failed.groupBy("dag_id").agg(F.count(F.lit(1)).alias("failed_count"))
    # One row per failing job: the totals are a one-row summary.
    totals = per_job.agg(F.sum("failed_count").alias("t"), F.count(F.lit(1)).alias("n")).first()
    if totals is None or not totals["n"]:
        return per_job.select("dag_id", "failed_count", F.lit(0).cast("bigint").alias("total_failures"),
                              F.lit(0).cast("bigint").alias("jobs_not_shown")).limit(0)
    shown = per_job.orderBy("dag_id").limit(k)
    shown_n = min(int(totals["n"]), int(k))
    return shown.select(
        "dag_id", "failed_count",
        F.lit(int(totals["t"])).cast("bigint").alias("total_failures"),
        F.lit(int(totals["n"]) - shown_n).cast("bigint").alias("jobs_not_shown"),
    )


def format_run_status_message(report: DataFrame) -> DataFrame:
    """One text line per job of a run summary, the all-jobs line last."""
    label = F.coalesce(F.col("dag_id"), F.lit("ALL JOBS"))
    line = F.format_string(
        "%s: total=%d success=%d failed=%d running=%d queued=%d",
        label, "total_runs", "success_count", "failed_count", "running_count", "queued_count",
    )
    return report.select(F.col("dag_id").isNull().cast("int").alias("_last"), F.col("dag_id"),
                         line.alias("line"))


def latest_rows(df: DataFrame, n: int = 1, ts: str = "timestamp", tiebreak: Sequence[str] = ()) -> DataFrame:
    """The newest ``n`` rows with their rank and the table's row count.

    Ordering is newest first (nulls last), then ``tiebreak`` ascending with
    nulls last; Spark keeps a top-``n`` per task, so nothing but ``n`` rows
    per task ever moves.
    """
    order = [F.col(ts).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    total = df.count()
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns, F.lit(total).cast("bigint").alias("table_rows"))


def slowest_queries(log: DataFrame, k: int = 10, like: str | None = None) -> DataFrame:
    """Top ``k`` finished queries by duration, optionally filtered by a
    case-sensitive LIKE pattern on the text."""
    rows = log.where(F.col("type") == "QueryFinish")
    if like is not None:
        rows = rows.where(F.col("query").like(like))
    order = [F.col("query_duration_ms").desc(), F.col("event_time").asc(), F.col("query_id").asc()]
    top = rows.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "query_id", "event_time", "query", "query_duration_ms", "memory_usage", "user")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_storage_stats(tables: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """Rows, bytes and readable size per stored table, largest first.

    Bytes are the sizes of the distinct data files behind each table, read
    from the scan's ``_metadata`` column, so the statistic is computed by the
    executors that scan the files.
    """
    parts = []
    for name, df in tables.items():
        files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        per_file = files.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
        parts.append(per_file.agg(F.sum("n").alias("row_count"), F.sum("s").alias("bytes"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                             F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = [F.col("bytes").desc(), F.col("table_name").asc()]
    top = out.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "table_name", "row_count", "bytes", readable_size(F.col("bytes")).alias("readable_size"))
