"""Stateful streams: key dedup with a lateness bound, and a rolling daily
aggregate kept current as rows arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlayers.operators.dedup import non_null_keys
from gridlayers.sources.batches import BatchTable
from gridlayers.sources.warehouse import Warehouse
from gridlayers.streaming.ingest import run_to_completion, start


class LateRows:
    """Stored counts of the rows that a stream dropped as late, by micro-batch.

    A query reports a batch only once it has ended, and keeps few reports.  So the
    counts are stored when the next batch begins, under its number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable.at(spark, path)
        self.query: StreamingQuery | None = None
        self.stored = -1

    def store(self, next_batch: int | None = None) -> None:
        """Store the counts of the batches before ``next_batch``, by default of all."""
        if self.query is None:
            return
        dropped = {}
        for progress in self.query.recentProgress:
            number = progress.batchId
            if number > self.stored and (next_batch is None or number < next_batch):
                late = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
                dropped[number] = max(late, dropped.get(number, 0))
        if not dropped:
            return
        self.stored = max(dropped)
        rows = [(number, late) for number, late in dropped.items() if late]
        if rows:
            found = self.table.wh.spark.createDataFrame(rows, "batch_id long, late_rows_dropped long")
            self.table.put(found, self.stored + 1)

    def total(self) -> int:
        """Rows dropped as late over all runs."""
        if self.table.wh.load_description(self.table.path) is None:
            return 0
        return self.table.read().agg(F.sum("late_rows_dropped")).first()[0] or 0


def stream_dedup(stream: DataFrame, keys: Sequence[str], ts_col: str, delay: str, sink_path: str, checkpoint: str,
                 late_rows: LateRows | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the first arrival of each key as rows stream in.

    The event-time column is part of the key, so the watermark (``delay``
    behind the newest event time seen) bounds the dedup state; rows arriving
    later than that are dropped and counted in ``late_rows``.  Each micro-batch
    counts once, so a restart from the checkpoint never emits a key twice.
    """
    deduped = non_null_keys(stream, keys).withWatermark(ts_col, delay).dropDuplicates(list(keys))
    table = BatchTable.at(stream.sparkSession, sink_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        if late_rows is not None:
            late_rows.store(batch_id)
        table.put(batch, batch_id)

    query = start(deduped.writeStream.outputMode("append").foreachBatch(process), checkpoint, available_now)
    if late_rows is not None:
        late_rows.query = query
    return query


def run_dedup(stream: DataFrame, keys: Sequence[str], ts_col: str, delay: str, sink_path: str, checkpoint: str,
              late_path: str) -> int:
    """Run :func:`stream_dedup` over what is there; returns all rows ever dropped as late."""
    late_rows = LateRows(stream.sparkSession, late_path)
    run_to_completion(stream_dedup(stream, keys, ts_col, delay, sink_path, checkpoint, late_rows))
    late_rows.store()
    return late_rows.total()


def daily_level_rollup(stream: DataFrame, ts_col: str = "timestamp", group_col: str = "ges_name",
                       value_col: str = "water_level_m") -> DataFrame:
    """Streaming aggregate per (date, plant): rows, sum and count of non-null
    levels.  Sum and count are the state; the mean is derived from them, so
    means are never averaged across updates."""
    rows = stream.where(F.col(ts_col).isNotNull())
    return rows.groupBy(F.to_date(ts_col).alias("date"), F.col(group_col).alias("ges_name")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(value_col), F.lit(0.0)).alias("water_level_sum"),
        F.count(value_col).alias("level_count"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """The version of every (date, plant) with the greatest ``batch_id``."""
    state = [c for c in versions.columns if c not in ("date", "ges_name", "batch_id")]
    newest = versions.groupBy("date", "ges_name").agg(
        F.max_by(F.struct(*state), "batch_id").alias("_v"), F.max("batch_id").alias("batch_id"))
    return newest.select("date", "ges_name", "_v.*", "batch_id").select(*versions.columns)


def rollup_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the rolling daily aggregate in update mode.

    Each micro-batch emits only the groups it changed; they are stored as new
    versions, and readers take the newest one of each group (:func:`read_rollup`).
    Old versions go when batches are put together.  Late rows update their old date
    because the aggregate has no lateness bound; its state is one row per date and
    plant.
    """
    table = BatchTable.at(stream.sparkSession, table_path, fold=newest_versions)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.put(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    return start(daily_level_rollup(stream).writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def read_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """Current rollup: the newest stored version of every (date, plant)."""
    newest = newest_versions(Warehouse(spark, table_path.rsplit("/", 1)[0]).read_path(table_path))
    return newest.select(
        "date", "ges_name", "row_count", "water_level_sum", "level_count",
        F.try_divide("water_level_sum", F.col("level_count").cast("double")).alias("avg_water_level_m"))
