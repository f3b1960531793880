"""Runs over the whole warehouse: a full rebuild of all models, and incremental
runs that load each delivery once.

The models are the raw, validated (ods) and enriched (dds) meter tables, the clean
river and market tables with their ordered views, and the two consumption marts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.operators import dedup, layers, marts, quality
from gridlayers.plans import feeds, meter
from gridlayers.session import DEFAULT_AS_OF, ensure_utc
from gridlayers.sources.batches import LoadLedger
from gridlayers.sources.tables import read_table
from gridlayers.sources.warehouse import Warehouse

#: Landed tables that a run takes.
INPUTS = {**meter.LANDED, "river": "river_flow", "market": "market_data"}
DEVICE_MART = ("cdm", "cdm_device_performance")
VIEWS = {"dds_river_flow_view": feeds.CLEAN_RIVER, "dds_market_data_view": feeds.CLEAN_MARKET}
#: Every stored model with the column that dates its rows.
MODELS = {
    **{("raw", name): "timestamp" if kind == "readings" else None for kind, name in meter.RAW_TABLES.items()},
    **{("ods", name): "timestamp" if kind == "readings" else None for kind, name in meter.ODS_TABLES.items()},
    meter.DDS_TABLE: "timestamp", feeds.CLEAN_RIVER: "timestamp", feeds.CLEAN_MARKET: "timestamp",
    meter.DAILY_MART: "date", DEVICE_MART: None,
}


def publish_views(wh: Warehouse) -> None:
    """The clean feeds, newest first, as views of the session."""
    dedup.river_flow_view(wh.read(*feeds.CLEAN_RIVER).drop("month")).createOrReplaceTempView("dds_river_flow_view")
    dedup.market_data_view(wh.read(*feeds.CLEAN_MARKET).drop("month")).createOrReplaceTempView("dds_market_data_view")


def run_data_tests(wh: Warehouse) -> DataFrame:
    """Data tests of the models: devices without an id, repeated keys and column tests
    of both clean feeds.

    Failing rows are stored, with severity ``warn``; they never stop a run.
    Returns the number of failures of each model and test.
    """
    devices = wh.read("raw", meter.RAW_TABLES["devices"]).where("device_id IS NULL")
    failures = {
        meter.RAW_TABLES["devices"]: devices.select("device_name", "model", F.lit("not_null_device_id").alias("failed_test")),
        feeds.CLEAN_RIVER[1]: quality.column_test_failures(
            wh.read(*feeds.CLEAN_RIVER).drop("month", "inserted_at", "source"), quality.RIVER_COLUMN_TESTS),
        feeds.CLEAN_MARKET[1]: quality.column_test_failures(
            wh.read(*feeds.CLEAN_MARKET).drop("month", "inserted_at", "source"),
            replace(quality.MARKET_COLUMN_TESTS, unique_key=tuple(dedup.MARKET_KEYS))),
    }
    counts = []
    for model, rows in failures.items():
        stored = wh.write(rows.withColumn("severity", F.lit("warn")), "test_results", f"{model}_failures")
        counts.append(stored.groupBy(F.lit(model).alias("model_name"), "failed_test").count())
    return wh.write(reduce(DataFrame.unionByName, counts), "test_results", "data_test_failures")


def model_rows(wh: Warehouse, by_date: bool = False) -> DataFrame:
    """Rows of each model: (layer, model_name, row_count), 0 if it is empty.

    With ``by_date`` there is a row for each UTC date that has rows, null for rows and
    models without a time.
    """
    def counted(layer: str, name: str, table: tuple[str, str], time: str | None) -> DataFrame:
        rows = wh.read(*table)
        date: list[Column] = []
        if by_date:
            date = [(F.to_date(time) if time else F.lit(None).cast("date")).alias("date")]
            rows = rows.groupBy(*date)
        return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("model_name"), *(["date"] if by_date else []), "row_count")

    found = [counted(*table, table, time) for table, time in MODELS.items()]
    found += [counted("dds", view, table, "timestamp") for view, table in VIEWS.items()]
    return reduce(DataFrame.unionByName, found)


def warehouse_rebuild_run(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Scheduled rebuild of all thirteen models from the landed tables, layer by layer,
    followed by the data tests.  Returns the rows of each model."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    landed = {kind: read_table(spark, source_dir, name) for kind, name in INPUTS.items()}
    rebuild(wh, landed, as_of)
    run_data_tests(wh)
    return model_rows(wh)


def rebuild(wh: Warehouse, landed: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> None:
    """Replace every model by what the landed frames give."""
    meter.full_rebuild(wh, landed["readings"], landed["devices"], landed["locations"], as_of)
    wh.write(marts.device_performance(wh.read(*meter.DDS_TABLE)), *DEVICE_MART)
    feeds.publish_clean_river(wh, landed["river"], as_of)
    feeds.publish_clean_market(wh, landed["market"], as_of)
    publish_views(wh)


def newly_enriched(wh: Warehouse, new: Mapping[str, DataFrame]) -> DataFrame:
    """Enriched rows that validated ``new`` readings, devices and locations bring.

    These are the new readings with all devices and locations, and the stored
    readings with new devices, and with stored devices at new locations.
    """
    stored = {kind: wh.read("ods", name) for kind, name in meter.ODS_TABLES.items()}
    every = {kind: stored[kind].unionByName(new[kind]) for kind in ("devices", "locations")}
    found = [layers.enrich_readings(new["readings"], every["devices"], every["locations"])]
    if not new["devices"].isEmpty():
        found.append(layers.enrich_readings(stored["readings"], new["devices"], every["locations"]))
    if not new["locations"].isEmpty():
        found.append(layers.enrich_readings(stored["readings"], stored["devices"], new["locations"]))
    return reduce(DataFrame.unionByName, found)


def load_delivery(wh: Warehouse, load: str, landed: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> None:
    """Load a delivery of landed rows and bring all models up to date.

    ``load`` names the delivery.  One that was loaded changes nothing.  One that
    stopped halfway can be repeated, and must be before another is loaded.
    Only months that the delivery affects are written; the device mart covers all
    time and is computed anew.
    """
    ledger = LoadLedger(wh, "deliveries")
    others = [name for name in ledger.unfinished() if name != load]
    if others:
        raise RuntimeError(f"complete the delivery {others[0]!r} first")
    number = ledger.number(load)
    if ledger.is_finished(number):
        return
    if not wh.exists(*meter.DAILY_MART):
        rebuild(wh, {kind: rows.limit(0) for kind, rows in landed.items()}, as_of)
    meters = {kind: landed[kind] for kind in meter.LANDED}
    if not meter.dds_table(wh).has(number):
        # The ods tables get the delivery last, as these rows come from what they had before.
        new = {kind: meter.validated(kind, layers.stamp_raw(rows, as_of), as_of) for kind, rows in meters.items()}
        meter.dds_table(wh).put(newly_enriched(wh, new), number)
    meter.publish_raw_and_ods_frames(wh, meters, as_of, number)
    meter.refresh_mart_days(wh, meter.dds_table(wh).newest())
    wh.write(marts.device_performance(wh.read(*meter.DDS_TABLE)), *DEVICE_MART)
    feeds.merge_river_batch(wh, landed["river"], as_of)
    feeds.merge_market_batch(wh, landed["market"], as_of)
    publish_views(wh)
    ledger.finish(load, number)
