"""Runs over the whole warehouse: rebuilds, and deliveries in any cut and order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlayers.plans import feeds, meter, warehouse
from gridlayers.session import ensure_utc
from gridlayers.sources.tables import read_table
from gridlayers.sources.warehouse import Warehouse

from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def rebuilt(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("rebuilt"))
    return {(r["layer"], r["model_name"]): r["row_count"] for r in warehouse.warehouse_rebuild_run(spark, sf_small, warehouse=root).collect()}, \
        Warehouse(spark, root)


def test_rebuild_publishes_all_models(spark, sf_small, rebuilt):
    counts, wh = rebuilt
    assert len(counts) == 13 and min(counts.values()) > 0
    for kind, name in meter.LANDED.items():
        assert counts["raw", meter.RAW_TABLES[kind]] == read_table(spark, sf_small, name).count()
    assert counts[meter.DDS_TABLE] == meter.enriched_readings(spark, sf_small).count()
    keys = read_table(spark, sf_small, "river_flow").dropna(subset=["ges_name", "timestamp", "river_name"])
    assert counts[feeds.CLEAN_RIVER] == counts["dds", "dds_river_flow_view"] == keys.select("ges_name", "timestamp", "river_name").distinct().count()
    failed = wh.read("test_results", "data_test_failures").groupBy().agg(F.sum("count")).first()[0]
    assert failed > 0 and wh.read("test_results", "dds_river_flow_clean_failures").where("severity = 'warn'").count() > 0


def test_deliveries_equal_a_rebuild(spark, sf_small, rebuilt, tmp_path, monkeypatch):
    ensure_utc(spark)
    wh = Warehouse(spark, str(tmp_path))
    # Devices and locations are cut so that many come after their readings.
    part = lambda rows, i: rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == i)
    landed = {kind: read_table(spark, sf_small, name) for kind, name in warehouse.INPUTS.items()}
    cuts = [{kind: part(rows, i) for kind, rows in landed.items()} for i in (0, 1)]
    warehouse.load_delivery(wh, "a", cuts[0])
    with monkeypatch.context() as m:
        m.setattr(meter, "refresh_mart_days", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            warehouse.load_delivery(wh, "b", cuts[1])
    with pytest.raises(RuntimeError, match="'b' first"):
        warehouse.load_delivery(wh, "c", cuts[1])
    for load, cut in (("b", cuts[1]), ("b", cuts[1]), ("a", cuts[0])):
        warehouse.load_delivery(wh, load, cut)
    counts, full = rebuilt
    assert {(r["layer"], r["model_name"]): r["row_count"] for r in warehouse.model_rows(wh).collect()} == counts
    for table in (meter.DAILY_MART, warehouse.DEVICE_MART):
        assert_same_rows(wh.read(*table).collect(), full.read(*table).collect())
    by_date = warehouse.model_rows(wh, by_date=True).groupBy("layer", "model_name").agg(F.sum("row_count")).collect()
    assert {(r[0], r[1]): r[2] for r in by_date} == counts
