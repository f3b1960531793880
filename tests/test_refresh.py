"""Refreshes of the daily mart that are delivered again or stop halfway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlayers.plans import feeds, meter
from gridlayers.session import ensure_utc
from gridlayers.sources.tables import read_table
from gridlayers.sources.warehouse import Warehouse

from .helpers import assert_same_rows

LAYERS = [("raw", "raw_energy_consumption"), ("ods", "ods_energy_consumption"), meter.DDS_TABLE]


@pytest.fixture()
def built(spark, sf_small, warehouse):
    """A warehouse with the readings before September, and those after."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    readings = read_table(spark, sf_small, "energy_consumption_raw")
    early = F.coalesce(F.col("timestamp") < "2024-09-01", F.lit(False))
    meter.full_rebuild(wh, readings.where(early), read_table(spark, sf_small, "devices_raw"), read_table(spark, sf_small, "locations_raw"))
    return wh, readings.where(~early)


def _rows(wh):
    return [wh.read(*table).count() for table in LAYERS]


def test_a_delivery_counts_once(spark, sf_small, built, tmp_path):
    wh, batch = built
    first = meter.refresh_daily_mart(wh, batch).collect()
    rows = _rows(wh)
    assert_same_rows(meter.refresh_daily_mart(wh, batch).collect(), first)
    assert _rows(wh) == rows
    assert_same_rows(first, meter.meter_daily_mart_build(spark, sf_small, warehouse=str(tmp_path / "full")).collect())
    # Under another name the same rows are a delivery of their own.
    meter.refresh_daily_mart(wh, batch, load="second meter")
    assert _rows(wh)[0] == rows[0] + batch.count()


def test_a_refresh_that_stopped_is_completed(spark, sf_small, built, tmp_path, monkeypatch):
    wh, batch = built
    for step in ("refresh_mart_days", "dds_table"):
        with monkeypatch.context() as m:
            m.setattr(meter, step, lambda *_: pytest.fail("stopped"))
            with pytest.raises(pytest.fail.Exception):
                meter.refresh_daily_mart(wh, batch)
    done = meter.refresh_daily_mart(wh, batch)
    assert_same_rows(done.collect(), meter.meter_daily_mart_build(spark, sf_small, warehouse=str(tmp_path / "full")).collect())


def test_market_responses_load_once(spark, sf_small, warehouse):
    rows = feeds.market_api_load(spark, sf_small, warehouse=warehouse).count()
    assert feeds.market_api_load(spark, sf_small, warehouse=warehouse).count() == rows
    assert Warehouse(spark, warehouse).read("ods", "market_data").count() == rows > 0
