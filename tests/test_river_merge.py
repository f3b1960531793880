"""Merging a batch of river rows into the clean table."""

from __future__ import annotations

from datetime import datetime

from gridlayers.plans.feeds import merge_river_batch, publish_clean_river
from gridlayers.session import ensure_utc
from gridlayers.sources.tables import SCHEMAS
from gridlayers.sources.warehouse import Warehouse


def test_merge_adds_only_new_keys(spark, warehouse):
    ensure_utc(spark)
    march, april = datetime(2024, 3, 10, 12), datetime(2024, 4, 10, 12)
    river = lambda *rows: spark.createDataFrame([(t, "R", p, level, 1.0, 1.0) for t, p, level in rows], SCHEMAS["river_flow"])
    wh = Warehouse(spark, warehouse)
    publish_clean_river(wh, river((march, "A", 1.0), (april, "A", 2.0)))
    levels = lambda df: sorted((r["ges_name"], r["water_level_m"]) for r in df.collect())
    assert levels(merge_river_batch(wh, river((None, "A", 9.0)))) == [("A", 1.0), ("A", 2.0)]
    merged = merge_river_batch(wh, river((april, "A", 9.0), (april, "B", 3.0), (april, "B", 3.0), (None, "C", 9.0)))
    assert levels(merged) == [("A", 1.0), ("A", 2.0), ("B", 3.0)]
