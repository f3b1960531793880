"""Meter outages and rejected readings against plain Python and the layers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from gridlayers.operators.reading_losses import reading_gaps
from gridlayers.plans import meter
from gridlayers.sources.tables import SCHEMAS, read_table

AS_OF = dt.datetime(2024, 10, 1)


@pytest.mark.parametrize("limit", [24, 1.5])
def test_gaps_equal_a_walk_over_sorted_times(spark, limit):
    rng = random.Random(5)
    start = dt.datetime(2024, 9, 1)
    rows = [(rng.randint(1, 6), start + dt.timedelta(minutes=15 * rng.randint(0, 2900))) for _ in range(300)]
    # Exactly the limit, a hair more, repeats, missing keys and a later reading.
    edge = dt.timedelta(hours=limit)
    rows += [(7, AS_OF - edge), (8, AS_OF - edge - dt.timedelta(microseconds=1)), (9, start), (9, start + edge), (9, start)]
    rows += [(None, start), (10, None), (11, AS_OF + edge)]
    times = defaultdict(set)
    for device, t in rows:
        if device is not None and t is not None and t <= AS_OF:
            times[device].add(t)
    expected = set()
    for device, found in times.items():
        found = sorted(found)
        expected |= {(device, a, b, False) for a, b in zip(found, found[1:]) if b - a > edge}
        if AS_OF - found[-1] > edge:
            expected.add((device, found[-1], None, True))
    got = reading_gaps(spark.createDataFrame(rows, "device_id long, timestamp timestamp"), "2024-10-01 00:00:00", limit).collect()
    assert len(got) == len(expected)
    assert {(r["device_id"], r["gap_start"], r["gap_end"], r["is_open"]) for r in got} == expected
    for r in got:
        assert r["gap_hours"] == pytest.approx(((r["gap_end"] or AS_OF) - r["gap_start"]).total_seconds() / 3600)


def test_rejected_and_enriched_readings_are_all_landed_ones(spark, sf_small, warehouse):
    columns = ["device_id", "location_id", "timestamp", "energy_kwh", "voltage", "current_amp"]
    rows = lambda df: Counter(repr(tuple(r)) for r in df.select(*columns).collect())
    rejected = meter.rejected_readings_quarantine(spark, sf_small)
    landed, lost = rows(read_table(spark, sf_small, "energy_consumption_raw")), rows(rejected)
    enriched = rows(meter.dds_readings_build(spark, sf_small))
    assert not lost - landed
    # Repeated dimension rows multiply enriched readings, so only their kinds compare.
    assert set(landed - lost) == set(enriched)
    reasons = {(r["layer"], tuple(r["reasons"])) for r in rejected.select("layer", "reasons").distinct().collect()}
    assert all(found and list(found) == sorted(set(found)) for _, found in reasons)
    assert {found for layer, found in reasons if layer == "dds"} <= {("device",), ("location",), ("device", "location")}


def test_every_broken_rule_is_named(spark, warehouse, tmp_path):
    t, nan = dt.datetime(2024, 5, 1), float("nan")
    tables = {
        "energy_consumption_raw": [
            (1, 1, t, 5.0, 220.0, 5.0, 0.9, 20.0, 50.0, None),
            (None, 1, None, nan, 300.0, 0.0, 0.4, -999.0, 120.0, "{}"),
            (2, 9, t, 5.0, 220.0, 5.0, 0.9, 20.0, 50.0, "{}"),
            (1, 1, t, 5.0, None, 5.0, 0.9, 20.0, 50.0, "{}"),
        ],
        "devices_raw": [(i, "d", "meter", 1, "m", "x", t.date(), None, s, "{}") for i, s in ((1, "active"), (2, "error"))],
        "locations_raw": [(1, "l", "North", "c", "a", 1.0, 1.0, "UTC", "Russia", "{}")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    got = meter.rejected_readings_quarantine(spark, f"{tmp_path}/in").collect()
    assert sorted((r["layer"], r["reasons"]) for r in got) == [
        ("dds", ["device", "location"]),
        ("ods", ["current_amp", "device_id", "energy_kwh", "humidity", "power_factor", "temperature", "timestamp", "voltage"]),
        ("ods", ["voltage"]),
    ]
