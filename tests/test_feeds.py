"""Feed decoding, quarantine reasons, API payloads, JSON and CSV round trips."""

from __future__ import annotations

import datetime as dt
import json

from gridlayers.plans.feeds import catalog_csv_load, export_catalog_csv
from gridlayers.sources.tables import SCHEMAS

AS_OF = "2024-10-01 00:00:00"

# Topic records made up for the test: every supported time form, a broken
# record, two objects in one record, quoted and uncastable numbers, missing
# and extra fields, and lines without a usable time.
RECORDS = [
    '{"timestamp": "2024-01-02T03:04:05.678901", "river_name": "R", "ges_name": "G", "water_level_m": 1.5}',
    '{"timestamp": "2024-01-02T03:04:05Z", "river_name": "R", "ges_name": "G", "flow_rate_m3_s": "12.5"}',
    '{"timestamp": "2024-01-02T06:04:05+03:00", "river_name": "R", "ges_name": "G", "power_output_mw": "n/a"}',
    '{"timestamp": "2024-01-02 03:04:05", "river_name": "Кама", "ges_name": "ГЭС", "extra": 1}',
    '{"timestamp": "02/01/2024 03:04", "river_name": "R", "ges_name": "G"}',
    '{"timestamp": 1704164645, "river_name": "R", "ges_name": "G"}',
    '{"timestamp": "2024-01-02T03:04:05", "river_name": "A"}\n{"timestamp": "2024-01-02T03:04:06", "river_name": "B"}\n',
    '{"timestamp": "2024-01-02T03:04:05", "river_name": "R", "ges_na',
    '{"timestamp": "", "river_name": "R"}',
    '{"river_name": "R"}',
    '{"timestamp": "1704164645", "river_name": "R"}',
    '[1, 2]',
]


def _messages(spark, records, topic="energy_data_1min"):
    rows = [(topic, 0, i, dt.datetime(2024, 1, 2), v) for i, v in enumerate(records)]
    return spark.createDataFrame(rows, SCHEMAS["feed_messages"])


def test_catalog_csv_round_trip(spark, tmp_path):
    # Made-up catalogue rows with commas, quotes, Cyrillic text and blanks.
    rows = [(1, "Кленово, север", "North", "Москва", "Europe/Moscow", 55.5, 37.5, 'ул. "Лесная", 5', None, "Russia", 1),
            (2, "B", "South", "C", "UTC", -1.0, 2.0, "  ", "", "Russia", 0)]
    df = spark.createDataFrame(rows, SCHEMAS["location_catalog"])
    path = str(tmp_path / "csv")
    export_catalog_csv(df, path)
    back = {r["location_id"]: r for r in catalog_csv_load(spark, path).collect()}
    assert back[1]["location_name"] == "Кленово, север" and back[1]["address"] == 'ул. "Лесная", 5'
    assert back[2]["address"] == "  " and back[2]["postal_code"] in ("", None)
    assert back[1]["postal_code"] is None and back[2]["is_active"] == 0


def test_market_column_tests(spark):
    from gridlayers.operators import quality

    rows = [(dt.datetime(2024, 1, 1), "A", 5.0, 7.0), (None, " ", -1.0, None), (dt.datetime(2024, 1, 2), None, float("nan"), 100001.0)]
    df = spark.createDataFrame(rows, "timestamp timestamp, trading_zone string, price_eur_mwh double, volume_mwh double")
    got = sorted(r["failed_test"] for r in quality.column_test_failures(df, quality.MARKET_COLUMN_TESTS).collect())
    assert got == ["not_empty_trading_zone", "not_null_timestamp", "not_null_trading_zone", "not_null_volume_mwh",
                   "range_price_eur_mwh", "range_price_eur_mwh", "range_volume_mwh"]
