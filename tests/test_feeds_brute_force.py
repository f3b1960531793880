"""Feed jobs over the landed tables checked against plain-Python decoders."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridlayers.plans import feeds
from gridlayers.sources.tables import read_table

from . import brute_force
from .helpers import assert_same_rows


def _sources(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


def _records(spark, source, topics):
    msgs = read_table(spark, source, "feed_messages").where(f"topic IN ({', '.join(repr(t) for t in topics)})")
    return [(r["topic"], r["partition"], r["offset"], r["value"]) for r in msgs.collect()]


def test_date_format_check_matches_reference(spark, data_dir):
    for source in _sources(data_dir):
        texts = brute_force.time_texts(_records(spark, source, ["energy_data_1min"]))
        valid = 0
        for t in texts:
            if t is None or len(t) < 10 or not (len(t) == 10 or t[10] in " T"):
                continue
            try:
                dt.date.fromisoformat(t[:10])
                valid += t[:4].isdigit() and t[4] == "-" and t[7] == "-"
            except ValueError:
                pass
        row = feeds.river_timestamp_format_check(spark, source).first()
        assert (row["total_rows"], row["valid_rows"]) == (len(texts), valid)


def test_market_api_load_matches_reference(spark, warehouse, data_dir):
    for source in _sources(data_dir):
        responses = [(r["response_id"], r["area"], r["http_status"], r["body"])
                     for r in read_table(spark, source, "market_api_responses").collect()]
        expected = brute_force.market_items(responses, dt.datetime(2024, 10, 1))
        got = feeds.market_api_load(spark, source).select("response_id", "timestamp", "trading_zone",
                                                          "price_eur_mwh", "volume_mwh")
        assert_same_rows(got.collect(), expected)
