"""Reports over a hand-built DQ result log, including ERROR and odd results."""

from __future__ import annotations

import datetime as dt

import pytest
from gridlayers.sources.tables import SCHEMAS

AS_OF = "2024-10-01 00:00:00"


def _log(spark, rows):
    full = [(f"{t}_{c}", d, dt.datetime.combine(d, dt.time(6)), table, c, t, "95", "90", res, "info", "")
            for table, c, t, d, res in rows]
    return spark.createDataFrame(full, SCHEMAS["dq_test_summary"])


D = dt.date


def test_log_is_only_appended_to(spark, warehouse, sf_small):
    from gridlayers.plans import quality

    first = quality.dq_results_append(spark, sf_small).count()
    added = len(quality.READINGS_SUITE)
    assert quality.dq_results_append(spark, sf_small).count() == first + added
