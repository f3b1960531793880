"""Data-quality jobs: single checks over landed tables, suites, the result log
and the reports built on it, and the gated mart publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.functions.columns import as_of_date
from gridlayers.operators import dq_log, marts, quality
from gridlayers.operators.dq_log import LOG_COLUMNS
from gridlayers.operators.quality import ErrorRateRule, SuiteCheck
from gridlayers.plans.meter import enriched_readings
from gridlayers.session import DEFAULT_AS_OF, ensure_utc
from gridlayers.sources.tables import read_table
from gridlayers.sources.warehouse import Warehouse

DQ_LOG = ("dq_checks", "dq_test_summary")

# Suite run over the landed readings: (column, check, threshold in percent).
READINGS_SUITE = [
    SuiteCheck("humidity", "completeness", 95.0),
    SuiteCheck("device_id", "uniqueness", 100.0),
    SuiteCheck("voltage", "range_check", 100.0, min_value=180.0, max_value=250.0),
    SuiteCheck("energy_kwh", "business_rule", 95.0, rule="energy_kwh > 0"),
    SuiteCheck("timestamp", "freshness", 100.0),
]

# Tolerant checks over the landed readings.
READINGS_ERROR_RATE_RULES = [
    ErrorRateRule("range_check", "voltage < 180 OR voltage > 250"),
    ErrorRateRule("format_check", "raw_data LIKE '{%}'"),
    ErrorRateRule("business_rule", "energy_kwh > 0"),
]

CHECK_COMPLETENESS_SQL = """
SELECT 'completeness_humidity' AS check_name, 'energy_consumption_raw' AS table_name, 'humidity' AS column_name,
       count(*) AS total_rows, count(humidity) AS valid_rows,
       round_even(100.0::DOUBLE * count(humidity) / count(*) * 100, 0) / 100 AS pct,
       CASE WHEN count(humidity)::DOUBLE / count(*) >= 0.95 THEN 'PASS' ELSE 'FAIL' END AS result
FROM energy_consumption_raw
"""

CHECK_UNIQUENESS_SQL = """
SELECT 'uniqueness_device_id' AS check_name, count(*) AS total_rows, count(DISTINCT device_id) AS distinct_values,
       count(*) - count(DISTINCT device_id) AS duplicate_rows,
       round_even(100.0::DOUBLE * count(DISTINCT device_id) / count(*) * 100, 0) / 100 AS pct,
       CASE WHEN count(DISTINCT device_id)::DOUBLE / count(*) >= 0.99 THEN 'PASS' ELSE 'FAIL' END AS result,
       CASE WHEN count(*) = count(DISTINCT device_id) THEN 'PASS' ELSE 'FAIL' END AS strict_result
FROM devices_raw
"""

CHECK_VALUE_RANGE_SQL = """
SELECT 'range_voltage' AS check_name, count(*) AS total_rows,
       CAST(count_if(coalesce(NOT isnan(voltage) AND voltage BETWEEN 180 AND 250, false)) AS BIGINT) AS valid_rows,
       round_even(100.0::DOUBLE * count_if(coalesce(NOT isnan(voltage) AND voltage BETWEEN 180 AND 250, false)) / count(*) * 100, 0)
           / 100 AS pct,
       CASE WHEN count_if(coalesce(NOT isnan(voltage) AND voltage BETWEEN 180 AND 250, false)) = count(*) AND count(*) > 0
            THEN 'PASS' ELSE 'FAIL' END AS result
FROM energy_consumption_raw
"""

CHECK_REFERENTIAL_INTEGRITY_SQL = """
WITH p AS (SELECT DISTINCT device_id FROM devices_raw WHERE device_id IS NOT NULL),
j AS (SELECT r.device_id, p.device_id IS NOT NULL AS found FROM energy_consumption_raw r
      LEFT JOIN p ON r.device_id = p.device_id)
SELECT 'ref_device_id' AS check_name, count(*) AS total_rows, CAST(count_if(coalesce(found, false)) AS BIGINT) AS valid_rows,
       round_even(100.0::DOUBLE * count_if(coalesce(found, false)) / count(*) * 100, 0) / 100 AS pct,
       CASE WHEN count_if(coalesce(found, false))::DOUBLE / count(*) >= 0.99 THEN 'PASS' ELSE 'FAIL' END AS result
FROM j
"""

CHECK_NO_DUPLICATES_SQL = """
WITH k AS (SELECT count(*) AS total_rows,
                  count(DISTINCT (ges_name, "timestamp", river_name)) FILTER (
                      WHERE ges_name IS NOT NULL AND "timestamp" IS NOT NULL AND river_name IS NOT NULL)
                      AS distinct_keys
           FROM river_flow)
SELECT 'no_duplicates_river_key' AS check_name, total_rows, distinct_keys,
       round_even(100.0::DOUBLE * distinct_keys / total_rows * 100, 0) / 100 AS pct,
       CASE WHEN distinct_keys = total_rows THEN 'PASS' ELSE 'FAIL' END AS result
FROM k
"""

CHECK_CONSISTENCY_SQL = """
SELECT 'consistency_market' AS check_name, count(*) AS total_rows,
       CAST(count_if(coalesce(price_eur_mwh >= 0 AND volume_mwh > 0, false)) AS BIGINT) AS valid_rows,
       round_even(100.0::DOUBLE * count_if(coalesce(price_eur_mwh >= 0 AND volume_mwh > 0, false)) / count(*) * 100, 0)
           / 100 AS pct,
       CASE WHEN count_if(coalesce(price_eur_mwh >= 0 AND volume_mwh > 0, false)) = count(*)
            THEN 'PASS' ELSE 'FAIL' END AS result
FROM market_data
"""

DQ_SCORE_SQL = """
SELECT table_name, count(*) AS total_checks, CAST(count_if(coalesce(result = 'PASS', false)) AS BIGINT) AS passed_checks,
       CAST(count_if(coalesce(result = 'FAIL', false)) AS BIGINT) AS failed_checks,
       count_if(coalesce(result = 'PASS', false))::DOUBLE / count(*) AS success_rate,
       round_even(count_if(coalesce(result = 'PASS', false))::DOUBLE / count(*) * 1000, 0) / 1000 AS dq_score,
       CASE WHEN round_even(count_if(coalesce(result = 'PASS', false))::DOUBLE / count(*) * 1000, 0) / 1000 >= 0.95 THEN 'excellent'
            WHEN round_even(count_if(coalesce(result = 'PASS', false))::DOUBLE / count(*) * 1000, 0) / 1000 >= 0.90 THEN 'good'
            WHEN round_even(count_if(coalesce(result = 'PASS', false))::DOUBLE / count(*) * 1000, 0) / 1000 >= 0.80 THEN 'fair'
            WHEN round_even(count_if(coalesce(result = 'PASS', false))::DOUBLE / count(*) * 1000, 0) / 1000 >= 0.70 THEN 'poor'
            ELSE 'critical' END AS dq_rating
FROM dq_test_summary GROUP BY table_name
"""

DQ_STATISTICS_SQL = """
WITH s AS (
  SELECT test_type, count(*) AS total_tests, CAST(count_if(coalesce(result = 'PASS', false)) AS BIGINT) AS passed_tests,
         CAST(count_if(coalesce(result = 'FAIL', false)) AS BIGINT) AS failed_tests,
         round_even(100.0::DOUBLE * count_if(coalesce(result = 'PASS', false)) / count(*) * 100, 0) / 100 AS success_rate
  FROM dq_test_summary
  WHERE table_name = 'dds_energy_consumption' AND test_date >= DATE '2024-09-24'
  GROUP BY test_type)
SELECT CAST(row_number() OVER (ORDER BY success_rate DESC, test_type ASC) AS INTEGER) AS stat_rank, *
FROM s
"""

WEIGHTED_DQ_SCORE_SQL = """
SELECT table_name,
       avg(CASE WHEN test_type = 'completeness' THEN CAST(result = 'PASS' AS DOUBLE) END) AS completeness_rate,
       avg(CASE WHEN test_type = 'business_rule' THEN CAST(result = 'PASS' AS DOUBLE) END) AS business_rule_rate,
       avg(CASE WHEN test_type = 'format_check' THEN CAST(result = 'PASS' AS DOUBLE) END) AS format_rate,
       0.4::DOUBLE * avg(CASE WHEN test_type = 'completeness' THEN CAST(result = 'PASS' AS DOUBLE) END)
       + 0.4::DOUBLE * avg(CASE WHEN test_type = 'business_rule' THEN CAST(result = 'PASS' AS DOUBLE) END)
       + 0.2::DOUBLE * avg(CASE WHEN test_type = 'format_check' THEN CAST(result = 'PASS' AS DOUBLE) END)
           AS weighted_score
FROM dq_test_summary GROUP BY table_name
"""

ROW_DQ_SCORE_SQL = """
SELECT device_id, "timestamp", energy_kwh,
       CASE WHEN energy_kwh IS NOT NULL THEN 1 ELSE 0 END AS has_value,
       CASE WHEN NOT isnan(energy_kwh) AND energy_kwh BETWEEN 0 AND 10000 THEN 1 ELSE 0 END AS value_in_range,
       CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END AS valid_date,
       (CASE WHEN energy_kwh IS NOT NULL THEN 1 ELSE 0 END
        + CASE WHEN NOT isnan(energy_kwh) AND energy_kwh BETWEEN 0 AND 10000 THEN 1 ELSE 0 END
        + CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END)::DOUBLE / 3.0 AS row_dq_score
FROM energy_consumption_raw
"""

DQ_DASHBOARD_SQL = """
WITH w AS (SELECT * FROM dq_test_summary WHERE test_date >= DATE '2024-09-24'),
g AS (
  SELECT 'Overall DQ Statistics' AS metric_type, 'Last 7 Days' AS time_period, count(*) AS t,
         count_if(coalesce(result = 'PASS', false)) AS p, count_if(coalesce(result = 'FAIL', false)) AS f, 1 AS by_rate, 0 AS daily FROM w
  UNION ALL
  SELECT 'Test Type Breakdown', test_type, count(*), count_if(coalesce(result = 'PASS', false)), count_if(coalesce(result = 'FAIL', false)), 1, 0
  FROM w GROUP BY test_type
  UNION ALL
  SELECT 'Table Breakdown', table_name, count(*), count_if(coalesce(result = 'PASS', false)), count_if(coalesce(result = 'FAIL', false)), 0, 0
  FROM w GROUP BY table_name
  UNION ALL
  SELECT 'Daily Trend', strftime(test_date, '%Y-%m-%d'), count(*), count_if(coalesce(result = 'PASS', false)),
         count_if(coalesce(result = 'FAIL', false)), 0, 1
  FROM w GROUP BY test_date)
SELECT metric_type, time_period, t AS total_tests, CAST(p AS BIGINT) AS passed_tests,
       CAST(CASE WHEN daily = 1 THEN t - p ELSE f END AS BIGINT) AS failed_tests,
       round_even(100.0::DOUBLE * p / t * 100, 0) / 100 AS overall_success_rate,
       CASE WHEN by_rate = 1 THEN round_even(100.0::DOUBLE * f / t * 100, 0) / 100
            ELSE 100.0 - round_even(100.0::DOUBLE * p / t * 100, 0) / 100 END AS overall_failure_rate
FROM g
"""


CHECK_ERROR_RATE_SQL = """
WITH a AS (SELECT count(*) AS t,
                  count_if(coalesce(voltage < 180 OR voltage > 250, true)) AS b1,
                  count_if(coalesce((raw_data LIKE '{%}') = false, false)) AS b2,
                  count_if(coalesce((energy_kwh > 0) = false, false)) AS b3
           FROM energy_consumption_raw),
k AS (SELECT 'range_check' AS kind, t, b1 AS b FROM a
      UNION ALL SELECT 'format_check', t, b2 FROM a
      UNION ALL SELECT 'business_rule', t, b3 FROM a)
SELECT kind, t AS total_rows, CAST(b AS BIGINT) AS bad_rows,
       round_even(100.0::DOUBLE * b / t * 100, 0) / 100 AS error_pct,
       CASE WHEN 100.0::DOUBLE * b / t <= 5 THEN 'PASS' ELSE 'FAIL' END AS result
FROM k
"""

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count({c}) AS non_null_count, avg({c}) AS mean_value,
       min({c}) AS min_value, max({c}) AS max_value, stddev_samp({c}) AS stddev_value
FROM energy_consumption_raw"""
    for c in ("energy_kwh", "voltage", "temperature", "humidity"))

DQ_SUITE_RESULTS_SQL = """
WITH a AS (SELECT count(*) AS t, count_if(coalesce(humidity IS NULL, false)) AS f1, count(*) - count(DISTINCT device_id) AS f2,
                  count_if(coalesce(NOT coalesce(NOT isnan(voltage) AND voltage BETWEEN 180 AND 250, false), false)) AS f3,
                  count_if(coalesce(NOT coalesce(energy_kwh > 0, false), false)) AS f4
           FROM energy_consumption_raw),
r AS (SELECT 1 AS i, 'humidity' AS column_name, 'completeness' AS test_type, 95.0::DOUBLE AS threshold,
             t AS total_rows, f1 AS failed_rows FROM a
      UNION ALL SELECT 2, 'device_id', 'uniqueness', 100.0, t, f2 FROM a
      UNION ALL SELECT 3, 'voltage', 'range_check', 100.0, t, f3 FROM a
      UNION ALL SELECT 4, 'energy_kwh', 'business_rule', 95.0, t, f4 FROM a
      UNION ALL SELECT 5, 'timestamp', 'freshness', 100.0, 0, 0 FROM a)
SELECT test_type || '_' || column_name AS test_name, DATE '2024-10-01' AS test_date,
       TIMESTAMPTZ '2024-10-01 00:00:00+00' AS test_time, 'energy_consumption_raw' AS table_name, column_name,
       test_type, threshold, CAST(total_rows AS BIGINT) AS total_rows, CAST(failed_rows AS BIGINT) AS failed_rows,
       CASE WHEN i = 5 THEN NULL
            ELSE round_even(100.0::DOUBLE * (total_rows - failed_rows) / nullif(total_rows, 0) * 100, 0) / 100
       END AS success_pct,
       CASE WHEN i = 5 THEN 'ERROR'
            WHEN 100.0::DOUBLE * (total_rows - failed_rows) / nullif(total_rows, 0) >= threshold THEN 'PASS'
            ELSE 'FAIL' END AS result
FROM r
"""

DQ_RESULTS_APPEND_SQL = f"""
WITH s AS ({DQ_SUITE_RESULTS_SQL})
SELECT * FROM dq_test_summary
UNION ALL
SELECT test_name, test_date, test_time, table_name, column_name, test_type, CAST(threshold AS VARCHAR),
       CAST(success_pct AS VARCHAR), result, 'info', '' FROM s
"""

DQ_ALERTS_SQL = f"""
WITH s AS ({DQ_SCORE_SQL})
SELECT CAST(row_number() OVER (ORDER BY dq_score, table_name) AS INTEGER) AS alert_rank, table_name, dq_score,
       CASE WHEN dq_score < 0.8 THEN 'HIGH' WHEN dq_score < 0.9 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       CASE WHEN dq_score < 0.8 THEN 'Immediate attention required' WHEN dq_score < 0.9 THEN 'Review recommended'
            ELSE 'No action needed' END AS action
FROM s WHERE dq_score < 0.95
"""

DQ_GATE_SQL = """
WITH g AS (
  SELECT table_name,
         CASE WHEN starts_with(table_name, 'ods_') THEN 'ods' WHEN starts_with(table_name, 'dds_') THEN 'dds'
              WHEN starts_with(table_name, 'cdm_') THEN 'marts' ELSE 'raw' END AS layer,
         count_if(coalesce(result = 'FAIL', false))::DOUBLE / count(*) AS failure_rate, 0.1::DOUBLE AS allowed_failure_rate,
         count_if(coalesce(result = 'PASS', false))::DOUBLE / count(*) AS success_rate
  FROM dq_test_summary WHERE test_date = DATE '2024-09-30' GROUP BY table_name),
m AS (SELECT *, CASE layer WHEN 'ods' THEN 0.7 WHEN 'dds' THEN 0.8 WHEN 'marts' THEN 0.9 ELSE 0.0 END::DOUBLE
                AS min_score FROM g)
SELECT *, failure_rate <= allowed_failure_rate AND success_rate >= min_score AS gate_passed FROM m
"""

DQ_TRENDS_SQL = """
WITH w AS (SELECT * FROM dq_test_summary WHERE test_date >= DATE '2024-09-01' AND test_date < DATE '2024-10-01'),
pt AS (SELECT test_date, table_name, test_type,
              round_even(100.0::DOUBLE * count_if(coalesce(result = 'PASS', false)) / count(*) * 100, 0) / 100 AS rate
       FROM w GROUP BY ALL),
pd AS (SELECT test_date, table_name, avg(rate) AS daily_rate FROM pt GROUP BY ALL),
tb AS (SELECT 'table_performance' AS data_type, table_name, avg(daily_rate) AS avg_success_rate,
              min(daily_rate) AS min_success_rate, max(daily_rate) AS max_success_rate,
              stddev_samp(daily_rate) AS volatility, count(*) AS days_checked
       FROM pd GROUP BY table_name),
ct AS (SELECT 'check_type_performance' AS data_type, test_type AS table_name,
              100.0::DOUBLE * count_if(coalesce(result = 'PASS', false)) / count(*) AS r, count(*) AS days_checked
       FROM dq_test_summary WHERE test_date >= DATE '2024-09-24' GROUP BY test_type),
u AS (SELECT * FROM tb
      UNION ALL SELECT data_type, table_name, r, r, r, 0.0, days_checked FROM ct)
SELECT *, CASE WHEN avg_success_rate >= 95 THEN 'excellent' WHEN avg_success_rate >= 90 THEN 'good'
               WHEN avg_success_rate >= 80 THEN 'fair' WHEN avg_success_rate >= 70 THEN 'poor'
               ELSE 'critical' END AS performance_rating
FROM u
"""


def _auto_column_tests_sql(tables) -> str:
    """DuckDB SQL of the name-derived column tests over landed tables."""
    from gridlayers.sources.tables import SCHEMAS as _SCHEMAS

    parts = []
    for table in tables:
        cols = [c.strip().split(" ")[0] for c in _SCHEMAS[table].split(",")]
        for col, test in quality.derive_column_tests(cols):
            q = f'"{col}"'
            if test == "not_null":
                failed = f"(SELECT count(*) FROM {table} WHERE {q} IS NULL)"
            elif test == "unique":
                failed = (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
                          f"WHERE {q} IS NOT NULL GROUP BY {q} HAVING count(*) > 1))")
            elif test == "non_negative":
                num = f"TRY_CAST({q} AS DOUBLE)"
                failed = (f"(SELECT count(*) FROM {table} "
                          f"WHERE NOT coalesce(NOT isnan({num}) AND {num} >= 0, false))")
            else:
                continue
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{test}' AS test, "
                         f"CAST({failed} AS BIGINT) AS failed_rows")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH r AS ({body})\nSELECT *, CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS result "
            "FROM r")


AUTO_COLUMN_TESTS_SQL = _auto_column_tests_sql(("devices_raw", "river_flow", "market_data", "device_registry"))


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "dq_test_summary")


def _readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "energy_consumption_raw")


def check_completeness(spark: SparkSession, source_dir: str, col: str = "humidity",
                       threshold: float = 0.95) -> DataFrame:
    """Completeness of a readings column against a fractional threshold."""
    ensure_utc(spark)
    return quality.check_completeness(_readings(spark, source_dir), col, threshold, "energy_consumption_raw")


def check_uniqueness(spark: SparkSession, source_dir: str, col: str = "device_id",
                     threshold: float = 0.99) -> DataFrame:
    """Uniqueness of a device column (nulls count against it)."""
    ensure_utc(spark)
    return quality.check_uniqueness(read_table(spark, source_dir, "devices_raw"), col, threshold)


def check_value_range(spark: SparkSession, source_dir: str, col: str = "voltage", lo: float = 180.0,
                      hi: float = 250.0) -> DataFrame:
    """Every reading's value must lie in an inclusive range."""
    ensure_utc(spark)
    return quality.check_value_range(_readings(spark, source_dir), col, lo, hi)


def check_referential_integrity(spark: SparkSession, source_dir: str, threshold: float = 0.99) -> DataFrame:
    """Share of readings whose device exists in the device table."""
    ensure_utc(spark)
    return quality.check_referential_integrity(_readings(spark, source_dir), "device_id",
                                               read_table(spark, source_dir, "devices_raw"), "device_id", threshold)


def check_no_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The river feed's composite key must be unique."""
    ensure_utc(spark)
    return quality.check_no_duplicates(read_table(spark, source_dir, "river_flow"),
                                       ["ges_name", "timestamp", "river_name"], name="no_duplicates_river_key")


def check_consistency(spark: SparkSession, source_dir: str,
                      rule: str = "price_eur_mwh >= 0 AND volume_mwh > 0") -> DataFrame:
    """Every market row must satisfy a SQL rule."""
    ensure_utc(spark)
    return quality.check_consistency(read_table(spark, source_dir, "market_data"), rule, "consistency_market")


def check_error_rate(spark: SparkSession, source_dir: str, max_pct: float = 5.0) -> DataFrame:
    """Tolerant range, format and business-rule checks of the readings."""
    ensure_utc(spark)
    return quality.check_error_rate(_readings(spark, source_dir), READINGS_ERROR_RATE_RULES, max_pct)


def profile_columns(spark: SparkSession, source_dir: str,
                    cols=("energy_kwh", "voltage", "temperature", "humidity")) -> DataFrame:
    """Profile of reading measures from one aggregation."""
    ensure_utc(spark)
    return quality.profile_columns(_readings(spark, source_dir), list(cols))


LANDED_FOR_AUTO_TESTS = ("devices_raw", "river_flow", "market_data", "device_registry")


def auto_column_tests(spark: SparkSession, source_dir: str, tables=LANDED_FOR_AUTO_TESTS) -> DataFrame:
    """Name-derived column tests over the landed tables."""
    ensure_utc(spark)
    return quality.auto_column_tests({t: read_table(spark, source_dir, t) for t in tables})


def dq_suite_results(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The readings suite in one scan: one result row per configured check."""
    ensure_utc(spark)
    return quality.run_dq_suite(_readings(spark, source_dir), "energy_consumption_raw", READINGS_SUITE, as_of)


LOG_PARTITION = "test_month"


def _with_log_partition(rows: DataFrame) -> DataFrame:
    return rows.select(*LOG_COLUMNS).withColumn(LOG_PARTITION, F.trunc("test_date", "month"))


def append_dq_results(wh: Warehouse, results: DataFrame) -> DataFrame:
    """Append suite outcomes to the DQ log (one append per suite run);
    returns the log.

    The log is partitioned by month of ``test_date``: a DQ log holds a few
    rows per check and day, so daily folders would hold tiny files, while
    month folders still let date-bounded reports prune.
    """
    rows = _with_log_partition(dq_log.results_to_log_rows(results))
    wh.write(rows, *DQ_LOG, mode="append", partition_by=[LOG_PARTITION])
    return wh.read(*DQ_LOG).select(*LOG_COLUMNS)


def publish_log(wh: Warehouse, landed_log: DataFrame) -> DataFrame:
    """Start the warehouse DQ log from the landed log (month partitions).  A log
    that exists already stays as it is: outcomes are only ever appended."""
    if wh.exists(*DQ_LOG):
        return wh.read(*DQ_LOG).select(*LOG_COLUMNS)
    return wh.write(_with_log_partition(landed_log), *DQ_LOG, partition_by=[LOG_PARTITION],
                    cluster_by=[], sort_by=["test_date", "table_name"]).select(*LOG_COLUMNS)


def dq_results_append(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      warehouse: str | None = None) -> DataFrame:
    """Publish the landed DQ log, run the readings suite and append its
    outcomes; returns the log after the append."""
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    publish_log(wh, _log(spark, source_dir))
    results = quality.run_dq_suite(_readings(spark, source_dir), "energy_consumption_raw", READINGS_SUITE, as_of)
    return append_dq_results(wh, results)


def dq_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table DQ score and rating from the whole log."""
    ensure_utc(spark)
    return dq_log.dq_score(_log(spark, source_dir))


def dq_alerts(spark: SparkSession, source_dir: str, severity_threshold: float = 0.8) -> DataFrame:
    """Tables scoring below 0.95, worst first."""
    ensure_utc(spark)
    return dq_log.dq_alerts(dq_log.dq_score(_log(spark, source_dir)), severity_threshold)


def dq_gate(spark: SparkSession, source_dir: str, env: str = "dev", as_of=DEFAULT_AS_OF,
            raise_on_failure: bool = False) -> DataFrame:
    """Gate each table's latest load (the log rows of the day before
    ``as_of``); optionally raise when a gate fails."""
    ensure_utc(spark)
    latest = _log(spark, source_dir).where(F.col("test_date") == F.date_sub(as_of_date(as_of), 1))
    gate = dq_log.dq_gate(latest, env)
    return dq_log.enforce_gate(gate) if raise_on_failure else gate


def dq_statistics(spark: SparkSession, source_dir: str, table: str = "dds_energy_consumption",
                  days_back: int = 7, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per test type statistics of one table over recent days."""
    ensure_utc(spark)
    return dq_log.dq_statistics(_log(spark, source_dir), table, days_back, as_of)


def dq_trends(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """30-day table trends and 7-day check-type success."""
    ensure_utc(spark)
    return dq_log.dq_trends(_log(spark, source_dir), as_of)


def dq_dashboard(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seven-day DQ dashboard from one scan of the log."""
    ensure_utc(spark)
    return dq_log.dq_dashboard(_log(spark, source_dir), as_of)


def row_dq_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-reading quality flags and their mean."""
    ensure_utc(spark)
    return quality.row_dq_score(_readings(spark, source_dir))


def weighted_dq_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table weighted completeness, business-rule and format score."""
    ensure_utc(spark)
    return dq_log.weighted_dq_score(_log(spark, source_dir))


SUITE_TABLES = ("energy_consumption_raw", "devices_raw", "locations_raw", "river_flow", "market_data")


def dq_suite_run(spark: SparkSession, source_dir: str, env: str = "dev", as_of=DEFAULT_AS_OF,
                 tables=SUITE_TABLES, warehouse: str | None = None) -> DataFrame:
    """Whole DQ run over the landed tables.

    For each table a suite is derived from its column names and evaluated in
    one scan; all outcomes are appended to the DQ log in one write; the log is
    scored; and the run's outcomes gate each table's load.  Returns one row
    per table with its gate decision and its score over the whole log.
    """
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    results = None
    for table in tables:
        df = read_table(spark, source_dir, table)
        part = quality.run_dq_suite(df, table, quality.suite_from_column_tests(df.columns), as_of)
        results = part if results is None else results.unionByName(part)
    results = wh.write(results, "staging", "dq_suite_run_results")
    publish_log(wh, _log(spark, source_dir))
    log = append_dq_results(wh, results)
    scores = dq_log.dq_score(log).select("table_name", "dq_score", "dq_rating")
    gate = dq_log.dq_gate(results, env)
    return gate.join(scores, "table_name", "left")


# Checks of the daily mart before it is published.
DAILY_MART_SUITE = [
    SuiteCheck("device_id", "completeness", 100.0),
    SuiteCheck("date", "completeness", 100.0),
    SuiteCheck("measurements_count", "range_check", 100.0, min_value=1.0),
    SuiteCheck("total_energy_kwh", "range_check", 100.0, min_value=0.0),
    SuiteCheck("avg_power_factor", "range_check", 100.0, min_value=0.5, max_value=1.0),
    SuiteCheck("high_consumption_percent", "range_check", 100.0, min_value=0.0, max_value=100.0),
    SuiteCheck("measurements_count", "business_rule", 100.0,
               rule="high_consumption_count + low_consumption_count <= measurements_count"),
]


def mart_publish_with_gate(spark: SparkSession, source_dir: str, env: str = "dev", as_of=DEFAULT_AS_OF,
                           warehouse: str | None = None) -> DataFrame:
    """Build the daily mart into staging, run its DQ suite, log the outcomes
    and publish the mart only when the marts-layer gate passes.

    Returns one row: the gate decision, whether the mart was published and
    its row count.
    """
    ensure_utc(spark)
    wh = Warehouse(spark, warehouse)
    table = "cdm_energy_consumption_daily"
    staged = wh.write(marts.daily_consumption(enriched_readings(spark, source_dir, as_of)), "staging", table)
    results = quality.run_dq_suite(staged, table, DAILY_MART_SUITE, as_of)
    results = wh.write(results, "staging", f"{table}_dq_results")
    publish_log(wh, _log(spark, source_dir))
    append_dq_results(wh, results)
    gate = dq_log.dq_gate(results, env)
    passed = bool(gate.first()["gate_passed"])
    if passed:
        published = wh.write(staged.withColumn("month_key", F.trunc(F.to_date("date"), "month")),
                             "cdm", table, partition_by=["month_key"], cluster_by=[])
        rows = published.count()
    else:
        rows = staged.count()
    return gate.select("table_name", "layer", "failure_rate", "allowed_failure_rate", "success_rate",
                       "min_score", "gate_passed", F.lit(passed).alias("published"),
                       F.lit(rows).cast("bigint").alias("mart_rows"))
