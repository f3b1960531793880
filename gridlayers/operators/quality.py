"""Data-quality checks over a table.

Each check returns rows, never raises: a one-row result with the counts, the
share as a percentage (rounded to 2 decimals for display, compared unrounded)
and ``PASS``/``FAIL``.  Checks are single aggregations, so a check costs one
scan; :func:`run_dq_suite` evaluates a whole suite in one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlayers.functions.columns import (
    as_of_date,
    as_of_ts,
    count_where,
    pct_of,
    round_half_even,
)
from gridlayers.functions.timeparse import starts_with_calendar_date
from gridlayers.operators.dedup import duplicate_keys
from gridlayers.operators.joins import join_dimension


def _share_result(valid: Column, total: Column, threshold: float) -> Column:
    """'PASS' when valid / total >= threshold (a fraction), else 'FAIL'."""
    share = F.try_divide(valid.cast("double"), total.cast("double"))
    return F.when(F.coalesce(share >= F.lit(float(threshold)), F.lit(False)), "PASS").otherwise("FAIL")


def _all_result(valid: Column, total: Column, require_rows: bool = False) -> Column:
    cond = valid == total
    if require_rows:
        cond = cond & (total > 0)
    return F.when(cond, "PASS").otherwise("FAIL")


def check_completeness(df: DataFrame, col: str, threshold: float = 0.95, table_name: str = "") -> DataFrame:
    """Share of non-null values (NaN counts as present) must reach ``threshold``."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count(col).alias("valid_rows"))
    return agg.select(
        F.lit(f"completeness_{col}").alias("check_name"), F.lit(table_name).alias("table_name"),
        F.lit(col).alias("column_name"), "total_rows", "valid_rows",
        round_half_even(pct_of(F.col("valid_rows"), F.col("total_rows"))).alias("pct"),
        _share_result(F.col("valid_rows"), F.col("total_rows"), threshold).alias("result"),
    )


def check_uniqueness(df: DataFrame, col: str, threshold: float = 0.99) -> DataFrame:
    """Share of distinct non-null values must reach ``threshold``; nulls count
    against it.  ``strict_result`` passes only with no duplicate row at all."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(col).alias("distinct_values"))
    dup = F.col("total_rows") - F.col("distinct_values")
    return agg.select(
        F.lit(f"uniqueness_{col}").alias("check_name"), "total_rows", "distinct_values",
        dup.alias("duplicate_rows"),
        round_half_even(pct_of(F.col("distinct_values"), F.col("total_rows"))).alias("pct"),
        _share_result(F.col("distinct_values"), F.col("total_rows"), threshold).alias("result"),
        F.when(dup == 0, "PASS").otherwise("FAIL").alias("strict_result"),
    )


def in_range(col: Column, lo: float | None, hi: float | None) -> Column:
    """True for a non-NaN value inside the inclusive range; null stays null."""
    cond = ~F.isnan(col)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col <= F.lit(hi))
    return cond


def check_value_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Every value must lie in ``[lo, hi]``; null and NaN are invalid."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 count_where(in_range(F.col(col), lo, hi)).alias("valid_rows"))
    return _pct_row(agg, f"range_{col}", "valid_rows", require_rows=True)


def _pct_row(agg: DataFrame, name: str, valid: str, require_rows: bool = False) -> DataFrame:
    return agg.select(
        F.lit(name).alias("check_name"), "total_rows", valid,
        round_half_even(pct_of(F.col(valid), F.col("total_rows"))).alias("pct"),
        _all_result(F.col(valid), F.col("total_rows"), require_rows).alias("result"),
    )


def check_date_format(texts: DataFrame, col: str, fmt: str = "yyyy-MM-dd", name: str | None = None) -> DataFrame:
    """Every text value must begin with a real calendar date in ``fmt``,
    followed by nothing, a space or 'T'; null is invalid."""
    agg = texts.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(starts_with_calendar_date(F.col(col), fmt)).alias("valid_rows"))
    return _pct_row(agg, name or f"date_format_{col}", "valid_rows")


def check_referential_integrity(df: DataFrame, fk: str, parent: DataFrame, pk: str,
                                threshold: float = 0.99) -> DataFrame:
    """Share of rows whose key exists in the parent must reach ``threshold``.

    The parent is reduced to distinct keys (a repeated key counts once) and
    joined with a checked broadcast; a null key never matches.
    """
    keys = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias(fk)).distinct() \
        .withColumn("_found", F.lit(True))
    joined = join_dimension(df.select(fk), keys, fk, "left")
    agg = joined.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("_found")).alias("valid_rows"))
    return agg.select(
        F.lit(f"ref_{fk}").alias("check_name"), "total_rows", "valid_rows",
        round_half_even(pct_of(F.col("valid_rows"), F.col("total_rows"))).alias("pct"),
        _share_result(F.col("valid_rows"), F.col("total_rows"), threshold).alias("result"),
    )


def check_no_duplicates(df: DataFrame, cols: Sequence[str], name: str | None = None) -> DataFrame:
    """Distinct composite keys (rows with a null part are skipped) must equal
    the row count."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_distinct(*[F.col(c) for c in cols]).alias("distinct_keys"))
    return _pct_row(agg, name or "no_duplicates_" + "_".join(cols), "distinct_keys")


def check_consistency(df: DataFrame, rule: str, name: str = "consistency") -> DataFrame:
    """Every row must satisfy the SQL predicate ``rule``; null is invalid."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), count_where(F.expr(rule)).alias("valid_rows"))
    return _pct_row(agg, name, "valid_rows")


@dataclass(frozen=True)
class ErrorRateRule:
    """A tolerant check.  ``range_check`` predicates mark bad rows (null is
    bad); other kinds mark good rows (bad = false, null is neither)."""

    kind: str
    predicate: str


def check_error_rate(df: DataFrame, rules: Sequence[ErrorRateRule], max_pct: float = 5.0) -> DataFrame:
    """Error share of each rule must not exceed ``max_pct`` percent; all rules
    are counted in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, r in enumerate(rules):
        pred = F.expr(r.predicate)
        bad = F.coalesce(pred, F.lit(True)) if r.kind == "range_check" else (pred == F.lit(False))
        aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"_bad{i}"))
    agg = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(r.kind).alias("kind"), F.col(f"_bad{i}").alias("bad_rows"))
        for i, r in enumerate(rules)
    ])
    exploded = agg.select("total_rows", F.inline(rows))
    pct = pct_of(F.col("bad_rows"), F.col("total_rows"))
    return exploded.select(
        "kind", "total_rows", "bad_rows", round_half_even(pct).alias("error_pct"),
        F.when(F.coalesce(pct <= F.lit(float(max_pct)), F.lit(False)), "PASS").otherwise("FAIL").alias("result"),
    )


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and, per column, non-null count, mean, min, max and sample
    standard deviation, from one aggregation unpivoted into rows."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}"), F.stddev_samp(x).alias(f"sd{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null_count"),
                 F.col(f"mean{i}").alias("mean_value"), F.col(f"min{i}").alias("min_value"),
                 F.col(f"max{i}").alias("max_value"), F.col(f"sd{i}").alias("stddev_value"))
        for i, c in enumerate(cols)
    ])
    return agg.select("row_count", F.inline(rows)).select(
        "column_name", "row_count", "non_null_count", "mean_value", "min_value", "max_value", "stddev_value")


# Column tests of the clean river table: not-null, not-empty and ranges.
RIVER_NOT_NULL = ["timestamp", "river_name", "ges_name", "water_level_m", "flow_rate_m3_s", "power_output_mw"]
RIVER_NOT_EMPTY = ["ges_name", "river_name"]
RIVER_RANGES = {"water_level_m": (0.0, 1000.0), "flow_rate_m3_s": (0.0, 10000.0),
                "power_output_mw": (0.0, 10000.0)}


@dataclass(frozen=True)
class ColumnTests:
    """Column tests for :func:`column_test_failures`."""

    not_null: Sequence[str] = ()
    not_empty: Sequence[str] = ()
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    unique_key: Sequence[str] = ()
    predicates: Mapping[str, str] = field(default_factory=dict)


RIVER_COLUMN_TESTS = ColumnTests(RIVER_NOT_NULL, RIVER_NOT_EMPTY, RIVER_RANGES,
                                 ("ges_name", "timestamp", "river_name"))

MARKET_COLUMN_TESTS = ColumnTests(
    ("timestamp", "trading_zone", "price_eur_mwh", "volume_mwh"), ("trading_zone",),
    {"price_eur_mwh": (0.0, 10_000.0), "volume_mwh": (0.0, 100_000.0)})


def column_test_failures(df: DataFrame, tests: ColumnTests) -> DataFrame:
    """One row per (offending row, failed test) with the row's columns.

    Row-level tests become an array of failed test names per row, exploded;
    ``unique_key`` tags rows of keys seen more than once (found by a grouped
    count joined back, so no key is gathered whole in one task).  Range tests
    pass nulls and fail NaN; free predicates fail when not true.
    """
    c = F.col
    checks = []
    for col in tests.not_null:
        checks.append(F.when(c(col).isNull(), F.lit(f"not_null_{col}")))
    for col in tests.not_empty:
        checks.append(F.when(F.trim(c(col)) == "", F.lit(f"not_empty_{col}")))
    for col, (lo, hi) in tests.ranges.items():
        checks.append(F.when(c(col).isNotNull() & ~in_range(c(col), lo, hi), F.lit(f"range_{col}")))
    for name, pred in tests.predicates.items():
        checks.append(F.when(~F.coalesce(F.expr(pred), F.lit(False)), F.lit(name)))
    cols = list(df.columns)
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")
    row_level = df.select(F.explode(failed).alias("failed_test"), *cols)
    if tests.unique_key:
        keys = list(tests.unique_key)
        dups = duplicate_keys(df, keys).select(*keys)
        uniq = df.join(dups, keys, "left_semi").select(F.lit("unique_key").alias("failed_test"), *cols)
        row_level = row_level.unionByName(uniq)
    return row_level


# Name-derived column tests: (name test, tests) in order; first match wins.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
URL_PATTERN = r"^(https?|ftp)://[^\s/$.?#].[^\s]*$"


def derive_column_tests(columns: Sequence[str]) -> list[tuple[str, str]]:
    """(column, test) pairs derived from column names.

    On the lower-cased name, first match wins: ``id`` or ``*_id`` is not null,
    and unique when it is the table's first column (other ids are foreign
    keys); names containing ``amount``, ``price`` or ``value`` are not null and
    non-negative; ``email`` and ``url``/``link`` are not null and well formed;
    anything else is not null.
    """
    out = []
    for i, col in enumerate(columns):
        name = col.lower()
        out.append((col, "not_null"))
        if name == "id" or name.endswith("_id"):
            if i == 0:
                out.append((col, "unique"))
        elif any(w in name for w in ("amount", "price", "value")):
            out.append((col, "non_negative"))
        elif name == "email":
            out.append((col, "email_format"))
        elif name in ("url", "link"):
            out.append((col, "url_format"))
    return out


def auto_column_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run name-derived column tests over every table (one aggregation per
    table, plus one grouped count per unique column); one row per (table,
    column, test) with the failing row count."""
    parts = []
    for table, df in tables.items():
        tests = derive_column_tests(df.columns)
        aggs, entries = [], []
        for i, (col, test) in enumerate(tests):
            x = F.col(col)
            if test == "not_null":
                bad = x.isNull()
            elif test == "non_negative":
                num = x.try_cast("double")
                bad = ~F.coalesce(~F.isnan(num) & (num >= 0), F.lit(False))
            elif test == "email_format":
                bad = ~F.coalesce(x.rlike(EMAIL_PATTERN), F.lit(False))
            elif test == "url_format":
                bad = ~F.coalesce(x.rlike(URL_PATTERN), F.lit(False))
            else:
                continue
            aggs.append(F.count_if(bad).alias(f"_t{i}"))
            entries.append(F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                    F.lit(test).alias("test"), F.col(f"_t{i}").cast("bigint").alias("failed_rows")))
        part = df.agg(*aggs).select(F.inline(F.array(*entries)))
        for col, test in tests:
            if test == "unique":
                repeated = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                            .where(F.col("n") > 1).agg(F.sum("n").alias("failed_rows")))
                part = part.unionByName(repeated.select(
                    F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit("unique").alias("test"),
                    F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows")))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("result", F.when(F.col("failed_rows") == 0, "PASS").otherwise("FAIL"))


@dataclass(frozen=True)
class SuiteCheck:
    """One entry of a DQ suite: a column, a check type and a threshold in
    percent.  ``min_value``/``max_value`` serve ``range_check``; ``rule`` is
    the SQL predicate of ``business_rule``."""

    column: str
    check_type: str
    threshold: float = 100.0
    min_value: float | None = None
    max_value: float | None = None
    rule: str | None = None


SUITE_RESULT_COLUMNS = ["test_name", "test_date", "test_time", "table_name", "column_name", "test_type",
                        "threshold", "total_rows", "failed_rows", "success_pct", "result"]


def _failed_expr(chk: SuiteCheck) -> Column | None:
    x = F.col(chk.column)
    if chk.check_type == "completeness":
        return F.count_if(x.isNull())
    if chk.check_type == "uniqueness":
        return F.count(F.lit(1)) - F.count_distinct(x)
    if chk.check_type == "range_check":
        return F.count_if(~F.coalesce(in_range(x, chk.min_value, chk.max_value), F.lit(False)))
    if chk.check_type == "business_rule":
        return F.count_if(~F.coalesce(F.expr(chk.rule), F.lit(False)))
    return None


def run_dq_suite(df: DataFrame, table: str, config: Sequence[SuiteCheck], as_of) -> DataFrame:
    """Evaluate a whole suite in one aggregation and unpivot it to one row per
    check.  An unknown check type gives ``ERROR`` with zero counts."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, chk in enumerate(config):
        expr = _failed_expr(chk)
        if expr is not None:
            aggs.append(expr.cast("bigint").alias(f"_f{i}"))
    agg = df.agg(*aggs)
    entries = []
    for i, chk in enumerate(config):
        known = _failed_expr(chk) is not None
        total = F.col("_total") if known else F.lit(0).cast("bigint")
        failed = F.col(f"_f{i}") if known else F.lit(0).cast("bigint")
        pct = pct_of(total - failed, total) if known else F.lit(None).cast("double")
        result = (F.when(F.coalesce(pct >= F.lit(float(chk.threshold)), F.lit(False)), "PASS").otherwise("FAIL")
                  if known else F.lit("ERROR"))
        entries.append(F.struct(
            F.lit(f"{chk.check_type}_{chk.column}").alias("test_name"),
            F.lit(chk.column).alias("column_name"), F.lit(chk.check_type).alias("test_type"),
            F.lit(float(chk.threshold)).alias("threshold"), total.alias("total_rows"),
            failed.alias("failed_rows"), round_half_even(pct).alias("success_pct"), result.alias("result"),
        ))
    rows = agg.select(F.inline(F.array(*entries)))
    return rows.select(
        "test_name", as_of_date(as_of).alias("test_date"), as_of_ts(as_of).alias("test_time"),
        F.lit(table).alias("table_name"), "column_name", "test_type", "threshold", "total_rows",
        "failed_rows", "success_pct", "result",
    )


def suite_from_column_tests(columns: Sequence[str]) -> list[SuiteCheck]:
    """A suite derived from column names: completeness for every column,
    uniqueness for the leading id and non-negativity for amounts and prices."""
    out = []
    for col, test in derive_column_tests(columns):
        if test == "not_null":
            out.append(SuiteCheck(col, "completeness", 95.0))
        elif test == "unique":
            out.append(SuiteCheck(col, "uniqueness", 100.0))
        elif test == "non_negative":
            out.append(SuiteCheck(col, "range_check", 95.0, min_value=0.0))
    return out


def row_dq_score(df: DataFrame, value_col: str = "energy_kwh", ts_col: str = "timestamp",
                 lo: float = 0.0, hi: float = 10000.0) -> DataFrame:
    """Per-row flags: value present, value in ``[lo, hi]``, time present; and
    their mean."""
    v = F.col(value_col)
    has_value = F.when(v.isNotNull(), 1).otherwise(0)
    value_in_range = F.when(F.coalesce(in_range(v, lo, hi), F.lit(False)), 1).otherwise(0)
    valid_date = F.when(F.col(ts_col).isNotNull(), 1).otherwise(0)
    return df.select(
        "device_id", ts_col, value_col,
        has_value.alias("has_value"), value_in_range.alias("value_in_range"), valid_date.alias("valid_date"),
    ).withColumn("row_dq_score",
                 (F.col("has_value") + F.col("value_in_range") + F.col("valid_date")).cast("double") / F.lit(3.0))


# Range rules of the clean river feed: (test name, column, min, max).
RIVER_RANGE_RULES = [
    ("water_level_range", "water_level_m", 0.0, 1000.0),
    ("flow_rate_range", "flow_rate_m3_s", 0.0, 10000.0),
    ("power_output_range", "power_output_mw", 0.0, 10000.0),
]


def range_violation_counts(df: DataFrame, rules=RIVER_RANGE_RULES) -> DataFrame:
    """One ``(test_name, failed_records)`` row per range rule, from one
    aggregation; null, NaN and out-of-range values fail."""
    aggs = [F.count_if(~F.coalesce(in_range(F.col(col), lo, hi), F.lit(False))).alias(f"_r{i}")
            for i, (_, col, lo, hi) in enumerate(rules)]
    entries = [F.struct(F.lit(name).alias("test_name"), F.col(f"_r{i}").cast("bigint").alias("failed_records"))
               for i, (name, _, _, _) in enumerate(rules)]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
