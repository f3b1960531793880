"""Incremental loads: idempotent inserts, cursor-based appends, keyed
delete+insert, upserts and type-2 history.

Each function is pure: it returns the next state of the target (or the rows to
add) and leaves writing to the caller, so a load can be checked before it is
published.  High-water marks are one-row aggregates collected as scalars and
applied as literal predicates, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlayers.functions.columns import as_of_ts

EPOCH = _dt.datetime(1970, 1, 1)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (``NOT EXISTS``)."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti")


def high_water_mark(target: DataFrame, cursor: str = "updated_at"):
    """``max(cursor)`` of the target, or 1970-01-01 when it has none."""
    hwm = target.agg(F.max(cursor).alias("m")).first()["m"]
    return hwm if hwm is not None else EPOCH


def incremental_append(target: DataFrame, source: DataFrame, cursor: str = "updated_at",
                       lookback: _dt.timedelta | None = None) -> DataFrame:
    """Source rows newer than the target's high-water mark (strictly); rows
    without a cursor never load.  The first run (empty target) loads all.

    ``lookback`` moves the mark back to pick up late rows; use it only with
    keyed loads (:func:`delete_insert`), which replace rows they load again.
    """
    hwm = high_water_mark(target, cursor)
    if lookback is not None and hwm != EPOCH:
        hwm = hwm - lookback
    return source.where(F.col(cursor) > F.lit(hwm))


def delete_insert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  cursor: str = "updated_at", lookback: _dt.timedelta | None = None) -> DataFrame:
    """Next target state of a keyed load: target rows whose key has no newer
    source row, plus every newer source row (newer than the mark minus
    ``lookback`` when given)."""
    new = incremental_append(target, source, cursor, lookback)
    kept = target.join(new.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(new)


def latest_per_key(df: DataFrame, keys: Sequence[str], cursor: str = "updated_at") -> DataFrame:
    """One row per key: the greatest cursor, ties broken by the greatest row.

    A grouped ``max`` of ``struct(cursor, -row)`` keeps whole rows and reduces
    map-side, so a key with many versions never lands whole in one task.
    """
    payload = [c for c in df.columns if c not in keys and c != cursor]
    best = F.max(F.struct(F.col(cursor).alias("_c"),
                          F.struct(*[F.col(c) for c in payload]).alias("_p"))).alias("_b")
    kept = df.where(F.col(cursor).isNotNull()).groupBy(*keys).agg(best)
    cols = [F.col(k) for k in keys] + [F.col("_b._c").alias(cursor)] + [F.col(f"_b._p.{c}").alias(c) for c in payload]
    return kept.select(*cols).select(*df.columns)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], as_of,
           update_cols: Sequence[str] = ("updated_at", "created_at"), cursor: str = "updated_at") -> DataFrame:
    """Next target state of an upsert with a ``loaded_at`` stamp.

    New keys insert the latest source row; a matched key keeps the target row
    except ``update_cols``, taken from the latest source row; both get
    ``loaded_at = as_of``.  Unmatched target rows keep ``loaded_at`` null.
    Both sides hold one row per key before the full outer join, so no key can
    skew the join.
    """
    src = latest_per_key(source, keys, cursor)
    cols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = src.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    joined = t.join(s, list(keys), "full_outer")
    in_t, in_s = F.coalesce(F.col("_in_t"), F.lit(False)), F.coalesce(F.col("_in_s"), F.lit(False))
    out = []
    for c in cols:
        if c in update_cols:
            out.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
    loaded = F.when(in_s, as_of_ts(as_of)).otherwise(F.lit(None).cast("timestamp")).alias("loaded_at")
    return joined.select(*keys, *out, loaded)


def snapshot_scd2(history: DataFrame | None, source: DataFrame, key: str = "id",
                  updated_at: str = "updated_at", payload: Sequence[str] = ()) -> DataFrame:
    """Type-2 history: one version per (key, change time) with validity.

    ``valid_to`` is the key's next greater change time (null for the current
    version).  Versions already in ``history`` are kept; new change times open
    versions and close the previous ones.  The successor is found per (key,
    day) with a window, and across days from a per-(key, day) summary, so a
    key with very many versions is split by day instead of sorted in one task.
    """
    cols = list(payload)
    incoming = source.where(F.col(updated_at).isNotNull()).select(
        key, F.col(updated_at).alias("valid_from"), *cols)
    if history is not None:
        incoming = history.select(key, "valid_from", *cols).unionByName(incoming)
    winner = F.min(F.struct(*[F.col(c) for c in cols])).alias("_w") if cols else None
    grouped = incoming.groupBy(key, "valid_from")
    versions = grouped.agg(winner).select(key, "valid_from", *[F.col(f"_w.{c}").alias(c) for c in cols]) \
        if cols else grouped.agg().select(key, "valid_from")
    versions = versions.withColumn("_day", F.date_trunc("day", "valid_from"))
    within = versions.withColumn(
        "_next", F.lead("valid_from").over(Window.partitionBy(key, "_day").orderBy("valid_from")))
    days = versions.groupBy(key, "_day").agg(F.min("valid_from").alias("_first"))
    days = days.withColumn("_next_day_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")))
    joined = within.join(days.select(key, "_day", "_next_day_first"), [key, "_day"], "inner")
    valid_to = F.coalesce(F.col("_next"), F.col("_next_day_first"))
    return joined.select(key, "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), *cols)
