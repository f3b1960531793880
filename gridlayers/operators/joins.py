"""Joins against dimension tables with a checked broadcast.

A dimension is broadcast only after counting it against a row bound; the count
stops early (``limit(bound + 1)``), so checking a huge dimension costs little.
Above the bound the join is a shuffle join that deals the rows of frequent keys
over many tasks.  :func:`asof_join` finds the newest row at or before a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000
#: A key may bring this part of all rows into one task: one thousandth.
KEY_PIECES = 1_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def fits_broadcast_all(dfs: Sequence[DataFrame], max_rows: Sequence[int]) -> list[bool]:
    """Size checks of several dimensions in one Spark job: ``dfs[i]`` fits
    when it has at most ``max_rows[i]`` rows."""
    parts = [df.limit(bound + 1).select(F.lit(i).alias("_i")) for i, (df, bound) in enumerate(zip(dfs, max_rows))]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    counts = {r["_i"]: r["n"] for r in union.groupBy("_i").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [counts.get(i, 0) <= bound for i, bound in enumerate(max_rows)]


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """Join a fact to a dimension, broadcasting the dimension when it is small.

    ``small`` passes a size check already made (see
    :func:`fits_broadcast_all`); otherwise the dimension is counted here.
    """
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        if small is None:
            small = fits_broadcast(dim, max_broadcast_rows)
        if small:
            return fact.join(F.broadcast(dim), keys, how)
        if how in ("inner", "left", "left_anti"):
            return join_spreading_frequent_keys(fact, dim, keys, how)
    return fact.join(dim, keys, how)


def join_spreading_frequent_keys(
    fact: DataFrame,
    dim: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    pieces: int = KEY_PIECES,
) -> DataFrame:
    """Shuffle join in which no key brings more than about ``1 / pieces`` of all
    fact rows into one task.

    A key with more rows than that is split into parts of that size by a hash of
    the columns ``spread_by`` (all columns of the fact by default), and its rows
    of ``dim`` are repeated for each part.  Fewer than ``pieces`` keys can be so
    frequent, which bounds both the broadcast list of them and the repeated
    rows.  Rows with a null key match nothing and are spread as well.  ``how``
    is ``inner``, ``left`` or ``left_anti``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    total = fact.groupBy().count()
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    frequent = F.broadcast(
        counts.withColumn("_parts", F.ceil(F.col("_rows") * pieces / total.scalar()).cast("int"))
        .where("_parts > 1").drop("_rows"))
    no_key = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    parts = F.coalesce("_parts", F.when(no_key, pieces).otherwise(1))
    spread = F.pmod(F.xxhash64(*(spread_by or fact.columns)), parts).cast("int")
    left = fact.join(frequent, keys, "left").withColumn("_part", spread).drop("_parts")
    right = dim.join(frequent, keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    return left.join(right, [*keys, "_part"], how).drop("_part")


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
              stretch: int = 3600) -> DataFrame:
    """Adds to each left row the newest row of ``right`` at or before its time.

    ``right`` has one row for each combination of ``keys`` and ``right_time``; its
    columns other than ``keys`` are added, null where nothing is old enough or the
    left row has no time or key.  Left rows are never dropped or repeated.

    Both sides are dealt by keys and stretches of ``stretch`` seconds and sorted
    together there, so a key with very many rows is split by time.  What is in
    force when a stretch begins comes from a summary with a row for each key and
    stretch.
    """
    keys, added = list(keys), [c for c in right.columns if c not in keys]

    def number(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(stretch * 1_000_000))

    # Rows without a time match nothing; they are dealt over numbers of their own.
    no_time = -1 - F.pmod(F.xxhash64(*left.columns), F.lit(KEY_PIECES))
    rows = left.select(*keys, F.coalesce(number(left_time), no_time).alias("_stretch"), F.col(left_time).alias("_time"),
                       F.struct(*left.columns).alias("_left"))
    known = right.dropna(subset=[*keys, right_time])
    known = known.select(*keys, number(right_time).alias("_stretch"), F.col(right_time).alias("_time"), F.struct(*added).alias("_right"))

    so_far = Window.partitionBy(*keys, "_stretch").orderBy("_time", F.col("_left").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.unionByName(known, allowMissingColumns=True).withColumn(
        "_found", F.last("_right", ignorenulls=True).over(so_far)).where(F.col("_left").isNotNull())

    newest = known.groupBy(*keys, "_stretch").agg(F.max_by("_right", "_time").alias("_newest"))
    stretches = rows.select(*keys, "_stretch").distinct().unionByName(newest, allowMissingColumns=True)
    stretches = stretches.groupBy(*keys, "_stretch").agg(F.first("_newest", ignorenulls=True).alias("_newest"))
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select(*keys, "_stretch", F.last("_newest", ignorenulls=True).over(before).alias("_earlier"))
    match = F.when(F.col("_time").isNotNull(), F.coalesce("_found", "_earlier"))
    return within.join(carried.where(F.col("_earlier").isNotNull()), [*keys, "_stretch"], "left").select(
        "_left.*", match.alias("_match")).select(*left.columns, "_match.*")
