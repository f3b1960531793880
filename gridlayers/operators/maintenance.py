"""Upkeep of stored, partitioned Parquet tables: deletes, updates, schema
changes, retention, compaction, backups and restores.

Plain Parquet has no row-level DELETE or UPDATE, so changes are computed per
partition: only partitions holding affected rows are read, the new contents
are staged in a separate folder, and the staged partitions are swapped in with
dynamic partition overwrite.  Untouched partitions keep their files.  Partitions
that end up empty or expire leave the table through its metadata, so upkeep works
on tables of any age and deletes no folder.  The swap is not atomic across
partitions, so a single writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlayers.operators.incremental import snapshot_scd2
from gridlayers.sources.warehouse import Warehouse, list_data_files, partition_name


def store_table(wh: Warehouse, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = ()) -> DataFrame:
    """Write a table in the layout that upkeep expects."""
    return wh.write(df, layer, name, partition_by=partition_by, sort_by=sort_by,
                    cluster_by=[] if partition_by else None)


def _affected_values(rows: DataFrame, partition_col: str) -> list:
    """Distinct partition values of some rows (one per partition: a summary)."""
    return [r[0] for r in rows.select(partition_col).distinct().collect()]


def _swap_partitions(wh: Warehouse, layer: str, name: str, new_rows: DataFrame, partition_col: str,
                     affected: list, sort_by: Sequence[str] = ()) -> DataFrame:
    """Stage new contents of the affected partitions, overwrite them, and drop
    affected partitions that end up empty."""
    stage = wh.write(new_rows, "staging", f"{name}__swap", partition_by=[partition_col],
                     sort_by=sort_by, cluster_by=[])
    wh.write(stage, layer, name, partition_by=[partition_col], sort_by=sort_by, cluster_by=[], dynamic=True)
    emptied = set(affected) - set(_affected_values(stage, partition_col))
    if emptied:
        wh.drop_partitions(layer, name, emptied)
    return wh.read(layer, name)


def _in_partitions(df: DataFrame, partition_col: str, values: list) -> Column:
    non_null = [v for v in values if v is not None]
    cond = F.col(partition_col).isin(*non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(partition_col).isNull()
    return cond


def delete_where(wh: Warehouse, layer: str, name: str, predicate: str, partition_col: str) -> DataFrame:
    """Remove rows where ``predicate`` is true (a null outcome keeps the row);
    only partitions holding deleted rows are rewritten."""
    table = wh.read(layer, name)
    pred = F.coalesce(F.expr(predicate), F.lit(False))
    affected = _affected_values(table.where(pred), partition_col)
    if not affected:
        return table
    remaining = table.where(_in_partitions(table, partition_col, affected) & ~pred)
    return _swap_partitions(wh, layer, name, remaining, partition_col, affected)


def update_where(wh: Warehouse, layer: str, name: str, assignments: Mapping[str, str], predicate: str,
                 partition_col: str, partition_expr: Column | None = None) -> DataFrame:
    """Apply ``assignments`` (column -> SQL expression) to rows where
    ``predicate`` is true.  All assignments read the old row.  When
    ``partition_expr`` derives the partition from the row, a changed row may
    move partition; both its old and new partitions are rewritten."""
    table = wh.read(layer, name)
    pred = F.coalesce(F.expr(predicate), F.lit(False))
    updates = {c: F.when(pred, F.expr(e)).otherwise(F.col(c)) for c, e in assignments.items()}
    old_parts = _affected_values(table.where(pred), partition_col)
    if not old_parts:
        return table
    moved = table.where(pred).withColumns(updates)
    if partition_expr is not None:
        moved = moved.withColumn(partition_col, partition_expr)
    affected = sorted(set(old_parts) | set(_affected_values(moved, partition_col)), key=lambda v: (v is None, str(v)))
    source_rows = table.where(_in_partitions(table, partition_col, affected)).withColumns(updates)
    if partition_expr is not None:
        source_rows = source_rows.withColumn(partition_col, partition_expr)
    return _swap_partitions(wh, layer, name, source_rows.select(*table.columns), partition_col, affected)


def replace_partitions(wh: Warehouse, layer: str, name: str, source: DataFrame, partition_col: str,
                       merge_key: str | None = None, covered: Sequence | None = None) -> DataFrame:
    """Replace whole partitions of a stored table with the source's rows.

    Every partition holding a source row is replaced by exactly the source
    rows of that partition; other partitions keep their files.  ``covered`` names
    the partitions that the source speaks for: those without a source row are
    dropped.  With ``merge_key``, only partitions with a source row at or after the
    table's greatest ``merge_key`` are replaced (a late-arriving window), each by
    all its source rows.
    """
    rows = source
    if merge_key is not None:
        bound = wh.read(layer, name).agg(F.max(merge_key)).first()[0]
        if bound is not None:
            recent = _affected_values(rows.where(F.col(merge_key) >= F.lit(bound)), partition_col)
            rows = rows.where(_in_partitions(rows, partition_col, recent))
    staged = wh.write(rows, "staging", f"{name}__replace", partition_by=[partition_col], cluster_by=[])
    replaced = wh.write(staged, layer, name, partition_by=[partition_col], cluster_by=[], dynamic=True)
    emptied = set(covered or ()) - set(_affected_values(staged, partition_col))
    if emptied:
        wh.drop_partitions(layer, name, emptied)
        replaced = wh.read(layer, name)
    return replaced


#: Parts of a history table, by a hash of the key.
HISTORY_PARTS = 64
HISTORY_PART = "key_part"


def merge_history(wh: Warehouse, layer: str, name: str, source: DataFrame, key: str, updated_at: str = "updated_at",
                  payload: Sequence[str] = (), parts: int = HISTORY_PARTS) -> DataFrame:
    """Add the changes in ``source`` to a stored type-2 history.

    The table is stored in ``parts`` folders by a hash of the key.  Change times
    that it has already are left out; only folders with new ones are rewritten,
    and in them only the versions of changed keys are computed again.  A source
    without news changes no file.  Returns the history.
    """
    def in_parts(df: DataFrame) -> DataFrame:
        return df.withColumn(HISTORY_PART, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))

    changes = in_parts(source.where(F.col(updated_at).isNotNull()).select(key, updated_at, *payload))
    if not wh.exists(layer, name):
        history = in_parts(snapshot_scd2(None, changes, key, updated_at, payload))
        return wh.write(history, layer, name, partition_by=[HISTORY_PART], cluster_by=[], sort_by=[key, "valid_from"]).drop(HISTORY_PART)
    stored = wh.read(layer, name)
    known = stored.where(_in_partitions(stored, HISTORY_PART, _affected_values(changes, HISTORY_PART)))
    known = known.select(key, F.col("valid_from").alias(updated_at))
    new = wh.write(changes.join(known, [key, updated_at], "left_anti"), "staging", f"{name}__changes")
    touched = _affected_values(new, HISTORY_PART)
    if touched:
        current = stored.where(_in_partitions(stored, HISTORY_PART, touched))
        changed = new.select(key).distinct()
        versions = in_parts(snapshot_scd2(current.join(changed, key, "left_semi"), new, key, updated_at, payload))
        merged = current.join(changed, key, "left_anti").unionByName(versions.select(*current.columns))
        _swap_partitions(wh, layer, name, merged, HISTORY_PART, touched, [key, "valid_from"])
    return wh.read(layer, name).drop(HISTORY_PART)


def evolve_schema(df: DataFrame, add: Sequence[tuple[str, str, str | None]] = (),
                  drop: Sequence[str] = (), retype: Mapping[str, str] | None = None) -> DataFrame:
    """New column layout over existing rows: ``add`` holds (name, type, after
    column or None for the end) with nulls on existing rows; ``drop`` removes
    columns; ``retype`` casts columns (decimals round half away from zero,
    NaN and values out of range become null)."""
    retype = dict(retype or {})
    cols: list[tuple[str, Column]] = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        expr = F.col(f.name)
        if f.name in retype:
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                expr = F.when(F.isnan(expr), F.lit(None)).otherwise(expr)
            expr = expr.try_cast(retype[f.name])
        cols.append((f.name, expr.alias(f.name)))
    for name, dtype, after in add:
        new = (name, F.lit(None).cast(dtype).alias(name))
        names = [n for n, _ in cols]
        if after is not None and after in names:
            cols.insert(names.index(after) + 1, new)
        else:
            cols.append(new)
    return df.select(*[c for _, c in cols])


def month_end(month_value: str) -> _dt.date:
    """Last day of a 'yyyy-MM' month."""
    y, m = int(month_value[:4]), int(month_value[5:7])
    nxt = _dt.date(y + (m == 12), 1 if m == 12 else m + 1, 1)
    return nxt - _dt.timedelta(days=1)


def expired_months(months: Sequence[str], days_to_keep: int, as_of) -> list[str]:
    """Monthly partitions ('yyyy-MM') whose last day is before the cutoff."""
    stamp = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    cutoff = (stamp - _dt.timedelta(days=days_to_keep)).date()
    return [m for m in months if m and m[:1].isdigit() and month_end(m) < cutoff]


def apply_retention(wh: Warehouse, layer: str, name: str, partition_col: str = "partition_value",
                    days_to_keep: int = 90, as_of=None) -> DataFrame:
    """Drop every monthly partition that ends before ``as_of - days_to_keep``
    days.  Kept partitions (and the null-time partition) are not rewritten."""
    months = wh.list_partition_values(layer, name, partition_col)
    expired = expired_months(months, days_to_keep, as_of)
    if expired:
        wh.drop_partitions(layer, name, expired)
    return wh.read(layer, name)


TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_plan(wh: Warehouse, layer: str, name: str, partition_col: str, partitions: Sequence[str],
              target_file_bytes: int = TARGET_FILE_BYTES) -> dict[str, tuple[int, int]]:
    """Files that each partition has, and files that its bytes need.

    Only the folders of these partitions are listed.
    """
    plan = {}
    for value in partitions:
        sizes = [size for _, size in list_data_files(wh.spark, f"{wh.path(layer, name)}/{partition_col}={value}")]
        plan[value] = (len(sizes), max(1, -(-sum(sizes) // target_file_bytes)))
    return plan


def compact_table(wh: Warehouse, layer: str, name: str, partition_col: str, sort_by: Sequence[str],
                  partition: str | None = None, target_file_bytes: int = TARGET_FILE_BYTES,
                  only_scattered: bool = False) -> DataFrame:
    """Rewrite partitions into few files sorted by ``sort_by``.

    Each partition gets as many files as its own bytes need (about
    ``target_file_bytes`` each): small ones one file, larger ones several that hold
    a sorted slice each.  With ``only_scattered``, partitions that have no more
    files than that already are left alone.
    """
    partitions = wh.list_partition_values(layer, name, partition_col) if partition is None else [partition]
    plan = file_plan(wh, layer, name, partition_col, partitions, target_file_bytes)
    if only_scattered:
        plan = {value: counts for value, counts in plan.items() if counts[0] > counts[1]}
    table = wh.read(layer, name)
    small = [value for value, (_, needed) in plan.items() if needed == 1]
    large = [value for value, (_, needed) in plan.items() if needed > 1]
    if plan:
        folder = partition_name(partition_col)
        rows = table.where(folder.isin(*small)).repartition(max(1, len(small)), partition_col)
        if large:
            files = sum(plan[value][1] for value in large)
            rows = rows.unionByName(table.where(folder.isin(*large)).repartitionByRange(files, partition_col, *sort_by))
        stage = wh.write(rows, "staging", f"{name}__compact", partition_by=[partition_col], sort_by=sort_by)
        # The staged files already have the target layout: copy them file by file.
        wh.write(stage, layer, name, partition_by=[partition_col], sort_by=sort_by, dynamic=True)
    return wh.read(layer, name)


def upkeep_table(wh: Warehouse, layer: str, name: str, partition_col: str, sort_by: Sequence[str], days_to_keep: int,
                 as_of) -> DataFrame:
    """Drop a stored table's expired months and put the small files of the others
    together; returns the rows of each month before and after: (month, rows_before,
    rows_after), ``month`` being its first day or null for rows without a time."""
    def rows(side: str) -> DataFrame:
        found = wh.read(layer, name).groupBy(partition_col).agg(F.count(F.lit(1)).alias(side))
        # One row a month: a summary, kept so that later writes don't change it.
        return wh.spark.createDataFrame(found.collect(), found.schema)

    before = rows("rows_before")
    apply_retention(wh, layer, name, partition_col, days_to_keep, as_of)
    compact_table(wh, layer, name, partition_col, sort_by, only_scattered=True)
    after = rows("rows_after").withColumnRenamed(partition_col, "_after")
    return before.join(after, F.col(partition_col).eqNullSafe(F.col("_after")), "left").select(
        F.to_date(partition_col, "yyyy-MM").alias("month"), "rows_before", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))


# Backups --------------------------------------------------------------------

def content_hash(df: DataFrame) -> Column:
    """Order-independent fingerprint of a multiset of rows: the row count and
    the exact decimal sum of each row's 64-bit hash (as text)."""
    # The hash passes over nulls, so where they stand is hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    h = F.xxhash64(nulls, *[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.coalesce(F.sum(h), F.lit(0)).cast("string"))


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``content_hash`` of a table."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), content_hash(df).alias("content_hash"))


def backup_tables(wh: Warehouse, tables: Mapping[str, DataFrame], name: str, keep: int = 7,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Copy tables to named zstd snapshots and record them in the manifest.

    Each snapshot is written by the executors (no data passes through the
    driver), read back and verified against its table's row count and
    fingerprint in one aggregation job.  The manifest is updated once per
    run; it marks the newest ``keep`` names per table as retained and lists
    older names as expired for the storage lifecycle to remove, since this run
    did not create them.  Returns the manifest.
    """
    spark = wh.spark
    entries = []
    for table, df in tables.items():
        snap = wh.write(df, f"backups/{table}", name, partition_by=partition_by,
                        cluster_by=[] if partition_by else None)
        sides = table_fingerprint(df).withColumn("side", F.lit("live")).unionByName(
            table_fingerprint(snap).withColumn("side", F.lit("snapshot")))
        found = {r["side"]: (r["row_count"], r["content_hash"]) for r in sides.collect()}
        if found["live"] != found["snapshot"]:
            raise RuntimeError(f"snapshot {name} of {table} does not match the table")
        entries.append((table, name, int(found["live"][0]), found["live"][1]))
    entry = spark.createDataFrame(
        entries, "table_name string, backup_name string, row_count bigint, content_hash string",
    ).withColumn("created_at", F.current_timestamp())
    manifest_path = ("backups", "manifest")
    if wh.exists(*manifest_path):
        done = [(t, name) for t in tables]
        previous = wh.read(*manifest_path).drop("retained")
        for t, n in done:
            previous = previous.where(~((F.col("table_name") == t) & (F.col("backup_name") == n)))
        staged = wh.write(previous.unionByName(entry), "staging", "manifest__next")
    else:
        staged = entry
    order = F.row_number().over(
        Window.partitionBy("table_name").orderBy(F.col("created_at").desc(), F.col("backup_name").desc()))
    return wh.write(staged.withColumn("retained", order <= keep), *manifest_path)


def backup_table(wh: Warehouse, df: DataFrame, table: str, name: str, keep: int = 7,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Snapshot one table (see :func:`backup_tables`); returns the manifest."""
    return backup_tables(wh, {table: df}, name, keep, partition_by)


def compare_with_backup(live: DataFrame, snapshot: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Per month of ``ts_col`` (null times form their own month): row counts
    on both sides and whether they hold the same multiset of rows, plus one
    ``restore_needed`` flag for the whole table."""
    def per_month(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(F.trunc(F.to_date(ts_col), "month").alias("month")).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), content_hash(df).alias(f"{side}_hash"))

    a = per_month(live, "live")
    b = per_month(snapshot, "backup").withColumnRenamed("month", "b_month")
    joined = a.join(b, a["month"].eqNullSafe(b["b_month"]), "full_outer")
    out = joined.select(
        F.coalesce("month", "b_month").alias("month"),
        F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"),
        F.coalesce("backup_rows", F.lit(0)).cast("bigint").alias("backup_rows"),
        F.coalesce(F.col("live_hash") == F.col("backup_hash"), F.lit(False)).alias("same"),
    )
    any_diff = out.agg(F.count_if(~F.col("same")).alias("n")).first()["n"]
    return out.withColumn("restore_needed", F.lit(bool(any_diff)))
