"""Tables that grow by numbered batches, each of which counts once.

Every batch is written to a folder of its own, a *slot*, and becomes visible when
the table's description lists that slot.  A writer that stops halfway therefore
leaves the table as it was, and a batch that the table already has is not added
again.  Once a level of slots is full, its rows move together into one slot of
the next level, so that folders stay few: a table of a million batches has five
levels of sixteen.  Each row is rewritten once a level.

Slots that are no longer listed are written over by later batches; nothing else is
deleted.  A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlayers.sources.warehouse import SLOT, Warehouse, arranged

SLOTS = 16


def with_number(ranges: Sequence[Sequence[int]], number: int) -> list[list[int]]:
    """Sorted ranges of whole numbers (both ends included) with one more in them."""
    out: list[list[int]] = []
    for low, high in sorted([*map(list, ranges), [number, number]]):
        if out and low <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return out


class BatchTable:
    """A warehouse table ``layer/name`` that grows by batches.

    Rows are stored in folders of ``partition_by`` and sorted by ``sort_by``
    within files.  ``fold``, if given, reduces the rows of all batches whenever
    they are put together, for example to the newest version of each key.
    """

    def __init__(self, wh: Warehouse, layer: str, name: str, partition_by: Sequence[str] = (),
                 sort_by: Sequence[str | Column] = (), fold: Callable[[DataFrame], DataFrame] | None = None,
                 slots: int = SLOTS):
        self.wh, self.path = wh, wh.path(layer, name)
        self.partition_by, self.sort_by, self.fold, self.slots = list(partition_by), list(sort_by), fold, slots

    @classmethod
    def at(cls, spark: SparkSession, path: str, **layout) -> BatchTable:
        """The table in the folder ``path``."""
        root, layer, name = path.rstrip("/").rsplit("/", 2)
        return cls(Warehouse(spark, root), layer, name, **layout)

    def _description(self) -> dict:
        found = self.wh.load_description(self.path)
        return found if found and "slots" in found else {"version": 0, "slots": [], "batches": []}

    def read(self) -> DataFrame:
        """All rows of all batches."""
        return self.wh.read_path(self.path)

    def has(self, batch: int) -> bool:
        """Whether the table holds this batch."""
        return any(low <= batch <= high for low, high in self._description()["batches"])

    def newest(self) -> DataFrame:
        """Rows of the batch that was put last."""
        found = self._description()
        slots = [found["newest"]] if found.get("newest") is not None else found["slots"]
        return self._rows(found, slots)

    def _rows(self, description: dict, slots: Sequence[int]) -> DataFrame:
        schema = T.StructType.fromJson(description["schema"])
        return self.wh.spark.read.schema(schema).option("basePath", self.path).parquet(
            *[f"{self.path}/{SLOT}={s}" for s in slots]).select(*[f"`{f}`" for f in schema.names])

    def _write(self, df: DataFrame, slot: int, cluster_by: Sequence[str | Column] | None) -> None:
        writer = arranged(df, self.partition_by, self.sort_by, cluster_by).write.mode("overwrite").option("compression", "zstd")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/{SLOT}={slot}")

    def _save(self, schema: T.StructType, version: int, slots: Sequence[int], batches: Sequence[Sequence[int]],
              newest: int | None = None) -> None:
        self.wh.save_description(self.path, {
            "schema": schema.jsonValue(), "partition_by": self.partition_by, "version": version, "slots": sorted(slots), "batches": batches,
            "newest": newest})

    def replace(self, df: DataFrame, cluster_by: Sequence[str | Column] | None = None) -> DataFrame:
        """Start anew with the rows of ``df``, which belong to no batch."""
        before = self._description()
        level = self.slots * 2
        slot = next(s for s in range(level, level + self.slots) if s not in before["slots"])
        self._write(df, slot, cluster_by)
        self._save(df.schema, before["version"] + 1, [slot], [])
        return self.read()

    def put(self, df: DataFrame, batch: int, cluster_by: Sequence[str | Column] | None = None) -> bool:
        """Add a batch, unless the table has it; says whether it was added.

        Batches put before this one must be final, as they may be moved.
        """
        if self.has(batch):
            return False
        self._merge_full_levels()
        before = self._description()
        slot = next(s for s in range(self.slots) if s not in before["slots"])
        self._write(df, slot, cluster_by)
        self._save(df.schema, before["version"] + 1, [*before["slots"], slot], with_number(before["batches"], batch), slot)
        return True

    def _merge_full_levels(self) -> None:
        """Move the rows of each full level into one slot of the next."""
        level = 0
        while True:
            before = self._description()
            full = [s for s in before["slots"] if s // self.slots == level]
            if len(full) < self.slots:
                return
            level += 1
            # Rows that are folded must meet those of all other batches.
            moved = before["slots"] if self.fold else full
            slot = next(s for s in range(level * self.slots, (level + 1) * self.slots) if s not in before["slots"])
            schema = T.StructType.fromJson(before["schema"])
            rows = self._rows(before, moved)
            self._write(self.fold(rows) if self.fold else rows, slot, [])
            self._save(schema, before["version"] + 1, [*(s for s in before["slots"] if s not in moved), slot], before["batches"])


class LoadLedger:
    """Which deliveries a warehouse has loaded, by name.

    Each delivery gets a batch number before its first write and keeps it, so a
    load that stopped halfway can be repeated: tables that have the batch leave it
    alone, and the others get it.
    """

    def __init__(self, wh: Warehouse, name: str):
        self.started = BatchTable(wh, "ledger", f"{name}_started")
        self.finished = BatchTable(wh, "ledger", f"{name}_finished")

    def number(self, load: str) -> int:
        """The delivery's batch number, a new one if it has none."""
        taken = self.started._description()["batches"]
        if taken:
            found = self.started.read().where(F.col("load") == load).select("batch").first()
            if found:
                return found[0]
        number = taken[-1][1] + 1 if taken else 0
        self.started.put(self._entry(load, number), number)
        return number

    def _entry(self, load: str, number: int) -> DataFrame:
        rows = self.started.wh.spark.createDataFrame([(load, number)], "load string, batch long")
        return rows.withColumn("at", F.current_timestamp())

    def is_finished(self, number: int) -> bool:
        return self.finished.has(number)

    def unfinished(self) -> list[str]:
        """Deliveries whose load stopped halfway."""
        if not self.started._description()["batches"]:
            return []
        started = self.started.read()
        if self.finished._description()["batches"]:
            started = started.join(self.finished.read().select("batch"), "batch", "left_anti")
        return [r["load"] for r in started.select("load").collect()]

    def finish(self, load: str, number: int) -> None:
        self.finished.put(self._entry(load, number), number)
