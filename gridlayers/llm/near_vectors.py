"""Near-duplicate vectors by product quantisation.

Vectors lie in coarse cells.  What separates a vector from its cell's centre is
stored as one small code for each part of its components, and distances to such
codes come from a table.  The table drops pairs that can't be close enough, and
the exact cosine decides on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.llm import vectors
from gridlayers.llm.graph import Groups, components, label_rows
from gridlayers.llm.storage import corpus_table, staged

PART_LENGTH, CODES = 8, 256
QUERIES_TOGETHER = 256


class Quantiser:
    """Coarse centres and the codebooks of what is left of each vector."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.centres = vectors.fit_centres(sample, cells)
        own = vectors.squared_distances(sample, self.centres).argmin(1)
        rest = sample - self.centres[own]
        self.parts = [slice(k, min(k + PART_LENGTH, sample.shape[1])) for k in range(0, sample.shape[1], PART_LENGTH)]
        self.books = [vectors.fit_centres(rest[:, p], CODES, rounds=5) for p in self.parts]

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each row, and how far its codes lie from it."""
        codes = np.stack([vectors.squared_distances(rest[:, p], b).argmin(1) for p, b in zip(self.parts, self.books)], 1)
        coded = np.concatenate([b[codes[:, k]] for k, b in enumerate(self.books)], 1)
        return codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(1))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every coded row to every row of ``rest``."""
        # One table row serves all of ``rest``, so looking it up is a plain copy.
        total = np.zeros((len(codes), len(rest)), np.float32)
        for k, (p, book) in enumerate(zip(self.parts, self.books)):
            total += vectors.squared_distances(book, rest[:, p]).astype(np.float32).take(codes[:, k], axis=0)
        return np.sqrt(total, out=total)


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1)[:, None]  # keeps squares of extreme components finite
    return x / np.sqrt((x * x).sum(1))[:, None]


def link_vectors(df: DataFrame, key: str = "vec_id", column: str = "embedding", least_cosine: float = 0.95) -> DataFrame:
    """Link rows whose vectors have a cosine of at least ``least_cosine``.

    Returns ``key``, n_links (other rows linked directly), component_id (the
    least key reachable by links, its own included) and kept (key is
    component_id), one row for each input row.  Vectors that are null, zero,
    hold null or non-finite components or have another length than most link
    with nothing.  Equal vectors are compared once and counted each.
    """
    node = F.when(vectors.is_valid(F.col("v")), F.concat(F.hex(F.xxhash64("v")), F.hex(F.xxhash64(F.lit(1), "v"))))
    rows = staged(df.select(F.col(key).alias("id"), F.col(column).alias("v")).withColumn("node", node), "vectors")
    usual, length = vectors.of_usual_length(rows, "v")
    distinct = staged(usual.groupBy("node").agg(F.first("v").alias("v"), F.count(F.lit(1)).alias("n")), "distinct")
    n = distinct.count()
    if not n:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = vectors.sample(distinct, F.col("node"), "v")
    sample /= np.abs(sample).max(1)[:, None]
    quantiser = Quantiser(sample / np.sqrt((sample * sample).sum(1))[:, None], vectors.cell_count(n))
    radius = float(np.sqrt(2 - 2 * least_cosine)) + 1e-6

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own, reach = vectors.reachable(_unit(batch["v"]), quantiser.centres, radius)
                # Either vector of a pair can reach the other, so the one in the earlier cell asks.
                reach &= np.arange(len(quantiser.centres)) >= own[:, None]
                yield batch.assign(cell=own, reach=[np.flatnonzero(r) for r in reach])

    placed = staged(
        distinct.mapInPandas(place, "node string, v array<float>, n long, cell int, reach array<int>"), "placed")
    index, queries = vectors.meeting_groups(
        placed, placed.withColumn("home", F.col("cell")).withColumnRenamed("n", "copies"))

    def compare(key: tuple, index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"node": [], "root": [], "n": []}).astype({"node": str, "root": str, "n": "int64"})
        if not len(index) or not len(asked):
            return empty
        x, q, centre = _unit(index["v"]), _unit(asked["v"]), quantiser.centres[key[0]]
        codes, error = quantiser.encode(x - centre)
        names, ids = np.unique(np.r_[index["node"].to_numpy(str), asked["node"].to_numpy(str)], return_inverse=True)
        own, ids = ids[:len(x)], ids[len(x):]
        groups, mine = Groups(len(names)), np.zeros(len(names), np.int64)
        rows, copies = index["n"].to_numpy(), asked["copies"].to_numpy()
        elsewhere = copies * (asked["home"].to_numpy() != key[0])
        for a in range(0, len(q), QUERIES_TOGETHER):
            part = slice(a, a + QUERIES_TOGETHER)
            near = quantiser.distances(q[part] - centre, codes) <= (radius + 1e-3 + error)[:, None]
            some = np.flatnonzero(near.any(1))
            linked = near[some] & (x[some] @ q[part].T >= least_cosine) & (own[some, None] != ids[part])
            np.add.at(mine, ids[part], rows[some] @ linked)
            # Rows of this cell ask for themselves; others are only asked here.
            np.add.at(mine, own[some], linked @ elsewhere[part])
            for k in np.flatnonzero(linked.any(0)):
                groups.join(np.r_[ids[a + k], own[some[linked[:, k]]]])
        root = groups.roots()
        some = np.flatnonzero((mine > 0) | (root != np.arange(len(names))))
        return pd.DataFrame({"node": names[some], "root": names[root[some]], "n": mine[some]})

    found = staged(
        index.groupBy("cell", "block", "share").cogroup(queries.groupBy("cell", "block", "share"))
        .applyInPandas(compare, "node string, root string, n long"), "vector-links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    # All rows of a vector share its links; the rows themselves link as well.
    counts = (
        distinct.select("node", F.col("n").alias("rows"))
        .join(found.groupBy("node").agg(F.sum("n").alias("others")), "node", "left")
        .select("node", (F.coalesce("others", F.lit(0)) + F.col("rows") - 1).alias("n_links"))
    )
    counted = rows.drop("v").join(counts, "node", "left")
    return label_rows(counted, roots).select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", "kept")


def near_vectors_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link all stored embeddings."""
    return link_vectors(corpus_table(spark, source_dir, "embeddings"))
