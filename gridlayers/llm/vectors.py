"""What the vector operators share: valid rows, coarse cells and even groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a cell on average, and the most cells that the sample supports.
CELL_ROWS, LEAST_CELLS, MOST_CELLS = 2_000, 16, 2_500
#: Vectors that cells and codes are fitted to, and rows of a cell that one task
#: compares at a time.
SAMPLE, TOGETHER = 20_000, 4_096


def is_valid(vector: Column) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def of_usual_length(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Valid rows whose vectors have the most common length, and that length.
    Vectors of another length can't be compared with them."""
    df = df.where(is_valid(F.col(column)))
    usual = df.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (df.where(F.size(column) == usual["n"]), usual["n"]) if usual else (df, 0)


def sample(df: DataFrame, order: Column, column: str, n: int = SAMPLE) -> np.ndarray:
    """Up to ``n`` vectors, the same ones in every run."""
    rows = df.select(column, order.alias("_order")).orderBy("_order").limit(n).select(column).collect()
    return np.array([r[0] for r in rows], np.float64)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def fit_centres(x: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """k-means centres of ``x``; at most one for each row."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        nearest = squared_distances(x, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def cell_count(rows: int) -> int:
    return min(max(LEAST_CELLS, rows // CELL_ROWS), MOST_CELLS)


def reachable(x: np.ndarray, centres: np.ndarray, radius: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, and which cells hold its neighbours within ``radius``.

    A neighbour in another cell lies beyond the plane half-way between the two
    centres, so only a cell whose plane is farther than the radius holds none.
    """
    far = squared_distances(x, centres)
    own = far.argmin(1)
    apart = np.sqrt(squared_distances(centres, centres))[own]
    across = (far - far.min(1)[:, None]) / np.maximum(2 * apart, 1e-12)
    return own, (across <= np.reshape(radius * (1 + 1e-9), (-1, 1))) | (far <= far.min(1)[:, None])


def meeting_groups(index: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal rows and queries to groups (cell, block, share) of bounded size.

    ``index`` has node and cell, ``queries`` has node and reach, the cells that
    it looks into.  A query meets every row of those cells in one group.
    """
    def shares(df: DataFrame) -> Column:
        # One count for each of at most MOST_CELLS cells.
        found = {r["cell"]: -(-r["n"] // TOGETHER) for r in df.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
        counts = F.array(*(F.lit(found.get(c, 0)) for c in range(max(found, default=0) + 1)))
        return F.coalesce(F.get(counts, F.col("cell")), F.lit(0))

    queries = queries.withColumn("cell", F.explode("reach")).drop("reach", "n")
    blocks, parts = shares(index), shares(queries)
    every = lambda n: F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))
    own = lambda n: F.pmod(F.xxhash64("node"), n)
    return (
        index.drop("reach").withColumn("block", own(blocks).cast("int")).withColumn("share", every(parts)),
        queries.withColumn("share", own(parts).cast("int")).withColumn("block", every(blocks)),
    )
