"""Nearest neighbours by inner product, with early abandoning.

Vectors lie in coarse cells.  Within a probed cell, randomly rotated vectors
are compared one block of columns after the other: after each block a test on
the partial distance drops candidates that are unlikely to come in.  What
remains is scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlayers.llm import vectors
from gridlayers.llm.storage import corpus_table, staged

COLUMNS_TOGETHER, ROWS_TOGETHER, QUERIES_TOGETHER = 16, 512, 256
#: A larger value abandons fewer true neighbours; 2.1 loses about one in 1000.
CONFIDENCE = 2.1


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _scan(q: np.ndarray, x: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Which rows of ``x`` may lie within ``limit`` (squared) of each query."""
    width, seen = q.shape[1], 0
    partial, alive = np.zeros((len(q), len(x))), np.ones((len(q), len(x)), bool)
    while seen < width and alive.any():
        part = slice(seen, seen + COLUMNS_TOGETHER)
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        both = np.ix_(rows, columns)
        partial[both] += vectors.squared_distances(q[rows, part], x[columns, part])
        seen = min(width, seen + COLUMNS_TOGETHER)
        slack = 1.0 + 1e-9 if seen == width else (1 + CONFIDENCE / seen ** 0.5) ** 2 * seen / width
        alive[both] &= partial[both] <= limit[rows, None] * slack + 1e-9
    return alive


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``df`` with the largest inner product for each query.

    Both have ``key`` and ``column``; a query is not its own neighbour, by
    ``key``.  Returns query_id, rank (from 1), ``key`` and score, ties by the
    smaller key.  Vectors that are null, zero, hold null or non-finite
    components or have another length than most take no part.  Repeated rows
    are candidates of their own, and a repeated query is answered once.
    """
    prepare = lambda d: d.select(F.col(key).cast("long").alias("id"), F.col(column).alias("v")).where("id is not null")
    rows, length = vectors.of_usual_length(staged(prepare(df), "vectors"), "v")
    result = f"query_id long, rank int, {key} long, score double"
    n, longest = rows.agg(F.count(F.lit(1)), F.max(F.aggregate("v", F.lit(0.0), lambda a, b: a + b.cast("double") * b))).first()
    if not n:
        return df.sparkSession.createDataFrame([], result)
    asked = prepare(queries).where(vectors.is_valid(F.col("v")) & (F.size("v") == length)).dropDuplicates(["id"])

    # With one more component all vectors get the same length, and the nearest
    # is the one with the largest inner product.
    def widen(x: np.ndarray, query: bool) -> np.ndarray:
        more = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest - (x * x).sum(1), 0))
        return np.c_[x, more] @ rotation

    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((length + 1, length + 1)))[0]
    order = F.xxhash64("id")
    centres = vectors.fit_centres(widen(vectors.sample(rows, order, "v"), False), vectors.cell_count(n))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = vectors.squared_distances(widen(_matrix(batch["v"]), False), centres)
                yield batch.assign(cell=far.argmin(1))

    index = staged(rows.mapInPandas(place, "id long, v array<float>, cell int").withColumn("node", F.col("id")), "cells")

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cells to probe: first the nearest one, then all within the limit."""
        for batch in batches:
            if len(batch):
                q, limit = widen(_matrix(batch["v"]), True), batch["bound"].to_numpy(float)
                own, reach = vectors.reachable(q, centres, np.sqrt(np.where(np.isnan(limit), 0, limit)))
                first = np.isnan(limit) & batch["first"].to_numpy(bool)
                reach |= (np.isnan(limit) & ~first)[:, None]
                reach[first] = np.arange(len(centres)) == own[first, None]
                yield batch[["id", "v", "bound"]].assign(reach=[np.flatnonzero(r) for r in reach])

    def compare(_: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            left = left.sort_values("id")
            v, ids = _matrix(left["v"]), left["id"].to_numpy()
            x = widen(v, False)
            for a in range(0, len(right), QUERIES_TOGETHER):
                part = right.iloc[a:a + QUERIES_TOGETHER]
                own, qid = _matrix(part["v"]), part["id"].to_numpy()
                q, limit = widen(own, True), part["bound"].fillna(np.inf).to_numpy(float)
                best, names = np.full((len(q), k), -np.inf), np.zeros((len(q), k), np.int64)
                for b in range(0, len(x), ROWS_TOGETHER):
                    near = _scan(q, x[b:b + ROWS_TOGETHER], limit)
                    columns = b + np.flatnonzero(near.any(0))
                    if not len(columns):
                        continue
                    score = np.einsum("qd,xd->qx", own, v[columns])
                    score[~near[:, columns - b] | (ids[columns] == qid[:, None])] = -np.inf
                    score = np.c_[best, score]
                    named = np.c_[names, np.broadcast_to(ids[columns], (len(q), len(columns)))]
                    top = np.lexsort((named, -score), axis=1)[:, :k]
                    best, names = np.take_along_axis(score, top, 1), np.take_along_axis(named, top, 1)
                    limit = np.minimum(limit, (q * q).sum(1) + longest - 2 * best[:, -1])
                at, place = np.nonzero(best > -np.inf)
                found.append(pd.DataFrame({"query_id": qid[at], "id": names[at, place], "score": best[at, place]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype(
            {"query_id": "int64", "id": "int64"})

    def search(asked: DataFrame) -> DataFrame:
        asked = asked.mapInPandas(look, "id long, v array<float>, bound double, reach array<int>")
        left, right = vectors.meeting_groups(index, staged(asked.withColumn("node", F.col("id")), "queries"))
        found = left.groupBy("cell", "block", "share").cogroup(right.groupBy("cell", "block", "share")).applyInPandas(
            compare, "query_id long, id long, score double")
        ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    first = search(asked.withColumn("bound", F.lit(None).cast("double")).withColumn("first", F.lit(True)))
    squares = F.aggregate("v", F.lit(0.0), lambda a, b: a + b.cast("double") * b)
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("kth"))
    bounded = (
        asked.join(bounds, "id", "left")
        .select("id", "v", (squares + F.lit(longest) - 2 * F.col("kth")).alias("bound"), F.lit(False).alias("first"))
    )
    return search(bounded).select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = corpus_table(spark, source_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
