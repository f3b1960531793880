"""Connected components of a large graph, by shrinking it round by round."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlayers.llm.storage import staged


class Groups:
    """Joins numbered items whose groups touch."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def join(self, items: np.ndarray) -> None:
        roots = np.unique(self.up[items])
        while not np.array_equal(self.up[roots], roots):
            roots = np.unique(self.up[roots])
        self.up[roots] = roots[0]
        self.up[items] = roots[0]

    def roots(self) -> np.ndarray:
        while not np.array_equal(self.up, self.up[self.up]):
            self.up = self.up[self.up]
        return self.up


def components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has columns a and b, in any order and number.  Returns node and
    root, where the nodes of one component share a root.

    Each round every node joins the neighbour with the least hash, if that is
    less than its own, and joined nodes become one.  Hashes make long chains
    break up evenly, so few rounds are needed; nodes with very many links are
    reduced before they are shuffled.
    """
    def distinct_links(df: DataFrame) -> DataFrame:
        a, b = F.least("a", "b"), F.greatest("a", "b")
        return staged(df.where("a != b").select(a.alias("a"), b.alias("b")).distinct(), "links")

    links, labels, turn = distinct_links(links), None, 0
    nodes = links.select(F.col("a").alias("node")).limit(0).withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("hash"), F.col(c).alias("id"))
        joined = staged(
            both.groupBy("a").agg(F.min(order("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least(order("a"), "best")["id"].alias("root")), "joined")
        links = distinct_links(
            links.join(joined.select(F.col("node").alias("a"), F.col("root").alias("_a")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("root").alias("_b")), "b")
            .select(F.col("_a").alias("a"), F.col("_b").alias("b")))
        if labels is None:
            labels = joined
        else:
            later = joined.select(F.col("node").alias("root"), F.col("root").alias("_root"))
            labels = staged(labels.join(later, "root", "left").select("node", F.coalesce("_root", "root").alias("root")),
                            "labels")
        turn += 1
    return nodes if labels is None else labels


def label_rows(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add component_id and kept to ``rows``, which has id and node.

    ``roots`` comes from :func:`components`.  A row's component_id is the least
    id of all rows whose nodes share its root; rows with a null node stand
    alone.  ``kept`` marks the rows that carry that id.
    """
    rows = staged(rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted")
    least = rows.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    component = F.coalesce("least", "id")
    return (
        rows.join(least, "root", "left")
        .withColumn("component_id", component).withColumn("kept", F.col("id").eqNullSafe(component))
        .drop("root", "least", "node")
    )
