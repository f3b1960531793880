"""Audit how text filters overlap: what each removes alone, and in every order.

Each document gets the letters of the filters that it fails.  Four of them look
at one text; the fifth finds texts that a document with a smaller id has too.
For that, texts are dealt by prefixes that grow until few texts share one, and
each task puts its texts into a compressed trie whose terminals hold the least
id.  The counts of letters, not documents, are then run through all orders.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.llm.storage import corpus_table, staged

#: A: under 100 words, B: under 80% distinct words, C: over 10% capitals,
#: D: holds a symbol, E: the text of a document with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 100, 80, 10
SYMBOLS = re.compile("[#$%&*|]")
NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
#: Characters of the first prefixes; each step makes them ``GROWTH`` times as long.
PREFIX, GROWTH = 16, 4
#: Texts that may share a prefix, and texts for each task.
TEXTS_TOGETHER, TEXTS_A_TASK = 5_000, 5_000
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def failed_filters(text: str) -> str:
    """Letters of the filters A to D that the text fails."""
    data = text.encode("utf-8", "replace")
    words = data.split()  # splits bytes at the white space of ASCII
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < DISTINCT_PERCENT * len(words),
        100 * len(data.translate(None, NOT_CAPITALS)) > CAPITAL_PERCENT * len(text),
        SYMBOLS.search(text) is not None,
    )
    return "".join(letter for letter, failed in zip(FILTERS, fails) if failed)


@dataclass(slots=True)
class Node:
    """A node of a compressed trie: the text that leads to it, and below it."""

    label: str
    children: dict[str, Node] = field(default_factory=dict)
    least: tuple | None = None


def shared_length(label: str, text: str, at: int) -> int:
    """How many characters ``label`` shares with ``text`` from ``at`` on."""
    if text.startswith(label, at):
        return len(label)
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: str, entry: tuple) -> None:
    """Add a text; its terminal keeps the least entry."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = Node(text[at:])
            at = len(text)
        else:
            shared = shared_length(child.label, text, at)
            if shared < len(child.label):
                upper = Node(child.label[:shared], {child.label[shared]: child})
                child.label = child.label[shared:]
                child = node.children[text[at]] = upper
            at += shared
        node = child
    if node.least is None or entry < node.least:
        node.least = entry


def terminals(root: Node) -> Iterator[tuple]:
    """Entries of all texts in the trie."""
    waiting = [root]
    while waiting:
        node = waiting.pop()
        waiting.extend(node.children.values())
        if node.least is not None:
            yield node.least


def _judged(docs: DataFrame) -> DataFrame:
    """Failed filters of each document: (id, part, version, fails, text).

    The text is null where the task has already met it with a smaller id, so that
    copies are not moved about.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: dict[bytes, tuple] = {}
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            batch["fails"] = [failed_filters(t) for t in batch["text"]]
            batch["version"] = [blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() for t in batch["text"]]
            copies = []
            for version, i in zip(batch["version"], batch["id"]):
                entry = (True, None) if pd.isna(i) else (False, i)
                copies.append(version in met and met[version] <= entry)
                if not copies[-1]:
                    met[version] = entry
            batch.loc[copies, "text"] = None
            yield batch[["id", "part", "version", "fails", "text"]]

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(judge, f"id {kind}, part string, version binary, fails string, text string")


def distinguishing_prefix(texts: DataFrame) -> Column:
    """The start of each text, long enough that few texts share it.

    Prefixes that over ``TEXTS_TOGETHER`` texts share are replaced by longer
    ones.  At each length there are at most as many of them as there are times
    that number of texts.
    """
    length, steps = PREFIX, []
    while True:
        prefix = F.substring("text", 1, length)
        crowded = [r[0] for r in texts.where(F.char_length("text") > length).groupBy(prefix.alias("prefix")).count()
                   .where(F.col("count") > TEXTS_TOGETHER).select("prefix").collect()]
        steps.append((crowded, prefix))
        if not crowded:
            break
        texts = texts.where(prefix.isin(crowded))
        length *= GROWTH
    chosen = steps[-1][1]
    for crowded, prefix in reversed(steps[:-1]):
        chosen = F.when(prefix.isin(crowded), chosen).otherwise(prefix)
    return chosen


def first_documents(texts: DataFrame) -> DataFrame:
    """The least id of each text: (id, version).  Null ids come last."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root = Node("")
        for batch in batches:
            for i, missing, version, text in zip(batch["id"], batch["missing"], batch["version"], batch["text"]):
                insert(root, text, (missing, None if missing else i, version))
        found = [(None if missing else i, version) for missing, i, version in terminals(root)]
        for at in range(0, len(found), 10_000):
            yield pd.DataFrame(found[at:at + 10_000], columns=["id", "version"], dtype=object)

    kind = texts.schema["id"].dataType.simpleString()
    tasks = max(texts.count() // TEXTS_A_TASK + 1, texts.sparkSession.sparkContext.defaultParallelism)
    dealt = texts.withColumn("prefix", distinguishing_prefix(texts)).repartitionByRange(tasks, "prefix")
    return dealt.select(F.coalesce("id", F.lit(0)).cast(kind).alias("id"), F.col("id").isNull().alias("missing"), "version", "text") \
        .mapInPandas(collect, f"id {kind}, version binary")


def failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "lang") -> DataFrame:
    """Documents by the filters they fail: (part, fails, documents, good, toxic).

    ``fails`` has the letters of ``FILTERS``.  A null text is empty and a null
    part an empty string.  Rows with the same ``key`` and text are no copies of
    each other.  Rows without one come after all others.  A document counts as
    good or toxic if any of its ``labels`` says so.
    """
    judged = staged(_judged(docs.select(F.col(key).alias("id"), F.coalesce(part, F.lit("")).alias("part"), "text")), "judged")
    firsts = first_documents(judged.where("text is not null").select("id", "version", "text"))
    firsts = firsts.select(F.col("id").alias("_id"), F.col("version").alias("_version"), F.lit(True).alias("first"))
    labels = labels.groupBy(F.col(key).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # Repeated rows are counted before they are dealt by id.
    rows = judged.groupBy("id", "part", "version", "fails").count()
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    fails = F.when(F.col("first"), F.col("fails")).otherwise(F.concat("fails", F.lit("E")))
    number = F.sum("count")
    return rows.join(firsts, same, "left").join(labels, "id", "left").groupBy("part", fails.alias("fails")).agg(
        number.alias("documents"), F.sum(F.col("count") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("count") * F.coalesce("toxic", F.lit(0))).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "lang") -> DataFrame:
    """Effect of each filter in each order of the filters, for each ``part``.

    Returns part, filter_order and step with counts of documents: kept after the
    step, removed by it, redundant (fail it but went before), unique_fails (fail
    no other filter), good_lost and toxic_lost (removed ones by their label) and
    shapley (what the filter removes, over all orders).  An empty table gives no
    rows.
    """
    counts = failures(docs, labels, key, part)
    steps = counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, ORDERS)))).withColumn(
        "step", F.explode(F.array(*(F.lit(i + 1) for i in range(len(FILTERS))))))
    steps = steps.withColumn("letter", F.expr("substring(filter_order, step, 1)")).withColumn(
        "earlier", F.expr("substring(filter_order, 1, step - 1)"))
    fails = F.expr("contains(fails, letter)")
    open_yet = F.expr("translate(earlier, fails, '') = earlier")

    def total(condition: Column, value: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    # Of the orders of a document's n failed filters, each filter comes first in one n-th.
    share = F.when(fails, F.col("documents") * (F.lit(len(ORDERS)) / F.char_length("fails")).cast("long")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(open_yet & ~fails).alias("kept"), total(open_yet & fails).alias("removed"),
        total(~open_yet & fails).alias("redundant"), total(F.col("fails") == F.col("letter")).alias("unique_fails"),
        total(open_yet & fails, "good").alias("good_lost"), total(open_yet & fails, "toxic").alias("toxic_lost"),
        F.sum(share).alias("shapley"))


def filter_audit_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit over all stored documents, by language."""
    return audit_filters(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "labels"))
