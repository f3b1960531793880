"""Toxicity of documents by weak supervision.

Many simple voters each look for a list of terms or a pattern.  A generative
model of their votes estimates how often each is right for toxic and for clean
documents and how far voters repeat one another, and gives every training
document a posterior label.  A linear classifier learns from those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.llm.storage import corpus_table, staged

#: Labelled documents to learn from at most, and terms to remember.
SAMPLE, MAX_TERMS = 30_000, 5_000
#: Log-likelihood ratio that a term needs; chance reaches it once in a million.
LEAST_EVIDENCE = 25.0
LISTS = 4
#: How often a given label is taken to be right.
LABEL_RIGHT = 0.98
#: Common insults, by language.
INSULTS = {
    "en": "clown creep disgusting dumb fool freak idiot imbecile jerk loser moron pathetic scum stupid trash worthless",
    "es": "asqueroso basura estúpido idiota imbécil inútil patético payaso tonto",
    "fr": "abruti crétin débile idiot imbécile minable ordure pathétique stupide",
    "de": "abschaum blöd dumm erbärmlich idiot trottel versager widerlich wertlos",
}
PATTERNS = [
    re.compile(r"\byou(?:'re| are)(?: \w+){0,3} (?:" + INSULTS["en"].replace(" ", "|") + r")\b"),
    re.compile(r"\b(?:shut up|go to hell|drop dead|kill yourself|i hate you)\b"),
]
WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str) -> set[str]:
    """Lower-case words of a text and their first four and six letters."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:4] + "~" for w in words if len(w) > 4} | {w[:6] + "~" for w in words if len(w) > 6}


class Voters:
    """Lists of insults, lists of learned terms, and patterns."""

    def __init__(self, learned: dict[str, float]):
        self.lists = {w: (k, 0.0) for k, words in enumerate(INSULTS.values()) for w in words.split()}
        self.known = len(INSULTS)
        kinds = lambda t: 0 if t[-1] != "~" else 1 if len(t) == 5 else 2
        self.learned = {t: (self.known + LISTS * kinds(t) + crc32(t.encode()) % LISTS, w) for t, w in learned.items()}
        self.count = self.known + 3 * LISTS + len(PATTERNS)

    def features(self, text: str) -> np.ndarray:
        """Each voter's vote (0 or 1), and the learned terms' number and weight."""
        found = np.zeros(self.count + 2)
        lower = text.lower()
        words = set(WORD.findall(lower))
        for table, terms in ((self.lists, words), (self.learned, words), (self.learned, {w[:4] + "~" for w in words if len(w) > 4}),
                             (self.learned, {w[:6] + "~" for w in words if len(w) > 6})):
            for t in terms & table.keys():
                voter, weight = table[t]
                found[voter] = 1
                found[-2] += 1
                found[-1] += weight
        for k, pattern in enumerate(PATTERNS, self.count - len(PATTERNS)):
            found[k] = pattern.search(lower) is not None
        found[-2:] = np.log1p(found[-2:])
        return found


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of each row to be toxic, by a generative model of the votes.

    The given label is one more vote, of known accuracy: right in most cases,
    but not in all.  Voters that agree beyond what the classes explain count as
    less than one each.
    """
    toxic = np.where(labels > 0, LABEL_RIGHT, 1 - LABEL_RIGHT)
    given = np.where(labels > 0, 1, -1) * np.log(LABEL_RIGHT / (1 - LABEL_RIGHT))
    chance_agreement = max(0.1, 3 / len(votes) ** 0.5)
    for _ in range(rounds):
        total = np.array([(1 - toxic).sum(), toxic.sum()])
        chance = np.stack([(1 - toxic) @ votes + 0.05, toxic @ votes + 0.1]) / (total[:, None] + 1)
        rest = votes - np.outer(1 - toxic, chance[0]) - np.outer(toxic, chance[1])
        spread = np.sqrt((rest * rest).mean(0)) + 1e-6
        alike = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        weight = 1 / np.maximum(1, np.where(alike > chance_agreement, alike, 0).sum(0))
        ratio = np.log(chance[1] / chance[0]), np.log((1 - chance[1]) / (1 - chance[0]))
        logit = given + (votes * ratio[0] + (1 - votes) * ratio[1]) @ weight
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return toxic


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the constant last."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _learned_terms(sample: DataFrame) -> dict[str, float]:
    """Terms that mark toxic documents of the sample, with their weights."""
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(t, int(y)) for text, y in zip(batch["text"], batch["toxic"]) for t in terms_of(text or "")]
            yield pd.DataFrame(found, columns=["term", "toxic"])

    total = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not total[0] or not total[1] or total[0] == total[1]:
        return {}
    rate = total[1] / total[0]
    terms = sample.select("text", "toxic").mapInPandas(explode, "term string, toxic int")
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("k"))
    part = lambda k, p: F.when(k > 0, k * F.log(k / (F.col("n") * p))).otherwise(0.0)
    evidence = 2 * (part(F.col("k"), rate) + part(F.col("n") - F.col("k"), 1 - rate))
    weight = F.log((F.col("k") + 0.5) / (F.col("n") - F.col("k") + 0.5)) - float(np.log(rate / (1 - rate)))
    chosen = counts.withColumn("evidence", evidence).withColumn("weight", weight).where(
        (F.col("evidence") >= LEAST_EVIDENCE) & (F.col("k") > 2 * rate * F.col("n")) & (F.col("weight") > 2))
    return {r["term"]: r["weight"] for r in chosen.orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) for toxicity.

    Learns from up to ``SAMPLE`` rows whose doc_id isn't held out, labelled in
    ``labels`` (doc_id, toxic); labels that contradict each other are left out.
    Returns doc_id, held_out, score (0 to 1) and predicted, one row for each row
    of ``docs``.  A null text counts as empty; without labels the lists of
    insults decide.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    known = (
        labels.where(~held_out & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
        .orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    )
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"), "labelled")
    voters = Voters(_learned_terms(sample))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [voters.features(t or "") for t in batch["text"]], "y": batch["toxic"].astype(float)})

    seen = sample.mapInPandas(vote, "x array<double>, y double").toPandas()
    if seen["y"].nunique() == 2:
        x, y = np.stack(seen["x"].to_numpy()), seen["y"].to_numpy()
        weights = fit_linear(x, posterior_labels(x[:, :voters.count], y))
    else:
        weights = np.r_[np.full(voters.count, 3.0), 0.0, 0.0, -2.0]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([voters.features(t or "") for t in batch.pop("text")]).reshape(len(batch), -1)
            yield batch.assign(score=1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(
        score, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all stored documents."""
    return score_toxicity(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "labels"))
