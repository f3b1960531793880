"""Quality of documents by an n-gram model of trusted text.

A character 5-gram model with interpolated modified Kneser-Ney smoothing is
counted over all trusted documents.  Text that it finds hard to predict, such
as symbol noise, shouting or lists of cells, has a high perplexity.  What is
too high depends on the language, so each language's limit is a quantile of its
own trusted documents.  Documents are dealt to sides and judged by the trusted text
of the other sides, so that none is expected because it was counted itself.

The model is a table with a row for each n-gram of the corpus and grows with it.
The most frequent n-grams make up nearly all text and are sent to every task; the
other n-grams of each document are joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlayers.llm.hashing import BASE, mixed
from gridlayers.llm.storage import corpus_table, staged
from gridlayers.operators.joins import join_dimension

ORDER = 5
SIDES = range(4)
#: N-grams that every task knows: 24 bytes each.
FREQUENT = 1 << 18
TRUSTED_QUANTILE = 0.995
#: Characters of average text that every document counts as having besides its
#: own, so that a few rare letters don't condemn a short one.
AVERAGE_CHARACTERS = 40
MAX_BROADCAST_IDS = 2_000_000
TEXT_TOGETHER = 1 << 21


def ngrams_of(texts: list[str]) -> tuple[np.ndarray, ...]:
    """The n-gram that ends at each character of all texts, with line ends before each text.

    Returns their 64-bit codes, the letters from every place on, the n-grams' places
    there, and where each text's n-grams begin (one more at the end).
    """
    start = "\n" * (ORDER - 1)
    points = np.frombuffer("".join([start + t for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    # Fixed-width strings would lose a zero at their end.
    points = np.where(points == 0, np.uint32(0xFFFD), points)
    sizes = np.array([len(t) for t in texts], np.int64)
    at = np.r_[0, np.cumsum(sizes)]
    places = np.arange(at[-1]) + np.repeat(np.arange(len(texts)) * (ORDER - 1), sizes)
    codes = np.zeros(max(0, len(points) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        codes = codes * BASE + points[i:len(codes) + i]
    letters = np.lib.stride_tricks.sliding_window_view(points, ORDER) if len(codes) else np.zeros((0, ORDER), np.uint32)
    return mixed(codes[places]).view(np.int64), letters, places, at


def _runs(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    texts, at = [t or "" for t in texts], 0
    while at < len(texts):
        first, size = at, 0
        while at < len(texts) and size < TEXT_TOGETHER:
            size += len(texts[at])
            at += 1
        yield first, texts[first:at]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-grams of (text, side) rows: how often they occur in all, and for each side how
    often in trusted text of the others.  Text that isn't trusted has no side."""
    for batch in batches:
        sides = batch["side"].fillna(len(SIDES)).to_numpy(np.int64)
        for first, texts in _runs(batch["text"]):
            codes, letters, places, at = ngrams_of(texts)
            which, found = pd.factorize(codes)
            where = np.zeros(len(found), np.int64)
            where[which] = places
            grams = np.ascontiguousarray(letters[where]).view(f"<U{ORDER}").ravel()
            side = np.repeat(sides[first:first + len(texts)], np.diff(at))
            n = np.bincount(which * (len(SIDES) + 1) + side, minlength=len(found) * (len(SIDES) + 1)).reshape(-1, len(SIDES) + 1)
            trusted = n[:, :-1].sum(axis=1)
            yield pd.DataFrame({"code": found, "gram": grams.astype(object), "total": n.sum(axis=1)}
                               | {f"n{i}": trusted - n[:, i] for i in SIDES})


def _discounts(grams: DataFrame) -> dict[int, Column]:
    """What each side's counts give up for n-grams that trusted text lacks."""
    few = grams.agg(*(F.count_if(F.col(f"n{i}") == k) for i in SIDES for k in (1, 2, 3, 4))).first()
    out = {}
    for i in SIDES:
        one, two, *_ = of = few[4 * i:4 * i + 4]
        share = one / max(1, one + 2 * two)
        less = [min(k, max(0.1, k - (k + 1) * share * of[k] / max(1, of[k - 1]))) for k in (1, 2, 3)]
        n = F.col(f"n{i}")
        out[i] = F.when(n == 0, 0.0).when(n == 1, less[0]).when(n == 2, less[1]).otherwise(less[2])
    return out


def with_probabilities(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """Adds p0, p1 and so on, the probabilities of each n-gram's last letter after the
    others by the counts n0, n1 and so on.

    ``grams`` (gram, n0, n1, ...) has counts of 0 for n-grams that trusted text lacks.
    Shorter n-grams count the different letters that come before them.
    """
    less = _discounts(grams)
    if order == 1:
        sums = [c for i in SIDES for c in (F.sum(f"n{i}").alias(f"_all{i}"), F.sum(less[i]).alias(f"_free{i}"))]
        # Letters that trusted text lacks are equally likely.
        joined = grams.crossJoin(F.broadcast(grams.agg(*sums, (1 / F.count(F.lit(1))).alias("_even"))))
        shorter = {i: F.col("_even") for i in SIDES}
    else:
        end, context = F.substring("gram", 2, order - 1), Window.partitionBy(F.substring("gram", 1, order - 1))
        ends = grams.groupBy(end.alias("gram")).agg(*(F.count_if(F.col(f"n{i}") > 0).alias(f"n{i}") for i in SIDES))
        ends = with_probabilities(staged(ends, f"ngrams-{order - 1}"), order - 1)
        sums = {f"_all{i}": F.sum(f"n{i}").over(context) for i in SIDES} | {f"_free{i}": F.sum(less[i]).over(context) for i in SIDES}
        joined = grams.withColumns(sums | {"_end": end}).join(
            ends.select(F.col("gram").alias("_end"), *(F.col(f"p{i}").alias(f"_p{i}") for i in SIDES)), "_end")
        shorter = {i: F.col(f"_p{i}") for i in SIDES}
    # The context's rest goes by the shorter context's probabilities.
    return joined.select(*grams.columns, *(
        F.when(F.col(f"_all{i}") > 0, (F.col(f"n{i}") - less[i] + F.col(f"_free{i}") * shorter[i]) / F.col(f"_all{i}"))
        .otherwise(shorter[i]).alias(f"p{i}") for i in SIDES))


def _side() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(len(SIDES))).cast("int")


def ngram_costs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Negative log probabilities of every n-gram in ``docs`` by the trusted ones among
    them: (code, total, cost0, cost1, ...), for documents of each side."""
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("trusted")).distinct()
    texts = join_dimension(docs.select("doc_id", "text"), good, "doc_id", "left", MAX_BROADCAST_IDS)
    found = texts.select("text", F.when(F.col("trusted"), _side()).alias("side")).mapInPandas(
        _count, ", ".join(["code long, gram string, total long", *(f"n{i} long" for i in SIDES)]))
    grams = staged(found.groupBy("code", "gram").agg(*(F.sum(c).alias(c) for c in ["total", *(f"n{i}" for i in SIDES)])), "ngrams")
    return staged(with_probabilities(grams).select("code", "total", *((-F.log(f"p{i}")).alias(f"cost{i}") for i in SIDES)), "ngram-costs")


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``labels`` (doc_id, quality) calls good."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    return join_dimension(docs, good, "doc_id", "left_semi", MAX_BROADCAST_IDS)


def _with_cost(docs: DataFrame, costs: DataFrame, columns: list[str], frequent: int) -> DataFrame:
    """``columns`` of ``docs`` with _cost, the summed cost of the text's n-grams, and _size, their number."""
    rows = costs.count()
    often = costs.agg(F.percentile_approx("total", 1 - frequent / rows, 10_000)).first()[0] if rows > frequent else 0
    known = costs.where(F.col("total") > often).select("code", *(F.col(f"cost{i}").cast("float") for i in SIDES)).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (known["code"].to_numpy(), np.array([known[f"cost{i}"].to_numpy() for i in SIDES])))

    # Only texts go to Python, and only sums and rare n-grams come back; rows stay in Spark.
    @F.pandas_udf("cost double, size long, rare array<long>")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known, prices = shared.value
        known = pd.Index(known)
        for batch, sides in batches:
            cost, size, rare = [], [], []
            for first, texts in _runs(batch):
                codes, _, _, at = ngrams_of(texts)
                place = known.get_indexer(codes)
                there = place >= 0
                each = np.zeros(len(codes))
                side = np.repeat(sides.to_numpy()[first:first + len(texts)], np.diff(at))
                each[there] = prices[side[there], place[there]]
                sums, others = np.r_[0.0, np.cumsum(each)], np.flatnonzero(~there)
                cost += (sums[at[1:]] - sums[at[:-1]]).tolist()
                size += np.diff(at).tolist()
                rare += np.split(codes[others], np.searchsorted(others, at[1:-1]))
            yield pd.DataFrame({"cost": np.array(cost, float), "size": np.array(size, int), "rare": pd.Series(rare, dtype=object)})

    # Spark may repeat a deterministic function for every use of its result.
    score = score.asNondeterministic()
    scored = docs.withColumns({"_side": _side(), "_row": F.monotonically_increasing_id()}).withColumn("_score", score("text", "_side"))
    scored = staged(scored.select(*columns, "_side", "_row", "_score"), "frequent-ngrams")
    rare = scored.select("_row", "_side", F.explode("_score.rare").alias("code")).join(costs, "code")
    rare = rare.groupBy("_row").agg(F.sum(F.get(F.array(*(f"cost{i}" for i in SIDES)), "_side")).alias("_more"))
    return scored.join(rare, "_row", "left").select(
        *columns, (F.col("_score.cost") + F.coalesce("_more", F.lit(0.0))).alias("_cost"), F.col("_score.size").alias("_size"))


def with_quality(docs: DataFrame, labels: DataFrame, quantile: float = TRUSTED_QUANTILE, columns: list[str] | None = None,
                 frequent: int = FREQUENT) -> DataFrame:
    """``columns`` of ``docs`` (by default all) with _perplexity, _limit (of the row's
    language; of all languages where it has no trusted text) and _keep.

    Rows without text have no perplexity and aren't kept; without any trusted
    text all others are.  ``frequent`` n-grams are sent to every task, which changes
    no result.
    """
    scored = staged(_with_cost(docs, ngram_costs(docs, labels), columns or docs.columns, frequent), "text-costs")
    trusted = trusted_documents(scored.select("doc_id", "lang", "_cost", "_size"), labels).where("_size > 0")
    mean = trusted.agg(F.sum("_cost") / F.sum("_size")).first()[0] or 0.0
    cost = (F.col("_cost") + mean * AVERAGE_CHARACTERS) / (F.col("_size") + AVERAGE_CHARACTERS)
    perplexity = F.when(F.col("_size") > 0, F.exp(cost))
    limit = F.percentile_approx(perplexity, F.lit(quantile), F.lit(10_000))
    overall = trusted.agg(limit).first()[0]
    limits = trusted.groupBy(F.coalesce("lang", F.lit("")).alias("_lang")).agg(limit.alias("_limit"))
    return (
        join_dimension(scored.withColumn("_lang", F.coalesce("lang", F.lit(""))), limits, "_lang", "left")
        .withColumn("_perplexity", perplexity)
        .withColumn("_limit", F.coalesce("_limit", F.lit(overall).cast("double")))
        .withColumn("_keep", F.coalesce(F.col("_perplexity") <= F.col("_limit"), F.col("_perplexity").isNotNull()))
        .drop("_lang", "_cost", "_size")
    )


def score_quality(docs: DataFrame, labels: DataFrame, quantile: float = TRUSTED_QUANTILE, frequent: int = FREQUENT) -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, lang, text): doc_id, lang,
    perplexity, limit and keep, as in :func:`with_quality`."""
    return with_quality(docs, labels, quantile, ["doc_id", "lang"], frequent).select(
        "doc_id", "lang", F.col("_perplexity").alias("perplexity"), F.col("_limit").alias("limit"), F.col("_keep").alias("keep"))


def good_documents(docs: DataFrame, labels: DataFrame, quantile: float = TRUSTED_QUANTILE) -> DataFrame:
    """The rows of ``docs`` that the model keeps.

    Only ids, languages and hashes of texts are stored on the way, so that the work
    needs no room for copies of the corpus.
    """
    rows = docs.withColumn("_hash", F.xxhash64("text"))
    kept = with_quality(rows, labels, quantile, ["doc_id", "lang", "_hash"]).where("_keep").select(
        F.col("doc_id").alias("_id"), F.col("lang").alias("_of"), F.col("_hash").alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("lang").eqNullSafe(F.col("_of")) & (F.col("_hash") == F.col("_text"))
    # There are about as many kept documents as documents, so they are never broadcast.
    return rows.join(kept.hint("merge"), same, "left_semi").select(*docs.columns)


def quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all stored documents, by those labelled as good."""
    return score_quality(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "labels"))
