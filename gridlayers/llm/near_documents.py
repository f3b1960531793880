"""Near-duplicate documents by MinHash with sequential Bayesian checks.

Documents are sets of word shingles.  Equal bands of MinHash values name
candidates; their signatures are compared batch by batch, and a pair is dropped
as soon as its posterior chance of being similar enough falls below a chosen
miss probability.  The full sets decide on the pairs that remain.

Large groups stay cheap: equal sets are compared once, every candidate first
meets one hub of its bucket, and only buckets that hold several components
after that are compared in full, in blocks that return no more links than
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.llm.graph import Groups, components, label_rows
from gridlayers.llm.hashing import BASE, INVERSE, mixed, powers
from gridlayers.llm.storage import corpus_table, row_key, staged

WORDS = 5
#: A pair with similarity 0.8 shares a band of 6 values with a probability of
#: 0.998, one with 0.85 with 0.9999.
BANDS, BAND_VALUES = 21, 6
VALUES = BANDS * BAND_VALUES
#: Values compared before each check, and the accepted chance to drop a pair
#: that is similar enough.
BATCH, MISS = 21, 1e-4
TEXT_TOGETHER, BUCKET_TOGETHER = 1 << 18, 2_048

ODD = np.random.default_rng(11).integers(1, 1 << 63, 2 * VALUES + WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of all texts, repeats included, and how many
    each text has.  A text of fewer words has its whole sequence as one."""
    data = b" ".join([t.encode("utf-8", "replace").lower() for t in texts] + [b""])
    ends = np.cumsum([len(t.encode("utf-8", "replace")) + 1 for t in texts])
    letters = np.frombuffer(data, np.uint8)
    space = (letters == 32) | (letters - np.uint8(9) <= 4)
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    weighted = np.where(space, np.uint64(0), letters + np.uint64(1)) * powers(BASE, len(letters) - 1)
    words = mixed(np.add.reduceat(weighted, starts) * powers(INVERSE, len(letters) - 1)[starts])
    text = np.searchsorted(ends, starts, "right")
    count = np.bincount(text, minlength=len(texts))
    padded = np.r_[words, np.zeros(WORDS - 1, np.uint64)]
    sums = sum(padded[k:len(words) + k] * ODD[k] for k in range(WORDS))
    nth = np.arange(len(words)) - np.repeat(np.cumsum(count) - count, count)
    whole = nth + WORDS <= count[text]
    for k in np.flatnonzero((nth == 0) & (count[text] < WORDS)):
        n = count[text[k]]
        sums[k] = (words[k:k + n] * ODD[:n]).sum() + np.uint64(n)
        whole[k] = True
    return mixed(sums[whole]), np.where(count < WORDS, np.minimum(count, 1), count - WORDS + 1)


def shingle_sets(texts: list[str | None]) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """In runs of texts: the first one's number, the sets, and the signatures
    of those that are not empty, in order."""
    at = 0
    while at < len(texts):
        first, size = at, 0
        while at < len(texts) and size < TEXT_TOGETHER:
            size += len(texts[at] or "")
            at += 1
        hashes, counts = shingles([t or "" for t in texts[first:at]])
        cuts = np.cumsum(counts)
        sets = [np.unique(hashes[b - n:b]) for b, n in zip(cuts.tolist(), counts.tolist())]
        starts = (cuts - counts)[counts > 0]
        signature = np.empty((len(starts), VALUES), np.uint32)
        if len(starts):
            for k in range(VALUES):
                values = ((hashes * ODD[k] + ODD[VALUES + k]) >> np.uint64(32)).astype(np.uint32)
                signature[:, k] = np.minimum.reduceat(values, starts)
        yield first, sets, signature


def set_name(s: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([mixed(s).sum(), mixed(s ^ BASE).sum() + np.uint64(len(s))], np.uint64).tobytes()


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, sets, signature in shingle_sets(batch["text"].tolist()):
            rows = batch.iloc[first:first + len(sets)]
            bands = signature.reshape(-1, BANDS, BAND_VALUES).astype(np.uint64) * ODD[:BAND_VALUES]
            bands = mixed(bands.sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            short, number = signature.astype(np.uint16), iter(range(len(signature)))
            place = [next(number) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "id": rows["id"], "text_key": rows["text_key"], "n_shingles": [len(s) for s in sets],
                "node": [set_name(s) if len(s) else None for s in sets],
                "signature": [None if k is None else short[k].tobytes() for k in place],
                "bands": [None if k is None else bands[k] for k in place],
            })


def least_matches(least: float) -> np.ndarray:
    """Matches that a pair must have after each batch to stay a candidate.

    From a uniform prior, the posterior chance that the similarity is at least
    ``least`` after m matches of n is that of at most m successes in n + 1.
    """
    found = []
    for n in range(BATCH, VALUES + 1, BATCH):
        chance = np.cumsum([comb(n + 1, m) * least**m * (1 - least) ** (n + 1 - m) for m in range(n + 2)])
        found.append(int(np.argmax(chance >= MISS)))
    return np.array(found)


def _likely_pairs(
    a: pd.DataFrame, b: pd.DataFrame, needed: np.ndarray, percent: int, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``a`` and one of ``b`` that may be similar, belong to
    different components and share no band before this one."""
    x, y = (np.frombuffer(b"".join(d["signature"]), np.uint16).reshape(-1, VALUES).T.copy() for d in (a, b))
    n, m = a["n_shingles"].to_numpy()[:, None], b["n_shingles"].to_numpy()
    open_ = a["root"].to_numpy()[:, None] != b["root"].to_numpy()
    open_ &= (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
    i, j = np.nonzero(open_)
    matches = np.zeros(len(i), np.int16)
    for k, least in enumerate(needed):
        for v in range(k * BATCH, (k + 1) * BATCH):
            matches += x[v][i] == y[v][j]
        left = matches >= least
        i, j, matches = i[left], j[left], matches[left]
    for k in range(0, band * BAND_VALUES, BAND_VALUES):
        left = np.zeros(len(i), bool)
        for v in range(k, k + BAND_VALUES):
            left |= x[v][i] != y[v][j]
        i, j = i[left], j[left]
    return i, j


def _common(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets ``i`` with the sets ``j``."""
    used, at = np.unique(np.r_[i, j], return_inverse=True)
    row = np.repeat(np.arange(len(used)), [len(sets[k]) for k in used])
    _, value, count = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True, return_counts=True)
    shared = count > 1
    row, value = row[shared[value]], (np.cumsum(shared) - 1)[value[shared[value]]]
    order = np.argsort(value, kind="stable")
    row, value = row[order], value[order]
    total = np.zeros((len(used), len(used)), np.float32)
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(value, [low, low + 2048])
        has = np.zeros((len(used), 2048), np.float32)
        has[row[a:b], value[a:b] - low] = 1
        total += has @ has.T
    return total[at[:len(i)], at[len(i):]].astype(np.int64)


def near_documents(docs: DataFrame, key: str = "doc_id", percent: int = 80) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity
    of at least ``percent`` / 100, over links.

    Words stand between ASCII white space, with A-Z in lower case.  Returns
    ``key``, n_shingles, component_id (the least key reachable by links) and
    kept (key is component_id), one row for each row of ``docs``.  Documents
    without words or text link with nothing; repeated rows are equal documents.
    """
    text = docs.select(F.col(key).alias("id"), "text", F.xxhash64("text").alias("text_key"))
    id_type = text.schema["id"].dataType.simpleString()
    rows = staged(text.mapInPandas(
        _describe, f"id {id_type}, text_key long, n_shingles long, node binary, signature binary, bands array<long>"), "signatures")
    sets = rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct("text_key", "n_shingles", "signature", "bands")).alias("s")).select("node", "s.*")
    sets = staged(sets, "sets")
    banded = sets.select("node", F.posexplode("bands").alias("nth", "band"))
    hub = F.min(F.struct(F.xxhash64("node").alias("h"), F.col("node").alias("hub")))["hub"]
    buckets = banded.groupBy("nth", "band").agg(F.count(F.lit(1)).alias("members"), hub.alias("hub")).where("members > 1")
    crowded = staged(banded.join(buckets, ["nth", "band"]), "buckets")

    needed = least_matches(percent / 100)
    full = _full_sets(text, sets, crowded)
    signature = lambda c: sets.select(F.col("node").alias(c), F.col("signature").alias(f"{c}_s"))
    pairs = crowded.where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(-1, VALUES) for c in ("a_s", "b_s"))
            left, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches[:len(left)] + (x[left, part] == y[left, part]).sum(1)
                stay = matches >= least
                left, matches = left[stay], matches[stay]
            yield batch.iloc[left][["a", "b"]]

    likely = pairs.distinct().join(signature("a"), "a").join(signature("b"), "b").mapInPandas(prune, "a binary, b binary")
    links = staged(_similar(likely, full, percent), "hub-links")
    roots = components(links)

    # Buckets whose members are not one component yet.
    members = crowded.select("nth", "band", "node", "members").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    split = members.groupBy("nth", "band").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("nth", "band")
    blocks = F.ceil(F.col("members") / BUCKET_TOGETHER).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Each pair of blocks is one group; a row goes to every group of its block.
    dealt = (
        members.join(split, ["nth", "band"]).join(sets.select("node", "n_shingles", "signature"), "node").join(full, "node")
        .withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
        .select("band", "nth", "x", "y", "own", "node", "root", "n_shingles", "signature", "shingles")
    )

    def compare(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links within a bucket, each node with one that it is joined to."""
        rows = rows.sort_values("node", ignore_index=True)
        a, b = (np.flatnonzero(rows["own"] == k) for k in group[2:])
        found = [_likely_pairs(rows.iloc[a[k:k + 256]], rows.iloc[b], needed, percent, group[1]) for k in range(0, len(a), 256)]
        i = np.concatenate([a[k * 256 + x] for k, (x, _) in enumerate(found)]) if found else a
        j = np.concatenate([b[y] for _, y in found]) if found else a
        groups = Groups(len(rows))
        if len(i) and len(j):
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            common, size = _common(sets, i, j), rows["n_shingles"].to_numpy()
            linked = 100 * common >= percent * (size[i] + size[j] - common)
            i, j = i[linked], j[linked]
            starts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]]) if len(i) else i
            for low, high in zip(starts, np.r_[starts[1:], len(i)]):
                groups.join(np.r_[i[low], j[low:high]])
        root, node = groups.roots(), rows["node"].to_numpy()
        some = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": node[some], "b": node[root[some]]})

    more = staged(dealt.groupBy("band", "nth", "x", "y").applyInPandas(compare, "a binary, b binary"), "more-links")
    if not more.isEmpty():
        roots = components(links.unionByName(more))
    return label_rows(rows.select("id", "n_shingles", "node"), roots).select(
        F.col("id").alias(key), "n_shingles", "component_id", "kept")


def _full_sets(text: DataFrame, sets: DataFrame, crowded: DataFrame) -> DataFrame:
    """Full shingle sets of all candidates, made again from their texts:
    (node, shingles)."""
    wanted = sets.join(crowded.select("node").distinct(), "node", "left_semi").select("text_key").distinct()

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, found, _ in shingle_sets(batch["text"].tolist()):
                found = [s for s in found if len(s)]
                yield pd.DataFrame({"node": [set_name(s) for s in found], "shingles": [s.tobytes() for s in found]})

    chosen = text.select("text_key", "text").join(wanted, "text_key", "left_semi")
    return staged(chosen.select("text").mapInPandas(make, "node binary, shingles binary").dropDuplicates(["node"]), "full-sets")


def _similar(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar enough."""
    side = lambda c: full.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_s"))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["a_s"], batch["b_s"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.r_[x, y], kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(check, "a binary, b binary")


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one
    with the least doc_id."""
    keyed = docs.withColumn("_row", row_key())
    kept = near_documents(keyed, "_row", percent).where("kept").select("_row").distinct()
    return keyed.join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def near_documents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all stored documents with a similarity of 0.85 or more."""
    return near_documents(corpus_table(spark, source_dir, "documents"), percent=85)
