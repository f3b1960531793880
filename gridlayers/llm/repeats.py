"""Remove long passages that occur more than once in a corpus.

A repeated passage is a string of at least ``length`` bytes that also starts
elsewhere.  No machine could sort all suffixes of a large corpus, so the corpus
is first split by content: every string of ``length`` bytes belongs to the
anchor with the least hash in it.  Equal strings have equal anchors, so each
anchor's strings can be compared on their own.  There a suffix array is built of
those that may repeat.  The longest earlier match of a string is next to it in
suffix order once all later strings are passed over, and so is the longest later
one: the previous and next smaller or greater positions give both.  Anchors with
too many different surroundings for one task are replaced by longer ones.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b64encode
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.llm.hashing import BASE, INVERSE, mixed, powers
from gridlayers.llm.storage import corpus_table, staged

LENGTH = 400
#: The fewest words of a long passage: over 50.
WORDS = 51
#: What words are, and the bytes of the names that stand for them where passages
#: are measured in words.  Longer words than ``LONG_WORD`` bytes stand for themselves,
#: as text without spaces has few words.
WORD, NAME, LONG_WORD = re.compile(rb"[^\x20\x09-\x0D]+"), 8, 64
#: Bytes that an anchor's hash covers.
ANCHOR = 64
TEXT_TOGETHER, SEGMENTS_TOGETHER = 1 << 18, 2_000
#: Parts into which each segment of a crowded anchor is cut at a time.
PARTS = 8


def string_hashes(letters: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    sums = np.r_[np.uint64(0), np.cumsum((letters + np.uint64(1)) * powers(BASE, len(letters) - 1), dtype=np.uint64)]
    return mixed((sums[size:] - sums[:-size]) * powers(INVERSE, len(letters) - size))


def anchors_of(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes with the same anchor.

    ``data`` holds texts that end at ``ends``.  Returns for each run the
    anchor's hash and place, the first string's start and the number of strings.
    """
    none = (np.zeros(0, np.int64),) * 4
    if len(data) < length:
        return none
    letters = np.frombuffer(data, np.uint8)
    size = min(ANCHOR, length)
    hashes = string_hashes(letters, size)
    # The least hash in each string, the last one of equals: hash above, place below.
    places = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places)
    left, wide = length - size + 1, 1
    while wide * 2 <= left:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    if wide < left:
        least = np.minimum(least[:wide - left], least[left - wide:])
    starts = np.arange(len(least))
    whole = starts + length <= ends[np.searchsorted(ends, starts, "right")]
    place = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    place[~whole] = -1
    first = np.flatnonzero(whole & np.r_[True, place[1:] != place[:-1]])
    if not len(first):
        return none
    change = np.flatnonzero(np.r_[place[1:] != place[:-1], True])
    count = change[np.searchsorted(change, first)] - first + 1
    return hashes[place[first]].view(np.int64), place[first], first, count


def suffix_ranks(letters: np.ndarray, length: int) -> np.ndarray:
    """Rank of each position's next ``length`` bytes, by prefix doubling.

    Positions nearer to the end than that have no meaningful rank.
    """
    def ranked(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.cumsum(np.r_[0, keys[order][1:] != keys[order][:-1]])
        return ranks

    known = min(length, 8)
    padded = np.r_[letters, np.zeros(8, np.uint8)].astype(np.uint64)
    ranks = ranked(sum(padded[k:len(letters) + k] << np.uint64(8 * (7 - k)) for k in range(known)))
    while known < length:
        step = min(known, length - known)
        ranks = ranked(ranks * (len(ranks) + 1) + np.r_[ranks[step:] + 1, np.zeros(step, np.int64)])
        known += step
    return ranks


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the last smaller value before each one, -1 if there is none."""
    found = np.arange(-1, len(values) - 1)
    left = np.flatnonzero((found >= 0) & (values[found] > values))
    while len(left):
        # Whatever lies between a value and where it points is greater than it.
        found[left] = found[found[left]]
        left = left[(found[left] >= 0) & (values[found[left]] > values[left])]
    return found


def has_previous_factor(ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each string equals one at an earlier place.

    ``ranks`` and ``places`` are in suffix order.  Of all earlier places, the
    longest match is the nearest one before or after in that order, so its length
    is all of the string's if either has the same rank.
    """
    before = nearest_smaller(places)
    after = len(places) - 1 - nearest_smaller(places[::-1])[::-1]
    found = (before >= 0) & (ranks[before] == ranks)
    inside = after < len(places)
    found[inside] |= ranks[after[inside]] == ranks[inside]
    return found


def repeated_strings(texts: list[bytes], counts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Starts of strings in ``texts`` that match an earlier or a later one.

    Of each text the first ``counts`` starts are compared.  Returns the text and
    the start in it of every string, and whether an equal one starts before and
    after it.
    """
    text = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    before, after = np.zeros(len(text), bool), np.zeros(len(text), bool)
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    # Strings whose hash occurs once need no place in the suffix array.
    hashes = string_hashes(np.frombuffer(b"".join(texts), np.uint8), length)[begin[text] + inside]
    by_hash = np.argsort(hashes)
    equal = hashes[by_hash][1:] == hashes[by_hash][:-1]
    again = np.zeros(len(text), bool)
    again[by_hash] = np.r_[False, equal] | np.r_[equal, False]
    left = np.flatnonzero(again)
    if not len(left):
        return text, inside, before, after
    kept = np.unique(text[left])
    begin[kept] = np.cumsum(sizes[kept]) - sizes[kept]
    ranks = suffix_ranks(np.frombuffer(b"".join(texts[t] for t in kept), np.uint8), length)[begin[text[left]] + inside[left]]
    order = np.argsort(ranks, kind="stable")
    before[left[order]] = has_previous_factor(ranks[order], order)
    after[left[order]] = has_previous_factor(ranks[order], -order)
    return text, inside, before, after


def runs(marked: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of marked rows with equal keys."""
    new = np.r_[True, ~marked[:-1]]
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    first = np.flatnonzero(marked & new)
    ends = np.flatnonzero(marked & np.r_[new[1:] | ~marked[1:], True])
    return first, ends


def _batches(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(texts):
        first, size = at, 0
        while at < len(texts) and size < TEXT_TOGETHER:
            size += len(texts[at])
            at += 1
        yield first, at


def _name(piece: bytes, back: int) -> int:
    """Names the strings in ``piece``, the first of which has its anchor
    ``back`` bytes after its start.  With the anchor's hash that makes 128 bits."""
    return int.from_bytes(hashlib.blake2b(piece, digest_size=8, salt=back.to_bytes(4, "big")).digest(), "big", signed=True)


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = False,
                   as_bytes: Callable[[str | None], bytes] = text_bytes) -> DataFrame:
    """Bytes of each document covered by repeated strings: (id, hash, spans).

    ``as_bytes`` gives the bytes that stand for a text.

    ``docs`` has id, hash (of the text) and text; rows with the same id and text
    get the same spans.  With ``keep_first`` a string is repeated only if it
    occurred before, by id and place; else any other occurrence counts.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    columns = f"anchor long, segment long, id {id_type}, hash long, start int, strings int, back int"

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [as_bytes(t) for t in batch["text"]]
            for a, b in _batches(texts):
                data, ends = b"".join(texts[a:b]), np.cumsum([len(t) for t in texts[a:b]])
                anchor, at, first, count = anchors_of(data, ends, length)
                text = np.searchsorted(ends, first, "right")
                names = [_name(data[i:i + n + length - 1], p - i) for i, n, p in zip(first.tolist(), count.tolist(), at.tolist())]
                rows = batch.iloc[a:b].iloc[text]
                yield pd.DataFrame({
                    "anchor": anchor, "segment": names, "id": rows["id"].to_numpy(), "hash": rows["hash"].to_numpy(),
                    "start": first - np.r_[0, ends][text], "strings": count, "back": at - first})

    segments = staged(docs.mapInPandas(find, columns), "segments")
    where, width = F.struct("id", "hash", "start", "strings", "back"), length - min(ANCHOR, length) + 1

    def spans_of_copies(segments: DataFrame, kinds: DataFrame) -> DataFrame:
        again = segments.join(kinds.where("n > 1").select("anchor", "segment", "first"), ["anchor", "segment"])
        if keep_first:
            again = again.where(~where.eqNullSafe(F.col("first")))
        return again.select("id", "hash", F.col("start").alias("from"), (F.col("start") + F.col("strings") + length - 1).alias("to"))

    kinds = _shared_kinds(segments.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("n"), F.min(where).alias("first")))
    found = [spans_of_copies(segments, kinds)]
    pieces = staged(_with_data(docs, kinds.where("kinds > 1"), length, columns, as_bytes), "pieces")
    while True:
        found.append(_compared(pieces.where(F.col("kinds") <= SEGMENTS_TOGETHER), length, keep_first))
        crowded = pieces.where(F.col("kinds") > SEGMENTS_TOGETHER)
        if crowded.isEmpty():
            break
        width = -(-width // PARTS)
        parts = staged(_divided(crowded, length, width, columns), "parts")
        kinds = _shared_kinds(parts.groupBy("anchor", "segment").agg(
            F.count(F.lit(1)).alias("n"), F.min(where).alias("first"), F.min_by("data", where).alias("data")))
        found.append(spans_of_copies(parts.drop("data"), kinds))
        pieces = kinds.where("kinds > 1").select("anchor", "segment", "kinds", "first.*", "data")
    spans = reduce(DataFrame.unionByName, found)
    return spans.groupBy("id", "hash").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def _shared_kinds(kinds: DataFrame) -> DataFrame:
    """Kinds of segments whose anchor occurs more than once, with the number of
    ``kinds`` that it has."""
    kinds = staged(kinds, "kinds")
    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    return staged(kinds.join(shared.drop("total"), "anchor"), "shared-kinds")


def _with_data(docs: DataFrame, kinds: DataFrame, length: int, columns: str, as_bytes: Callable[[str | None], bytes]) -> DataFrame:
    """The first segment of each kind with its bytes, ``data``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, h, text, segments in batch.itertuples(index=False):
                data = as_bytes(text)
                rows += [(s["anchor"], s["segment"], i, h, s["start"], s["strings"], s["back"], s["kinds"],
                          data[s["start"]:s["start"] + s["strings"] + length - 1]) for s in segments]
            yield pd.DataFrame(rows, columns=["anchor", "segment", "id", "hash", "start", "strings", "back", "kinds", "data"])

    wanted = kinds.select(F.col("first.id").alias("_id"), F.col("first.hash").alias("_hash"),
                          F.struct("anchor", "segment", "kinds", "first.start", "first.strings", "first.back").alias("s"))
    wanted = wanted.groupBy("_id", "_hash").agg(F.collect_list("s").alias("wanted"))
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("hash").eqNullSafe(F.col("_hash"))
    # How many segments there are is not bounded, so they are never broadcast.
    with_text = docs.join(wanted.hint("merge"), same).select("id", "hash", "text", "wanted")
    # Rows with the same id and text give the same segments.
    return with_text.mapInPandas(cut, f"{columns}, kinds long, data binary")


def _divided(pieces: DataFrame, length: int, width: int, columns: str) -> DataFrame:
    """Segments of crowded anchors, cut into parts that have new, rarer anchors.

    A part holds the strings whose anchor lies in the same ``width`` places.
    All of them contain the same ``length - width + 1`` bytes, the part's new
    anchor; at a width of 1 that is the string itself.  So a line that many
    documents share stops to join them once it is shorter than the new anchor.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, h, begin, strings, far, data in batch.itertuples(index=False):
                near = far - strings + 1
                for k in range(near // width, far // width + 1):
                    back = min(far, k * width + width - 1)
                    strings = back - max(near, k * width) + 1
                    core = data[far - k * width:far - k * width + length - width + 1]
                    part = data[far - back:far - back + strings + length - 1]
                    rows.append((_name(core, k), _name(part, back), i, h, begin + far - back, strings, back, part))
            yield pd.DataFrame(rows, columns=["anchor", "segment", "id", "hash", "start", "strings", "back", "data"])

    rows = pieces.dropDuplicates(["anchor", "segment"]).select("id", "hash", "start", "strings", "back", "data")
    return rows.mapInPandas(cut, f"{columns}, data binary")


def _compared(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated strings between different segments of the same anchor, at the
    first place of each segment: (id, hash, from, to)."""
    id_type = pieces.schema["id"].dataType.simpleString()
    groups = pieces.count() // SEGMENTS_TOGETHER + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "segment"]).sort_values(["id", "hash", "start"], ignore_index=True)
        text, inside, before, after = repeated_strings(rows["data"].tolist(), rows["strings"].to_numpy(), length)
        first, last = runs(before if keep_first else before | after, text)
        at = rows.iloc[text[first]]
        return pd.DataFrame({
            "id": at["id"].to_numpy(), "hash": at["hash"].to_numpy(), "from": at["start"].to_numpy() + inside[first],
            "to": at["start"].to_numpy() + inside[last] + length})

    grouped = pieces.groupBy(F.pmod("anchor", F.lit(groups)).alias("group"))
    return staged(grouped.applyInPandas(compare, f"id {id_type}, hash long, from int, to int"), "compared")


def word_names(text: str | None) -> tuple[bytes, list[tuple[int, int]]]:
    """The text's words as names of ``NAME`` bytes, without anything between, and
    where each word is in the text's bytes.  Long words stand for themselves."""
    data = (text or "").encode("utf-8", "replace")
    places = [m.span() for m in WORD.finditer(data)]
    words = [data[a:b] for a, b in places]
    names = {w: w if len(w) > LONG_WORD else b64encode(hashlib.blake2b(w, digest_size=NAME * 3 // 4).digest()) for w in set(words)}
    return b"".join([names[w] for w in words]), places


def names_of_words(text: str | None) -> bytes:
    return word_names(text)[0]


def spans_of_words(text: str, spans, words: int) -> list[dict[str, int]]:
    """Where the text's bytes have the words whose names the spans cover.

    A span may reach into the names next to it, which can begin or end alike; of
    words that stand for themselves, it can cover a part.
    """
    _, places = word_names(text)
    sizes = np.array([b - a if b - a > LONG_WORD else NAME for a, b in places])
    ends = np.cumsum(sizes)
    found = []
    for span in spans:
        first, last = np.searchsorted(ends, span["from"], "right"), np.searchsorted(ends, span["to"] - 1, "right")
        begin, end = span["from"] - (ends[first] - sizes[first]), span["to"] - (ends[last] - sizes[last])
        size = span["to"] - span["from"]
        if begin and sizes[first] == NAME:
            size, first, begin = size - (NAME - begin), first + 1, 0
        if end < sizes[last] and sizes[last] == NAME:
            size, last = size - end, last - 1
            end = sizes[last]
        if size >= words * NAME:
            whole = end == sizes[last]
            found.append({"from": places[first][0] + int(begin), "to": places[last][1] if whole else places[last][0] + int(end)})
    return found


def _with_spans(docs: DataFrame, key: str, length: int, keep_first: bool, named: bool = False) -> DataFrame:
    """``docs`` with a column ``_spans``; if ``named``, in the names of their words."""
    docs = docs.withColumn("_hash", F.xxhash64("text"))
    texts = docs.select(F.col(key).alias("id"), F.col("_hash").alias("hash"), "text")
    spans = repeated_spans(texts, length, keep_first, names_of_words if named else text_bytes)
    same: Column = F.col(key).eqNullSafe(F.col("_id")) & F.col("_hash").eqNullSafe(F.col("_of"))
    spans = spans.select(F.col("id").alias("_id"), F.col("hash").alias("_of"), F.col("spans").alias("_spans"))
    return docs.join(spans.hint("merge"), same, "left")


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _joined(left: bytes, right: bytes) -> bytes:
    """Two pieces of text that were apart, as words of their own."""
    return left + b" " + right if left and right and not (left[-1:].isspace() or right[:1].isspace()) else left + right


def cut_out(data: bytes, spans) -> tuple[bytes, list[tuple[int, int]]]:
    """``data`` without the spans, and the runs of bytes that they make."""
    gone = merged((s["from"], s["to"]) for s in (() if spans is None else spans))
    bounds = [0, *(place for span in gone for place in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])), gone


def without_repeated_strings(docs: DataFrame, key: str = "doc_id", length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """What is left of each document without its repeated strings of ``length`` bytes.

    Returns ``key``, n_bytes (before), removed (the runs of bytes that go, in
    order) and kept (the other bytes), one row for each row of ``docs``.  A null
    text is empty.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text, spans in batch.itertuples(index=False):
                data = text_bytes(text)
                kept, gone = cut_out(data, spans)
                rows.append((i, len(data), [{"from": a, "to": b} for a, b in gone], kept))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "removed", "kept"]).rename(columns={"id": key})

    kind = docs.schema[key].dataType.simpleString()
    return _with_spans(docs.select(key, "text"), key, length, keep_first).select(key, "text", "_spans").mapInPandas(
        cut, f"`{key}` {kind}, n_bytes long, removed array<struct<from: int, to: int>>, kept binary")


def _report(left: DataFrame, key: str, *more: Column) -> DataFrame:
    return left.select(
        key, "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), *more)


def removal_report(docs: DataFrame, key: str = "doc_id", length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Figures on what is left of each document without its repeated strings.

    Returns ``key``, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256, one row for each row of ``docs``.  A null text is empty.
    """
    return _report(without_repeated_strings(docs, key, length, keep_first), key)


def without_repeats(docs: DataFrame, key: str = "doc_id", words: int = WORDS) -> DataFrame:
    """``docs`` with every repeated passage removed but for its first
    occurrence, by ``key`` and place.

    A passage has at least ``words`` words, whatever white space is between them;
    in words of over ``LONG_WORD`` bytes, ``NAME`` bytes count as one, and a part can
    go.  Letters cut in half go as a whole, and a space takes the place of what is
    cut out of a word.  A null text stays null, an empty table empty; rows with the
    same ``key`` and text are one document and keep the same text.
    """
    def left(text: str | None, spans) -> str | None:
        if text is None or spans is None:
            return text
        data, kept, at = text.encode("utf-8", "replace"), b"", 0
        for a, b in merged((s["from"], s["to"]) for s in spans_of_words(text, spans, words)):
            kept, at = _joined(kept, data[at:a]), b
        return _joined(kept, data[at:]).decode("utf-8", "ignore")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [left(*row) for row in zip(batch["text"], batch.pop("_spans"))]
            yield batch

    return _with_spans(docs, key, words * NAME, True, named=True).select(*docs.columns, "_spans").mapInPandas(cut, docs.schema)


def repeats_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stored documents without any copy of a repeated passage: figures and
    the text that is left, where U+FFFD stands for a letter cut in half."""
    left = without_repeated_strings(corpus_table(spark, source_dir, "documents"))
    return _report(left, "doc_id", F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
