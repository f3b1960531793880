"""Rearrange documents so that a model learns to fill in their middle.

A text is cut twice into prefix, middle and suffix, and the middle moves to the
end, with a marker before each piece.  Where to cut and which form to use follow
from a hash of the document's id, so reruns agree.  Texts are taken apart and put
together a batch at a time with Arrow's own functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridlayers.llm.storage import corpus_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of documents that are rearranged, and of those with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1
#: Bytes of text that are cut into characters at a time; a longer text is cut alone.
BYTES_TOGETHER = 1 << 22


def plan(docs: DataFrame, key: str, rearranged: int, suffix_first: int, seed: int) -> DataFrame:
    """Adds n (code points), form, and the two cuts ``low`` and ``high``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")

    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col(key).alias("id"), text.alias("text"), F.char_length(text).cast("long").alias("n"), digest.alias("digest"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    cuts = number(0) % (F.col("n") + 1), number(1) % (F.col("n") + 1)
    return docs.select(
        "id", "text", "n", F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"),
        F.when((F.col("n") == 0) | marked | (number(2) % 100 >= rearranged), "plain")
        .when(number(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"))


def characters(texts: pa.StringArray) -> pa.ListArray:
    """Each text as the list of its code points."""
    texts = texts.cast(pa.string())
    begins = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    letters = np.frombuffer(data, np.uint8)[:begins[-1]]
    # All bytes but 10xxxxxx start a character in UTF-8.
    starts = np.flatnonzero((letters[begins[0]:] & 0xC0) != 0x80) + begins[0]
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, begins[-1]).astype(np.int32)), data)
    return pa.ListArray.from_arrays(np.searchsorted(starts, begins).astype(np.int32), units)


def pieces(texts: pa.StringArray, low: pa.Array, high: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut before characters ``low`` and ``high``."""
    lists = characters(texts)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ordinals = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets, parents))
    before_low, before_high = pc.less(ordinals, pc.take(low, parents)), pc.less(ordinals, pc.take(high, parents))
    counts = low, pc.subtract(high, low), pc.subtract(pc.list_value_length(lists), high)
    roles = before_low, pc.and_not(before_high, before_low), pc.invert(before_high)
    return [
        pc.binary_join(pa.ListArray.from_arrays(np.r_[0, np.cumsum(count)].astype(np.int32), pc.filter(units, role)), "")
        for role, count in zip(roles, counts)
    ]


def rearranged_texts(texts: pa.StringArray, forms: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
    """Texts in their form: as they are, prefix first (psm) or suffix first (spm)."""
    prefix, middle, suffix = pieces(texts, low, high)
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    return pc.case_when(pc.make_struct(pc.equal(forms, "psm"), pc.equal(forms, "spm")), psm, spm, texts.cast(pa.string()))


def restored_texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that rearranged ones were made of."""
    plain = pc.equal(forms, "plain")
    # Pieces hold no marker, so the markers cut a rearranged text into nothing and three pieces.
    parts = pc.split_pattern_regex(pc.if_else(plain, PREFIX + SUFFIX + MIDDLE, outputs), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (pc.list_element(parts, i) for i in (1, 2, 3))
    psm = pc.equal(forms, "psm")
    joined = pc.binary_join_element_wise(pc.if_else(psm, first, second), middle, pc.if_else(psm, second, first), "")
    return pc.if_else(plain, outputs, joined)


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with few bytes of text."""
    sizes = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + BYTES_TOGETHER, "right")))
        yield batch.slice(at, end - at)
        at = end


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    rearranged: int = REARRANGED,
    suffix_first: int = SUFFIX_FIRST,
    seed: int = SEED,
) -> DataFrame:
    """Documents for training on filling in the middle.

    Returns ``key``, n (code points), form (plain, psm or spm), prefix_chars and
    middle_chars (null if plain) and output, one row for each row of ``docs``.
    Empty and null texts, and those that hold a marker, stay as they are.  Rows
    with the same ``key`` follow the same hash, as do all those without one.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in _slices(whole, "text"):
                output = rearranged_texts(b["text"], b["form"], b["low"], b["high"])
                yield pa.RecordBatch.from_arrays(
                    [b["id"], b["n"], b["form"], b["low"], b["high"], output],
                    names=["id", "n", "form", "low", "high", "output"])

    planned = plan(docs, key, rearranged, suffix_first, seed)
    kind = planned.schema["id"].dataType.simpleString()
    made = planned.mapInArrow(rearrange, f"id {kind}, n long, form string, low long, high long, output string")
    cut = F.col("form") != "plain"
    return made.select(
        F.col("id").alias(key), "n", "form", F.when(cut, F.col("low")).alias("prefix_chars"),
        F.when(cut, F.col("high") - F.col("low")).alias("middle_chars"), "output")


@F.arrow_udf(StringType())
def restored(output: pa.Array, form: pa.Array) -> pa.Array:
    """The original text of a column ``output`` in its ``form``."""
    return restored_texts(output, form)


def fill_in_middle_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stored documents in their new form, as digests of it and of the text
    that it gives back."""
    made = fill_in_middle(corpus_table(spark, source_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
