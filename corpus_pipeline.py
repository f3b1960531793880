"""Prepare a corpus for training: drop poor text, near duplicates and repeated
passages, mix the sources, and encode the result.

``run(spark, source_dir)`` applies all stages to the folder's documents.  Each
stage's result is stored as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridlayers.llm import bpe, mixing, near_documents, quality, repeats
from gridlayers.llm.storage import corpus_table, share_package, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a language model of trusted text finds plausible."""
    return quality.good_documents(docs, corpus_table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    share_package(spark)
    return near_documents.one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of over 50 words that occurred before."""
    share_package(spark)
    return repeats.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents left out or repeated so that the sources reach their weights."""
    share_package(spark)
    return mixing.mixed_corpus(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, by the vocabulary in TOKENIZER_DIR."""
    share_package(spark)
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``source_dir``."""
    docs = corpus_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
