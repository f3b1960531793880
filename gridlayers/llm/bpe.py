"""Byte-pair encoding and decoding with a published vocabulary.

Texts are split into words, and only words not seen lately are encoded.  Their
symbols lie in one flat array; every round finds each pair's rank by binary
search over the sorted pair keys and joins the lowest pair of every word at
once, until no word has a pair left.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.llm.storage import corpus_table, return_free_memory

#: Encoded words that a task remembers, twice: the newer and the older ones.
REMEMBERED = 150_000
#: Characters of text whose new words are looked up together, and how many of
#: those words are encoded at a time.
TOGETHER, WORDS_TOGETHER = 4_000_000, 50_000
#: White space for str.split that is no white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
LETTERS = regex.compile(r"\p{L}+")
WORD_VOCABULARY = "word_bpe_49k.json"
NONE = np.int64(1 << 40)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the rest follow from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class WordBpe:
    """A lower-casing BPE vocabulary whose last symbols carry a word-end mark."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for text, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = text
        self.numbers = [str(i) for i in range(size)]
        self.inner = np.array([vocab[c] for c in byte_letters()], np.int64)
        self.last = np.array([vocab[c + end] for c in byte_letters()], np.int64)
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self.joined = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = left << 20 | right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        # A rank may be applied to all places at once if no pair with its
        # result ranks lower; otherwise one place at a time keeps the order.
        first_use = np.full(size, NONE)
        ranks = np.arange(len(pairs))
        np.minimum.at(first_use, left, ranks)
        np.minimum.at(first_use, right, ranks)
        self.at_once = first_use[self.joined] > ranks
        specials = "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.split_special = re.compile(f"({specials})") if specials else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.recent: dict[str, tuple[str, str]] = {}
        self.older: dict[str, tuple[str, str]] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NONE)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word."""
        lengths = np.array([len(w) for w in words])
        symbols = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths) - 1
        final = self.last[symbols[ends]]
        symbols = self.inner[symbols]
        symbols[ends] = final
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(symbols), NONE)
        same = np.flatnonzero(word[1:] == word[:-1])
        rank[same] = self.ranks(symbols[same], symbols[same + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            counts = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            over = np.repeat(best == NONE, counts)
            if over.any():
                done.append((word[over], symbols[over]))
                left = ~over
                symbols, word, rank = symbols[left], word[left], rank[left]
                counts, best = counts[best != NONE], best[best != NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, counts))
            # One place a word where the order matters, and of overlapping
            # places (the same symbol three times or more) every second.
            first = np.r_[True, word[at[1:]] != word[at[:-1]]]
            at = at[first | self.at_once[rank[at]]]
            run = np.r_[True, np.diff(at) != 1]
            offset = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[offset % 2 == 0]
            symbols[at] = self.joined[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            rank[moved] = NONE
            near = np.zeros(len(symbols) + 1, bool)
            near[moved] = near[moved - 1] = True
            changed = np.flatnonzero(near[:-2])
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        word, symbols = (np.concatenate([d[k] for d in done]) for k in (0, 1))
        symbols = symbols[np.argsort(word, kind="stable")].tolist()
        at = np.r_[0, np.cumsum(np.bincount(word, minlength=len(words)))].tolist()
        return [symbols[a:b] for a, b in zip(at, at[1:])]

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks (text between white space) and remember them as
        decimal ids and as decoded text."""
        parts = {}
        for c in chunks:
            if not c.isascii():
                # Lower-casing letter by letter has no special form of a final sigma.
                lower = unicodedata.normalize("NFC", c).replace("Σ", "σ").lower()
                parts[c] = [lower] if lower.isalpha() and LETTERS.fullmatch(lower) else self.words.findall(lower)
            elif c.isalpha():
                parts[c] = [c.lower()]
            else:
                parts[c] = self.words.findall(c.lower())
        words = list({w for p in parts.values() for w in p})
        numbers, tokens = self.numbers, self.tokens
        ids = self.merge([w.encode("utf-8", "replace") for w in words]) if words else []
        known = {w: (" ".join([numbers[i] for i in own]), " ".join([tokens[i] for i in own]))
                 for w, own in zip(words, ids)}
        for chunk, part in parts.items():
            if len(part) == 1:
                self.recent[chunk] = known[part[0]]
            else:
                own = [known[w] for w in part]
                self.recent[chunk] = (" ".join([x[0] for x in own]), " ".join([x[1] for x in own]))

    def forget(self) -> None:
        """Free the remembered words; Spark keeps this process for later stages."""
        self.recent, self.older = {}, {}
        return_free_memory()

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by a space, as for a vocabulary without a decoder."""
        return " ".join([self.tokens[i] for i in ids])

    def chunks(self, text: str) -> list[str]:
        """Special tokens and what stands between white space."""
        found: list[str] = []
        for part in self.split_special.split(text) if self.split_special and "<|" in text else [text]:
            if part in self.special:
                i = self.special[part]
                self.recent[part] = (self.numbers[i], self.tokens[i])
                found.append(part)
            elif SEPARATORS.search(part):
                found += [c for c in WHITE_SPACE.split(part) if c]
            else:
                found += part.split()
        return found

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Of each text the decimal ids joined by a space, and the decoded text."""
        at = 0
        while at < len(texts):
            # Many small tuples live on here; looking for cycles among them
            # again and again would take half of the time.
            gc.disable()
            if len(self.recent) > REMEMBERED:
                self.recent, self.older = {}, self.recent
            chunked, size = [], 0
            while at < len(texts) and size < TOGETHER:
                chunked.append(self.chunks(texts[at]))
                size += len(texts[at])
                at += 1
            missing = set().union(*chunked).difference(self.recent)
            known = missing & self.older.keys()
            self.recent.update((c, self.older[c]) for c in known)
            missing = list(missing - known)
            for k in range(0, len(missing), WORDS_TOGETHER):
                self.learn(missing[k:k + WORDS_TOGETHER])
            gc.enable()
            for chunks in chunked:
                found = [x for x in map(self.recent.__getitem__, chunks) if x[0]]
                yield " ".join([x[0] for x in found]), " ".join([x[1] for x in found])


@lru_cache(1)
def vocabulary(definition: str) -> WordBpe:
    return WordBpe(definition)


def _encoded(df: DataFrame, tokenizer: str, made: str, make) -> DataFrame:
    """``df`` with columns computed from each text's ids and decoded text."""
    with open(tokenizer, encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())
    names = [m.split()[0] for m in made.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(shared.value)
        for batch in batches:
            texts = batch.pop("_text").fillna("")
            # Results leave in parts, as ids take more room than their text.
            for _, part in batch.groupby((texts.str.len().cumsum() // TOGETHER).to_numpy(), sort=False):
                rows = [make(*x) for x in bpe.encode(texts.loc[part.index].tolist())]
                yield part.assign(**{name: [r[k] for r in rows] for k, name in enumerate(names)})
        bpe.forget()

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "_text"]
    return df.mapInPandas(run, ", ".join([*kept, made]))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the token ids of every text.

    A null text has no tokens.  Texts are encoded whole, repeated rows stay.
    ``tokenizer`` is the path of a vocabulary file on the driver.
    """
    kept = [c for c in ("doc_id", "lang", "source") if c in docs.columns]
    return _encoded(
        docs.select(*kept, F.col("text").alias("_text")), tokenizer, "n_tokens long, token_ids array<int>",
        lambda ids, _: (len(own := np.array(ids.split(), np.int32)), own))


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text.

    One row a document; null texts count as empty.
    """
    digest = lambda s: hashlib.sha256(s.encode("utf-8", "replace")).hexdigest()
    return _encoded(
        docs.select("doc_id", F.col("text").alias("_text")), tokenizer,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda ids, text: (ids.count(" ") + 1 if ids else 0, digest(ids), digest(text)))


def encoding_query(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every stored document with the lower-case vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(corpus_table(spark, source_dir, "documents"), os.path.join(folder, WORD_VOCABULARY))
