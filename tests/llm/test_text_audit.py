"""Shared lines, filter audit and fill-in-the-middle against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridlayers.llm import common_lines, fill_in_middle, filter_audit
from gridlayers.llm.storage import share_package

LABELS = "doc_id long, quality int, toxic int"


def test_common_lines_stay_in_the_last_document(spark):
    rng = random.Random(5)
    shared = ["A notice that many documents share", "\tÉTÉ À LA PLAGE, tout le monde\x0b ", "too short", "", "x" * 20, "x" * 19]
    docs = []
    for i in range(60):
        lines = [rng.choice(shared + [f"line {rng.randrange(90)} of some documents"]) for _ in range(rng.randint(0, 12))]
        docs.append((i // 2 if i < 8 else i, "\n".join(rng.choice([str.upper, str.swapcase, str])(x) for x in lines)))
    docs += [(None, shared[0] + "\n" + shared[4]), (None, shared[4]), (98, None), (99, "\n".join([shared[0]] * 3)), (99, "y\r\n" * 40_000)]
    lower = str.maketrans(common_lines.CAPITALS, common_lines.CAPITALS.lower())
    key = lambda line: line.strip(common_lines.SPACE).translate(lower)
    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if i is None else i)
    want = []
    for i, text in docs:
        lines = (text or "").split("\n")
        gone = [len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i for x in lines]
        want.append((i, "\n".join(x for x, g in zip(lines, gone) if not g), len(lines), sum(gone)))
    got = common_lines.without_common_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(w[3] for w in want) > 100


@pytest.fixture()
def texts():
    """Texts that fail each filter, with long shared beginnings and copies."""
    rng = random.Random(7)
    some = ["", "a", "ab", "abc", "Ab" * 40, "# one", "é" * 30]
    for n in (20, 99, 100, 150):
        some += [" ".join(str(rng.randrange(spread)) for _ in range(n)) for spread in (20, 10_000)]
    start = "the same beginning " * 12
    some += [start + str(n) for n in range(40)] + [start, "WORDS in capitals " * 40, "x" * 50_000, "x" * 50_001]
    return [rng.choice(some) for _ in range(400)]


@pytest.mark.parametrize("together", [3, 5_000])
def test_audit_equals_brute_force(spark, monkeypatch, texts, together):
    share_package(spark)
    monkeypatch.setattr(filter_audit, "TEXTS_TOGETHER", together)
    rng = random.Random(1)
    docs = [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 400, 2)}
    rng.shuffle(docs)
    failed = {}
    for i, text, lang in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[i] = (lang or "", {letter for letter, fails in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text), text in texts[:i]]) if fails})
    want, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        for i, (lang, fails) in failed.items():
            out = min([order.index(f) for f in fails], default=9)
            shapley[lang, order[out] if fails else ""] += 1
            for step, letter in enumerate(order):
                counts = want.setdefault((lang, "".join(order), step + 1), [0] * 6)
                quality, toxic = labels.get(i, (0, 0))
                here = out == step
                for at, yes in enumerate([out > step, here, letter in fails and out < step, fails == {letter}, here and quality == 1, here and toxic == 1]):
                    counts[at] += yes
    got = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5),
        spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)).collect()
    assert len(got) == 3 * 120 * 5
    for part, order, step, *counts in got:
        assert counts == [*want[part, order, step], shapley[part, order[step - 1]]], (part, order, step)


def test_trie_keeps_the_least_id_of_each_text(texts):
    root = filter_audit.Node("")
    for i, text in reversed(list(enumerate(texts))):
        filter_audit.insert(root, text, (i,))
    assert sorted(filter_audit.terminals(root)) == sorted((texts.index(t),) for t in set(texts))


def test_texts_are_cut_by_their_hash_and_come_back(spark, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BYTES_TOGETHER", 500)
    rng = random.Random(3)
    texts = [None, "", "a", "é", "日本語😀" * 40, "has <S> inside", "<S", "S>", "<", ">", "z" * 30_000]
    texts += ["".join(rng.choices("ab <PSM>é\n😀", k=rng.randrange(60))) for _ in range(500)]
    want = []
    for i, text in enumerate(texts):
        text = text or ""
        digest, n = hashlib.sha256(f"1:{i}".encode()).hexdigest(), len(text)
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want.append((i, n, "plain", None, None, text))
        elif h[3] % 100 < 20:
            want.append((i, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"))
        else:
            want.append((i, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"))
    made = fill_in_middle.fill_in_middle(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = made.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).orderBy("doc_id").collect()
    assert [tuple(r)[:-1] for r in rows] == want
    assert [r["back"] for r in rows] == [t or "" for t in texts]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}


def test_characters_of_a_part_of_an_array():
    whole = pa.array(["skipped", "é1", "", "日本", "rest"])
    assert fill_in_middle.characters(whole[1:4]).to_pylist() == [["é", "1"], [], ["日", "本"]]
