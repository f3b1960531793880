"""Operators against brute force, round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridlayers.llm import bpe, html_text, mixing, near_documents, near_vectors, nearest, quality, repeats, toxicity, warc
from gridlayers.llm.graph import components
from gridlayers.llm.storage import new_folder, share_package, staged


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]


def test_encoding_equals_the_library(spark):
    share_package(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)
    own, library = bpe.WordBpe(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    texts = ["", "I'm HERE, aren't I? 1234", "a" * 3001, "ΟΔΟΣ İstanbul ﬁ 日本語 😀", "x<|endoftext|>y z", "a\x1cb c", "ab" * 900 + "ba" * 70]
    for text, (ids, decoded), real in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert [int(i) for i in ids.split()] == real.ids, text
        assert decoded == library.decode(real.ids, skip_special_tokens=False)


def test_near_documents_equal_brute_force(spark, words):
    share_package(spark)
    rng = random.Random(8)
    docs = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(120)]
        for _ in range(6):
            copy = list(text)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(120)] = rng.choice(words)
            docs.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (d.split() for d in docs)]
    least = list(range(len(docs)))
    for _ in docs:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = near_documents.near_documents(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(least))


def test_nearest_smaller_values():
    rng = random.Random(9)
    for n in (0, 1, 2, 50, 400):
        values = np.array(rng.sample(range(n), n) if n % 4 else range(n, 0, -1), int)
        want = [next((j for j in range(i - 1, -1, -1) if values[j] < values[i]), -1) for i in range(n)]
        assert repeats.nearest_smaller(values).tolist() == want


@pytest.mark.parametrize("together", [2, 2000])
def test_repeats_equal_brute_force(spark, words, monkeypatch, together):
    share_package(spark)
    monkeypatch.setattr(repeats, "SEGMENTS_TOGETHER", together)
    rng, length = random.Random(2), 90
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(40)
    docs = [f"{text(20)} {passage} {text(20)}" for _ in range(7)] + [passage + passage, "z" * 300, "é" * 200, text(50)]
    for keep_first in (False, True):
        seen, total = Counter(), Counter(d.encode()[i:i + length] for d in docs for i in range(len(d.encode()) - length + 1))
        want = []
        for d in (d.encode() for d in docs):
            gone = set()
            for i in range(len(d) - length + 1):
                s = d[i:i + length]
                if seen[s] if keep_first else total[s] > 1:
                    gone.update(range(i, i + length))
                seen[s] += 1
            want.append((len(want), len(d), len(gone), sum(i - 1 not in gone for i in gone),
                         hashlib.sha256(bytes(b for i, b in enumerate(d) if i not in gone)).hexdigest()))
        df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
        got = repeats.removal_report(df, length=length, keep_first=keep_first).orderBy("doc_id").collect()
        assert list(map(tuple, got)) == want


def test_repeats_query_returns_the_text_that_is_left(spark, tmp_path):
    passage = "é" * 3 + "".join(random.Random(12).choices("abcdefgh", k=500))
    # "é" and "è" begin with the same byte, so only their last bytes stay.
    docs = [(1, f"left {passage} right"), (2, f"{passage}é"), (3, f"{passage}è"), (4, "all of it"), (5, None), (6, passage)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = repeats.repeats_query(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["left  right", "\ufffd", "\ufffd", "all of it", "", ""]
    size = len(passage.encode())
    left = repeats.without_repeated_strings(df).orderBy("doc_id").collect()
    assert [[tuple(span) for span in r["removed"]] for r in left] == [[(5, 5 + size)], [(0, size + 1)], [(0, size + 1)], [], [], [(0, size)]]
    assert [hashlib.sha256(r["kept"]).hexdigest() for r in left] == [r["kept_sha256"] for r in got]


def test_pipeline_removes_passages_of_over_50_words(spark):
    rng = random.Random(3)
    text = lambda n: [str(rng.randrange(1000, 10_000)) for _ in range(n)]
    long, short, unspaced = text(51), text(50), "".join(text(110))
    docs = [[*text(9), *long, *text(9), *short, unspaced], [*text(9), *short, *text(9)], [*text(9), *long, *text(9)], [*text(9), unspaced]]
    want = [docs[0], docs[1], docs[2][:9] + docs[2][60:], docs[3][:9]]
    rows = spark.createDataFrame([(i, " \n".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = corpus_pipeline.drop_repeated_passages(spark, rows, "").orderBy("doc_id").collect()
    assert [r["text"].split() for r in got] == want


def test_passages_in_text_without_spaces(spark):
    share_package(spark)
    passage = "".join(random.Random(5).choices("abcdefgh", k=600))
    rows = [(1, f"x{passage}", 7), (2, f"left{passage}right", 7), (3, f"left {passage} right", 7), (4, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = repeats.without_repeats(docs).orderBy("doc_id")
    assert [r["text"] for r in got.collect()] == [f"x{passage}", "left right", "left  right", None]
    assert got.columns == docs.columns


def test_mix_reaches_its_targets(spark, words):
    share_package(spark)
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 200))), None if i % 9 == 0 else "abcd"[min(3, i % 17)]) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_documents(df).collect()
    assert sorted(got) == sorted(mixing.mixed_documents(df).collect())
    assert sum({r["source_size"]: r["target"] for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))
    for size in {r["source_size"] for r in got}:
        own = [r for r in got if r["source_size"] == size]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
        assert own[0]["target"] <= 3 * size and all(r["taken"] <= 3 * r["size"] for r in own)


def test_mix_fills_tiny_sources_among_large_ones(spark, words):
    share_package(spark)
    rows = [(i, " ".join(words), "large" if i % 2 else "other") for i in range(400)]
    rows += [(1000 + i, "one two", f"tiny {i:02}") for i in range(40)]
    got = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["taken"] for r in got if r["doc_id"] >= 1000} == {6}
    schedule = mixing.mixing_schedule(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("words > 0")
    assert schedule.groupBy("slot").agg({"source_size": "max", "words": "sum"}).where("`sum(words)` > 8").count() == 0


@pytest.fixture(scope="module")
def uneven():
    """Pairs of near vectors whose components vary less and less."""
    rng, spread = np.random.default_rng(1), 1 / np.arange(1, 385) ** 0.75
    x = rng.standard_normal((600, 384)) * spread
    x = np.r_[x, x + 0.3 * rng.standard_normal(x.shape) * spread].astype(np.float32)
    return x, pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": list(x)})


def test_links_of_unevenly_spread_vectors(spark, uneven):
    share_package(spark)
    x = uneven[0].astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = (x @ x.T >= 0.95).sum(1) - 1
    got = near_vectors.link_vectors(spark.createDataFrame(uneven[1], "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    assert [r["n_links"] for r in got] == want.tolist()


def test_links_equal_brute_force_across_cells(spark):
    """Chains of near vectors that cross cells, some of them copied."""
    share_package(spark)
    rng = np.random.default_rng(3)
    x = np.cumsum(np.r_[rng.standard_normal((1, 12)), 0.12 * rng.standard_normal((699, 12))], 0)
    x = np.r_[x, x[::7], x[:5], x[:5]].astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    least = np.arange(len(x))
    while True:
        lower = np.where(linked, least, len(x)).min(1)
        if (lower == least).all():
            break
        least = lower
    df = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": list(x)}), "vec_id long, embedding array<float>")
    got = near_vectors.link_vectors(df).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(i, n - 1, c, i == c) for i, (n, c) in enumerate(zip(linked.sum(1).tolist(), least.tolist()))]


def test_nearest_of_unevenly_spread_vectors(spark, uneven):
    share_package(spark)
    x = uneven[0].astype(float)
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    want = {(i, int(j)) for i in range(0, len(x), 4) for j in np.argsort(-score[i])[:20]}
    df = spark.createDataFrame(uneven[1], "vec_id long, embedding array<float>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest.nearest_neighbours(df, df.where("vec_id % 4 = 0")).collect()}
    assert len(want & got) >= 0.998 * len(want)


def test_archives_give_back_all_payloads(spark):
    share_package(spark)
    rows = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/3", None), (4, "http://a/4", "x\r\n\r\ny" * 500)]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), new_folder(spark, "test"))
    got = {r["page_id"]: r for r in warc.read_archives(files).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i]["payload"] == (None if i == 1 else data)
    assert (got[1]["record_type"], got[1]["refers_to"], got[2]["record_type"]) == ("revisit", 2, "response")


def test_several_tasks_read_one_archive(spark):
    share_package(spark)
    pages = spark.range(20_000).selectExpr("id AS page_id", "'http://a/' AS url", "concat('page ', id) AS html").coalesce(1)
    records = warc.read_archives(warc.write_archives(pages, new_folder(spark, "test")), payloads=False)
    tasks = records.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 20_000 and len(tasks) > 3


@pytest.mark.parametrize("html, text", [
    ("<article><p>one</p><div class='social-security'>two</div><div class='social-links'>no</div></article>", "one two"),
    ("<p>I love you</p><3 for ever", "I love you <3 for ever"),
    ("<p>cut off <a href='http://a", "cut off"),
    ("<main class='a b c d e1'><p>long enough</p></main><main class='a b c d f'>other</main>", "long enough"),
    ("<div>" * 100 + "<p>the deepest text</p></div></div><div>short</div>", "the deepest text"),
])
def test_article_text_stays(html, text):
    page = html_text.Page(html)
    assert page.text(None) == text


@pytest.mark.parametrize("broken", ["<a ", '<a ">" ', "<b>x", "<script ", "<!", "<div>x", '<a "'])
def test_long_broken_pages_take_little_time(broken):
    """Half a megabyte each; time that grows with the square would be hours."""
    start = time.process_time()
    html_text.Page(broken * (500_000 // len(broken))).text(None)
    assert time.process_time() - start < 10


def test_hosts_agree_on_the_article(spark):
    share_package(spark)
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='side7'><p>{side}</p></div>"
            "<div class='story s{n}'><h1>Title</h1><p>{text} &amp; <b>bo</b>ld</p><div class='comments'>Nice!</div></div><footer>F</footer></body>")
    rows = [(i, f"http://Host.example/{i}", page.format(n=i, side="short", text="long text " * 20)) for i in range(5)]
    rows.append((9, "http://host.example/9", page.format(n=9, side="much longer than the story " * 20, text="tiny  one")))
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert got.where("page_id = 9").first()["text"] == "Title tiny one & bold"


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(min, groups.values())) == [0, 100] and len(found) == 41 + 30


def test_models_on_held_out_labels(spark, data_dir):
    share_package(spark)
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    toxic = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in toxic) > 0.95 * len(toxic)
    good = quality.score_quality(docs, labels).join(labels, "doc_id").collect()
    assert sum(r["keep"] for r in good if r["quality"] == 1) > 0.97 * sum(r["quality"] == 1 for r in good)
    assert sum(not r["keep"] for r in good if r["quality"] == 0) > 0.8 * sum(r["quality"] == 0 for r in good)


def test_quality_follows_long_ngrams_of_all_letters(spark):
    share_package(spark)
    # Made up for the test.  Both scripts lie outside ASCII, and the last two texts have
    # only known letters, pairs and triples, in another order.
    good = ["раз два три раз два три"] * 9 + ["一二三四五六七八一二三四五六七八"] * 9
    texts = good + ["раз дваз дваз дваз дваз", "二三四一二三四一二三四一二三四一"]
    docs = spark.createDataFrame([(i, "xx", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(len(good))], "doc_id long, quality int, toxic int")
    found = {f: {r["doc_id"]: r["perplexity"] for r in quality.score_quality(docs, labels, frequent=f).collect()} for f in (0, 7, 1000)}
    # Which n-grams are sent to every task changes nothing.
    assert found[0] == pytest.approx(found[1000]) and found[7] == pytest.approx(found[1000])
    assert min(found[0][18], found[0][19]) > 1.1 * max(found[0][i] for i in range(18))


def test_good_documents_are_found_without_storing_texts(spark, monkeypatch):
    share_package(spark)
    stored = []
    monkeypatch.setattr(quality, "staged", lambda df, name: stored.append(df.columns) or staged(df, name))
    # Made up for the test: noise, repeated rows, ids that other texts or no text have too.
    good, noise = "one two three four five six seven", "#@ }{ ~~ ]| ^^ <> %% ]] $$ ** !!"
    rows = [(i, "en", good, i) for i in range(40)] + [(50, "en", noise, 1), (50, "en", good, 2), (50, None, good, 3), (None, None, good, 4),
                                                     (None, None, noise, 5), (60, "en", good, 6), (60, "en", good, 6), (70, "en", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, other int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    got = quality.good_documents(docs, labels)
    assert got.columns == docs.columns
    assert Counter(map(tuple, got.collect())) == Counter(r for r in rows if r[2] == good)
    assert stored and not any("text" in columns for columns in stored)


def test_ngram_probabilities_equal_a_plain_model(spark):
    text = "\n\n\n\nabracadabra abrakadabra bar cab abba\n\n\n\nbarbara"
    seen = Counter(text[i:i + 5] for i in range(len(text) - 4))
    asked = [*seen, "zzzzz", "abraz", "zabra"]
    rows = [(g, *[seen[g] if i == 0 else 0 for i in quality.SIDES]) for g in asked]
    grams = spark.createDataFrame(rows, ", ".join(["gram string", *(f"n{i} long" for i in quality.SIDES)]))
    levels, letters = {5: seen}, {g[-1] for g in asked}
    for k in (4, 3, 2, 1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])

    def probability(gram: str) -> float:
        if not gram:
            return 1 / len(letters)
        counts = levels[len(gram)]
        few = [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
        share = few[0] / (few[0] + 2 * few[1])
        less = [0] + [min(k, max(0.1, k - (k + 1) * share * few[k] / max(1, few[k - 1]))) for k in (1, 2, 3)]
        after = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        shorter = probability(gram[1:])
        if not after:
            return shorter
        n = counts[gram]
        return (n - less[min(n, 3)] + sum(less[min(m, 3)] for m in after) * shorter) / sum(after)

    for row in quality.with_probabilities(grams).collect():
        assert row["p0"] == pytest.approx(probability(row["gram"])) and row["p1"] == pytest.approx(1 / len(letters))
