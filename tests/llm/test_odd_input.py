"""Empty tables, nulls, repeated rows and clashing column names."""

from __future__ import annotations

import os

import pytest

from gridlayers.llm import bpe, common_lines, fill_in_middle, filter_audit, html_text, mixing, near_documents, near_vectors, nearest, quality, repeats, toxicity, warc
from gridlayers.llm.storage import new_folder, share_package

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, node string, size string, slot int, hash int"
PAGES = "page_id long, url string, html string, host int, path int, same int"
VECTORS = "vec_id long, embedding array<float>, label int, id int, v int, cell string"
LABELS = "doc_id long, quality int, toxic int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.WORD_VOCABULARY)

JOBS = {
    "encode": (DOCS, lambda d, _: bpe.encode_documents(d, TOKENIZER)),
    "digests": (DOCS, lambda d, _: bpe.encoding_digests(d, TOKENIZER)),
    "mix": (DOCS, lambda d, _: mixing.mixed_documents(d)),
    "near documents": (DOCS, lambda d, _: near_documents.near_documents(d)),
    "repeats": (DOCS, lambda d, _: repeats.removal_report(d)),
    "without repeats": (DOCS, lambda d, _: repeats.without_repeats(d)),
    "common lines": (DOCS, lambda d, _: common_lines.without_common_lines(d)),
    "fill in middle": (DOCS, lambda d, _: fill_in_middle.fill_in_middle(d)),
    "toxicity": (DOCS, toxicity.score_toxicity),
    "quality": (DOCS, quality.score_quality),
    "html": (PAGES, lambda d, _: html_text.extract_main_text(d)),
    "warc": (PAGES, lambda d, _: warc.read_archives(warc.write_archives(d, new_folder(d.sparkSession, "test")))),
    "near vectors": (VECTORS, lambda d, _: near_vectors.link_vectors(d)),
}
ROWS = {
    DOCS: [(1, None, None, None, None, 7, "x", "y", 1, 2), (1, "", "en", "a", 0, 7, "x", "y", 1, 2), (None, "b c", None, "a", 3, 7, "x", "y", 1, 2),
           (2, " \t\n", "en", None, 3, 7, "x", "y", 1, 2), (3, "word " * 30_000, "en", "b", 1, 7, "x", "y", 1, 2),
           (4, "same words here", "de", "b", 1, 7, "x", "y", 1, 2), (4, "same words here", "de", "b", 1, 7, "x", "y", 1, 2)],
    PAGES: [(1, None, None, 1, 1, 1), (None, "x", "", 1, 1, 1), (2, "http://a/b", "<p>x", 1, 1, 1), (2, "http://a/b", "<p>x", 1, 1, 1), (3, "http://a", "<" * 5000, 1, 1, 1)],
    VECTORS: [(1, None, 1, 1, 1, "x"), (2, [0.0, 0.0], 1, 1, 1, "x"), (3, [1.0, None], 1, 1, 1, "x"), (4, [1.0, 2.0], 1, 1, 1, "x"),
              (4, [1.0, 2.0], 1, 1, 1, "x"), (None, [2.0, 4.0], 1, 1, 1, "x"), (5, [float("nan"), 1.0], 1, 1, 1, "x"), (6, [1.0], 1, 1, 1, "x")],
}


def test_audit_of_odd_rows(spark):
    share_package(spark)
    labels = spark.createDataFrame([(1, None, 1), (1, 1, 0), (None, 1, 1)], LABELS)
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    # A null text is an empty one; repeated rows are no copies of each other.
    found = filter_audit.failures(spark.createDataFrame(ROWS[DOCS], DOCS), labels)
    assert sorted(map(tuple, found.collect())) == [
        ("", "A", 2, 1, 1), ("de", "A", 2, 0, 0), ("en", "A", 2, 1, 1), ("en", "B", 1, 0, 0)]


@pytest.mark.parametrize("name", JOBS)
def test_one_row_for_each_row(spark, name):
    share_package(spark)
    schema, job = JOBS[name]
    labels = spark.createDataFrame([], LABELS)
    assert job(spark.createDataFrame([], schema), labels).count() == 0
    assert job(spark.createDataFrame(ROWS[schema], schema), labels).count() == len(ROWS[schema])


def test_nearest_of_odd_vectors(spark):
    share_package(spark)
    empty = spark.createDataFrame([], VECTORS)
    assert nearest.nearest_neighbours(empty, empty).count() == 0
    rows = spark.createDataFrame(ROWS[VECTORS] + [(9, [3.0, 1.0], 1, 1, 1, "x")], VECTORS)
    found = nearest.nearest_neighbours(rows, rows.where("vec_id in (4, 9)"), k=2)
    assert sorted(map(tuple, found.collect())) == [(4, 1, 9, 5.0), (9, 1, 4, 5.0), (9, 2, 4, 5.0)]


def test_vectors_link_by_cosine_and_copies_count(spark):
    share_package(spark)
    got = {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in
           near_vectors.link_vectors(spark.createDataFrame(ROWS[VECTORS], VECTORS)).where("n_links > 0").collect()}
    assert got == {(4, 2, 4, True), (None, 2, 4, False)}
