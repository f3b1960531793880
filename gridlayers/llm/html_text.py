"""Main text of web pages, found by the paths that a host's pages agree on.

One page alone is weak evidence of where its article sits: a long sidebar or a
short article misleads any score.  Pages of one host share templates, though.
So every page names its best-scoring container by a generalised path of tags
and classes, the host's pages vote on that path, and each page is read again at
the path that won.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.llm.storage import corpus_table
from gridlayers.operators.joins import join_dimension

#: Hosts whose winning paths are sent to every task (about 100 bytes each).
MAX_BROADCAST_HOSTS = 500_000
#: A longer path is told by its hash, so that deep pages need no more than their length.
LONGEST_PATH = 1_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^>]*)>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("article body div main section td".split())
BLOCKS = CONTAINERS | set(
    "address aside blockquote br dd dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr "
    "html li nav ol p pre table tbody tfoot th thead tr ul".split()
)
#: Elements that an open paragraph ends at.
ENDS_PARAGRAPH = BLOCKS - set("br dd dt li tbody td tfoot th thead tr".split())
SKIPPED_TAGS = set("aside button dialog footer form head header menu nav select".split())
SKIPPED_ROLES = set("alert banner complementary contentinfo dialog navigation search".split())
SKIPPED_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted promotion related replies respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar".split()
)

#: What names of such parts are put together with; "social-security" is none of them.
STRUCTURE_WORDS = set(
    "area bar block body bottom box button buttons center col column container content desktop entry fixed form global "
    "group heading inner item items label left link links list main mobile outer overlay page panel post posts primary "
    "right row secondary section site slot small sticky text title top unit widget wrap wrapper zone".split()
)


@lru_cache(10_000)
def names_no_article(name: str) -> bool:
    """Whether a class or id names a menu, an advert or the like."""
    words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
    return not words.isdisjoint(SKIPPED_WORDS) and words <= SKIPPED_WORDS | STRUCTURE_WORDS


class Page:
    """Elements and text pieces of one page, read leniently.

    ``pieces`` holds (element, text) in page order, and None where a block
    begins or ends.  Text inside menus, adverts and the like is left out.  Reading takes
    time in proportion to the page's length, however its tags are nested or broken.
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.paths = ["#page"], [0], [""]
        # The container that each element lies in (or is), and whether a link is between them.
        self.homes, self.linked = [0], [False]
        self.pieces: list[tuple[int, str] | None] = []
        skipped, stack, opened, at = [False], [0], Counter(), 0

        def close(tag: str) -> None:
            while True:
                gone = self.tags[stack.pop()]
                opened[gone] -= 1
                if gone == tag:
                    return

        # The mark added at the end closes a tag that was cut off there.
        for m in TOKEN.finditer(html + ">"):
            if m.start() > at and not skipped[stack[-1]]:
                self.pieces.append((stack[-1], html[at:m.start()]))
            at = m.end()
            if not m[3]:
                continue
            tag = m[3].lower()
            if tag in BLOCKS:
                self.pieces.append(None)
            if m[2]:
                if opened[tag]:
                    close(tag)
                continue
            if tag in ENDS_PARAGRAPH and opened["p"]:
                close("p")
            if tag in VOID or m[4].endswith("/") and tag not in BLOCKS:
                continue
            label, skip = self._label(tag, m[4])
            up = stack[-1]
            holds = tag in CONTAINERS
            self.paths.append(self._below(self.paths[up], label) if holds else self.paths[up])
            self.homes.append(len(self.tags) if holds else self.homes[up])
            self.linked.append(not holds and (tag == "a" or self.linked[up]))
            stack.append(len(self.tags))
            self.tags.append(tag)
            self.parents.append(up)
            skipped.append(skip or skipped[up])
            opened[tag] += 1
        if at < len(html) and not skipped[stack[-1]]:
            self.pieces.append((stack[-1], html[at:]))

    @staticmethod
    def _below(path: str, label: str) -> str:
        path = f"{path}/{label}"
        return path if len(path) <= LONGEST_PATH else "#" + blake2b(path.encode("utf-8", "replace"), digest_size=16).hexdigest()

    @staticmethod
    def _label(tag: str, attributes: str) -> tuple[str, bool]:
        """The generalised name of an element, and whether it is no article text."""
        skip, classes = tag in SKIPPED_TAGS, []
        if attributes and not attributes.isspace():
            for name, *values in ATTRIBUTE.findall(attributes):
                name, value = name.lower(), "".join(values).lower()
                words = value.split()
                if name == "class":
                    classes = sorted({re.sub(r"\d+", "#", w) for w in words})
                skip |= name == "hidden" or name == "aria-hidden" and value == "true"
                skip |= name == "role" and not SKIPPED_ROLES.isdisjoint(words)
                if name in ("class", "id") and tag not in ("html", "body", "article", "main"):
                    skip |= any(map(names_no_article, words))
        return ".".join([tag, *classes]), skip

    def best_container(self) -> tuple[str, float] | None:
        """Path and score of the container that holds most running text."""
        score: Counter = Counter()
        for piece in self.pieces:
            if piece is None:
                continue
            node, text = piece
            size, home = len(text.strip()), self.homes[node]
            if not size or self.linked[node]:
                continue
            score[home] += size
            up = self.homes[self.parents[home]]
            if up:
                score[up] += size / 2
        for node in score:
            score[node] *= 1.5 if self.tags[node] in ("article", "main") else 1
        if not score:
            return None
        node = max(score, key=lambda n: (score[n], -n))
        return self.paths[node], float(score[node])

    def text(self, path: str | None) -> str:
        """Text of the elements at ``path``; where the page has none, of its
        own best container."""
        if path is None or path not in self.paths:
            best = self.best_container()
            if best is None:
                return ""
            path = best[0]
        inside = [False] * len(self.tags)
        for node, own in enumerate(self.paths):
            inside[node] = own == path or node > 0 and inside[self.parents[node]]
        blocks, block = [], []
        for piece in [*self.pieces, None]:
            if piece is None:
                if block:
                    words = unescape("".join(block)).split()
                    if words:
                        blocks.append(" ".join(words))
                    block = []
            elif inside[piece[0]]:
                block.append(piece[1])
        return " ".join(blocks)


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(host, *best) for host, html in zip(batch["host"], batch["html"])
                 if html and (best := Page(html).best_container())]
        yield pd.DataFrame(found, columns=["host", "path", "score"])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [Page(html).text(path or None) if html else "" for path, html in zip(batch["path"], batch["html"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                            "n_chars": [len(t) for t in texts]})


def host_paths(pages: DataFrame) -> DataFrame:
    """The path on which most pages of each host agree: (host, path).

    Each page has one vote; ties go to the path with more text, then to the
    first by code points.
    """
    votes = pages.select("host", "html").mapInPandas(_votes, "host string, path string, score double")
    return (
        votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("score")).alias("score"))
        .groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), -F.col("score"), "path")).alias("path"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars (code points).  Null or empty html
    gives an empty text; pages without a url vote together as one host.
    Repeated rows stay, other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    joined = join_dimension(pages, host_paths(pages), "host", "left", MAX_BROADCAST_HOSTS)
    fields = {f.name: f.dataType.simpleString() for f in pages.schema}
    return joined.select("page_id", "url", "html", "path").mapInPandas(
        _texts, f"page_id {fields['page_id']}, url string, text string, n_chars long")


def main_text_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(corpus_table(spark, source_dir, "pages"))
