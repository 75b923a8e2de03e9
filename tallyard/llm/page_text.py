"""Main text of web pages by removal of site templates.

Every page is read as a tree of elements, and each subtree gets a hash of its tags and text.
Subtrees that recur on different pages of a host are the site's furniture and are deleted first.
In what is left, the page's own text, tags and class names tell menus and forms from the article.
They are only a hint, so they never cost a page the part that holds most of its own text.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.text_arrays import map_slices

#: A subtree is part of the template if at least this many different pages of the host have it.
LEAST_PAGES = 5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|svg|iframe)\b.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']|\"[^\"<]*+\"|'[^'<]*+')*+)[^<>]*+>|<[!?][^<>]*+>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Words in the class, id or role of elements that hold no part of an article.
_FURNITURE = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|gdpr|menu|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|"
    r"respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[^a-z]|$)")
#: Classes, ids and roles of comments and footers, which go however long they are.
_NEVER = frozenset("comment comments comment-list comments-list comment-area comments-area comment-section "
                   "comments-section contentinfo disqus disqus_thread footer page-footer replies respond "
                   "site-footer".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
_NO_ARTICLE = frozenset("aside button dialog footer form head menu nav select".split())
_ARTICLE = frozenset(("article", "main"))
#: What an article is made of; it stays however often it recurs.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption".split())
#: Opening one of the keys ends an open element of its values, up to the nearest other container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}


class Element(NamedTuple):
    tag: str
    furniture: bool  # by its tag or names
    never: bool      # comments, a footer or a form
    inside: bool     # another article or main element holds it
    parent: int      # the number of the element around it
    first: int       # its blocks of text, from first to before last
    last: int
    digest: int


def _space(text: str) -> str:
    return " ".join((unescape(text) if "&" in text else text).split())


def parse(html: str) -> tuple[list[str], list[Element]]:
    """The blocks of text of a page in order, and its elements with the blocks that they span."""
    blocks: list[str] = []
    elements: list[Element] = []
    text: list[str] = []
    # An open element: tag, furniture, inside, first block, digests of what it holds so far, number, never.
    stack: list[tuple[str, bool, bool, int, list[bytes], int, bool]] = [("", False, False, 0, [], 0, False)]
    opened = 0

    def flush() -> None:
        if text:
            if block := _space("".join(text)):
                blocks.append(block)
                stack[-1][4].append(xxhash.xxh64_digest(block))
            text.clear()

    def close() -> None:
        tag, furniture, inside, first, held, _, never = stack.pop()
        digest = xxhash.xxh64(tag)
        digest.update(b"".join(held))
        elements.append(Element(tag, furniture, never, inside, stack[-1][5], first, len(blocks),
                                digest.intdigest()))
        stack[-1][4].append(digest.digest())

    done = 0
    for m in _MARKUP.finditer(html):
        if m.start() > done:
            text.append(html[done:m.start()])
        done = m.end()
        if not m[3] or (tag := m[3].lower()) in _INLINE:
            continue
        flush()
        if tag in _EMPTY:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            while depth and len(stack) > depth:
                close()
            continue
        if stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(tag, ()):
            close()
            while stack[-1][0] in _ENDS.get(tag, ()):
                close()
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower() if m[4] else ""
        above = stack[-1]
        opened += 1
        stack.append((tag, tag in _NO_ARTICLE or tag == "header" and not (above[2] or above[0] in _ARTICLE)
                      or bool(names and tag not in ("html", "body") and _FURNITURE.search(names)),
                      above[2] or above[0] in _ARTICLE, len(blocks), [], opened,
                      tag in ("footer", "form") or tag not in ("html", "body") and not _NEVER.isdisjoint(names.split())))
    text.append(html[done:])
    flush()
    while len(stack) > 1:
        close()
    return blocks, elements


def removable(element: Element) -> bool:
    """Whether recurrence may delete an element: no article, nothing around one, and no prose in it."""
    return (element.last > element.first and element.tag not in ("html", "body", *_ARTICLE)
            and not (element.inside and element.tag in _PROSE))


def main_text(html: str, template: Collection[int] = ()) -> str:
    """The article's blocks joined by spaces, without the subtrees of the template and furniture."""
    blocks, elements = parse(html)
    keep = np.ones(len(blocks), bool)
    articles = [e for e in elements if e.tag in _ARTICLE and not e.inside and e.last > e.first]
    if template:
        starts = np.sort([e.first for e in articles])
        ends = np.sort([e.last for e in articles])
        # A heading or line that many articles share stays among prose of the page's own.
        telling = {e.parent for e in elements
                   if e.tag in _PROSE and e.last > e.first and e.digest not in template}
        for e in elements:
            if e.digest in template and removable(e) and not (e.tag in _PROSE and e.parent in telling):
                at = np.searchsorted(starts, e.first)
                if e.inside or at == len(ends) or ends[at] > e.last:
                    keep[e.first:e.last] = False

    sizes = np.array([len(b) for b in blocks], np.int64)
    upto = np.append(0, np.cumsum(sizes * keep))
    own, apart = keep.copy(), np.zeros(len(blocks), bool)
    for e in elements:
        if e.furniture or e.never:
            if e.never or 2 * (upto[e.last] - upto[e.first]) <= upto[-1]:
                keep[e.first:e.last] = False
            if e.never or e.tag in _NO_ARTICLE:
                apart[e.first:e.last] = True
    if upto[-1] and not keep.any():  # all of it calls itself furniture
        keep = own
    within = np.zeros(len(blocks), bool)
    for e in articles:
        if not apart[e.first:e.last].all():
            within[e.first:e.last] = True
    within &= keep
    if 2 * sizes[within].sum() > sizes[keep].sum():
        keep = within
    return " ".join(b for b, k in zip(blocks, keep) if k)


def _site(host: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(host))


def _subtrees(piece: pa.RecordBatch) -> dict:
    """For each page the hashes of its removable subtrees and of its text, both mixed with its host's."""
    pages, trees = [], []
    for host, html in zip(piece.column("host").to_pylist(), piece.column("html").to_pylist()):
        blocks, elements = parse(html or "")
        pages.append(_site(host) ^ np.uint64(xxhash.xxh64_intdigest("\n".join(blocks))))
        found = np.array(list({e.digest for e in elements if removable(e)}), np.uint64)
        trees.append((found ^ _site(host)).view(np.int64))
    return {"key": piece.column("key"), "page": np.array(pages, np.uint64).view(np.int64),
            "trees": pa.array(trees, pa.list_(pa.int64()))}


def site_templates(pages: DataFrame) -> DataFrame:
    """(key, template): the subtrees of each page that recur on different pages of its host.

    pages has key, a hash of host and html, besides these.  Pages with the same text count once,
    so an article that a host holds many times is no template.
    """
    found = map_slices(pages.select("key", "host", "html"), "html", "key long, page long, trees array<long>",
                       lambda: _subtrees).dropDuplicates(["key"]).checkpoint()
    different = found.groupBy("page").agg(F.min_by("trees", "key").alias("trees"))
    recurring = (different.select(F.explode("trees").alias("tree")).groupBy("tree").count()
                 .where(F.col("count") >= LEAST_PAGES).select("tree"))
    return (found.select("key", F.explode("trees").alias("tree")).join(recurring, "tree")
            .groupBy("key").agg(F.collect_list("tree").alias("template")))


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text and n_chars, one row for each input row.

    Null and empty pages have an empty text.  Pages without a readable host share one of their own.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    named = (pages.select("page_id", "url", "html", host.alias("host"))
             .withColumn("key", F.xxhash64("host", "html")))
    joined = named.join(site_templates(named), "key", "left").select("page_id", "url", "html", "host", "template")

    def work(piece: pa.RecordBatch) -> dict:
        texts = []
        for host, html, trees in zip(*(piece.column(c).to_pylist() for c in ("host", "html", "template"))):
            template = np.array(trees or (), np.int64).view(np.uint64) ^ _site(host)
            texts.append(main_text(html or "", frozenset(template.tolist())))
        return {"page_id": piece.column("page_id"), "url": piece.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64())}

    kind = named.schema["page_id"].dataType.simpleString()
    return map_slices(joined, "html", f"page_id {kind}, url string, text string, n_chars long", lambda: work)
