"""Main text of web pages from flat blocks and a small decision tree.

A page becomes a list of text blocks, cut where a block-level element begins or ends.  Each block
is described by its words and link density, those of the blocks before and after it, whether it
lies in the page's article, and whether an element around it is boilerplate by its kind or name.
A decision tree learnt from ``labelled_blocks.csv`` (invented examples) tells main text from the rest.
"""

from __future__ import annotations

import csv
import html
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
UNREAD = "script style title template noscript svg annotation iframe object canvas audio video select textarea button datalist"
#: Elements that stand inside a line of text.
INLINE = "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output picture progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"
#: The same within a formula.
FORMULA = "math mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics"
#: Elements that hold blocks and end only where they are closed.
CONTAINERS = "article aside details dialog div dl fieldset figure footer form header main menu nav ol section table ul"
#: For other elements: those that a new one ends, if it stands in the same container.  Any also ends a paragraph.
ENDED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
#: Elements, roles, and words in class names and ids that mark boilerplate.
BOILERPLATE_TAGS = "aside dialog footer menu nav"
BOILERPLATE_ROLES = "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar"
BOILERPLATE_NAMES = (
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo promoted "
    "promotion recommended related replies responses search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets"
)
#: These too, but not inside an article, where they hold its title or a section of it.
OUTER_NAMES = "discussion header masthead topbar"
#: Of these names, those of texts about an article, which can be articles themselves.
REPLY_NAMES = "comment comments discussion disqus recommended related replies responses"
#: A class name that begins so tells what else a page has, as in "with-sidebar".
LAYOUT_PREFIXES = "has no with without"

_unread, _inline, _containers = set(UNREAD.split()), set(INLINE.split()) | set(FORMULA.split()), set(CONTAINERS.split())
_ended_by = {tag: set(ended.split()) for tag, ended in ENDED_BY.items()}
_tags, _roles, _names, _outer = (set(x.split()) for x in (BOILERPLATE_TAGS, BOILERPLATE_ROLES, BOILERPLATE_NAMES, OUTER_NAMES))
_void = {"base", "body", "col", "head", "hr", "html", "link", "meta", "param"}  # these hold no text of their own
_replies, _layout = set(REPLY_NAMES.split()), set(LAYOUT_PREFIXES.split())
# A quote holds a value only right after "=", and an open one runs to the end of the page.  Repeats never give back
# what they took, so that reading takes time in proportion to the page, however broken it is.
_VALUE = r"""(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^\s>"'][^\s>]*+))"""
_NAME = r"[^\s/>][^\s/>=]*+"
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*+=\s*+{_VALUE})?+")
_ATTRIBUTES = rf"(?:[\s/]++|{_NAME}(?:\s*+=\s*+{_VALUE})?+)*+".replace("([^", "(?:[^")
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    place: int  # 1 in the article, -1 outside it, 0 on a page without one
    boilerplate: int


#: What an element says about the text in it: nothing, that it's boilerplate unless the page's
#: article or most of the page lies in it too, or that it's boilerplate.
PLAIN, FORM, NAMED, BOILERPLATE = range(4)


class Element(NamedTuple):
    tag: str
    parent: int
    article: int  # the nearest article around it or itself, 0 for none
    kind: int


def _kind(tag: str, attributes: dict[str, str], in_article: bool) -> int:
    """What the element says about its text; ``in_article`` also holds for elements that can't be a part of the page."""
    if tag in _tags or (tag == "header" and not in_article) or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return BOILERPLATE
    if re.search(r"display\s*:\s*none", attributes.get("style", "")) or attributes.get("role", "").lower() in _roles:
        return BOILERPLATE
    words = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [w.lower() for w in _WORDS.findall(name)]
        if parts and (len(parts) == 1 or parts[0] not in _layout):
            words.update(parts)
    found = words & (_names if in_article else _names | _outer)
    if found & _replies:
        return BOILERPLATE
    return NAMED if found else FORM if tag == "form" or attributes.get("role", "").lower() == "form" else PLAIN


def _in_boilerplate(elements: list[Element], words: list[int]) -> list[bool]:
    """Whether the text directly in each element is boilerplate; ``words`` are those directly in it.

    Forms and named containers around the page's article, the one with the most words, are its
    layout.  So is a form around most of a page.
    """
    bad, own, held = [False] * len(elements), [0] * len(elements), list(words)
    for i, e in enumerate(elements[1:], 1):
        bad[i] = bad[e.parent] or e.kind == BOILERPLATE
        own[e.article] += 0 if bad[i] else words[i]
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    around, at = set(), max(range(1, len(own)), key=own.__getitem__, default=0) if any(own[1:]) else 0
    while at:
        around.add(at)
        at = elements[at].parent
    for i, e in enumerate(elements[1:], 1):
        layout = i in around or (e.kind == FORM and 2 * held[i] > held[0])
        bad[i] = bad[e.parent] or e.kind == BOILERPLATE or (e.kind != PLAIN and not layout)
    return bad


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; white space within a block is one space."""
    blocks: list[tuple[str, int, int, int]] = []  # text, words, words in links, element
    parts: list[str] = []
    linked: list[str] = []
    elements, own_words = [Element("", 0, 0, PLAIN)], [0]  # the first is the page
    open_elements, open_tags = [0], Counter()
    in_link = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            link_words = len(html.unescape(" ".join(linked)).split())
            blocks.append((text, words, link_words, open_elements[-1]))
            own_words[open_elements[-1]] += words
        parts.clear()
        linked.clear()

    def read(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    def leave(tags: set[str]) -> None:
        """Closes open elements up to the last one with one of ``tags``."""
        tag = ""
        while tag not in tags:
            tag = elements[open_elements.pop()].tag
            open_tags[tag] -= 1

    def begin(tag: str, attributes: str) -> None:
        named = {}
        for name, *values in _ATTRIBUTE.findall(attributes):
            named.setdefault(name.lower(), "".join(values))
        if elements[open_elements[-1]].tag == "p":
            leave({"p"})
        if any(open_tags[t] for t in _ended_by.get(tag, ())):
            above = next(elements[i].tag for i in reversed(open_elements) if elements[i].tag in _ended_by[tag] | _containers)
            if above not in _containers:
                leave({above})
        parent = open_elements[-1]
        is_article = tag in ("article", "main") or "articleBody" in named.get("itemprop", "").split()
        article = len(elements) if is_article else elements[parent].article
        open_elements.append(len(elements))
        open_tags[tag] += 1
        elements.append(Element(tag, parent, article, _kind(tag, named, article > 0 or tag not in _containers)))
        own_words.append(0)

    at = 0
    while found := _MARKUP.search(page, at):
        read(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in _unread and not closing and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "a":
            in_link = not closing
            continue
        if tag in _inline:
            if tag in ("br", "img"):
                parts.append(" ")
            continue
        end_block()
        in_link = False
        if not closing:
            if tag not in _void:
                begin(tag, attributes)
        elif open_tags[tag]:
            leave({tag})
    read(page[at:])
    end_block()
    bad = _in_boilerplate(elements, own_words)
    any_article = any(e.article for e in elements)
    return [Block(t, n, min(1.0, k / n), (1 if elements[i].article else -1) if any_article else 0, int(bad[i])) for t, n, k, i in blocks]


FEATURES = ("place", "boilerplate", "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "text_beside")


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """``FEATURES`` of each block; beyond the first and last there are no words.

    ``text_beside`` is the number of words outside links in the neighbour that has more of them.
    It tells a short line of a text from a label among links.
    """
    sizes = [(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)]
    text = [words * (1 - links) for words, links in sizes]
    return [(b.place, b.boilerplate, *sizes[i + 1], *sizes[i], *sizes[i + 2], max(text[i], text[i + 2])) for i, b in enumerate(blocks)]


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree: (feature, threshold, tree up to it, tree above it), or the answer."""
    if depth == 0 or main.all() or not main.any():
        return bool(main.mean() > 0.5)
    best = None
    for feature, column in enumerate(rows.T):
        values = np.unique(column)
        for threshold in (values[1:] + values[:-1]) / 2:
            low = column <= threshold
            impurity = sum(m.sum() * (1 - m.mean()) for m in (main[low], main[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, float(threshold), low
    if best is None:
        return bool(main.mean() > 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grow_tree(rows[low], main[low], depth - 1), grow_tree(rows[~low], main[~low], depth - 1)


def learnt_tree() -> tuple | bool:
    with (files(__package__) / "labelled_blocks.csv").open() as lines:
        table = [[float(row[name]) for name in (*FEATURES, "main")] for row in csv.DictReader(lines)]
    table = np.array(table)
    return grow_tree(table[:, :-1], table[:, -1] > 0)


def is_main(tree: tuple | bool, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


def main_text(page: Column) -> Column:
    """The main text of a page: its main blocks in order with an empty line between them."""
    tree = learnt_tree()

    @F.arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for value in column:  # one page at a time, as pages can be long
                blocks = page_blocks(value.as_py() or "")
                out.append("\n\n".join(b.text for b, f in zip(blocks, block_features(blocks)) if is_main(tree, f)))
            yield pa.array(out, pa.string())

    return extract(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Columns page_id, url and text for every row of ``pages`` (page_id, url, html).

    Character references are decoded.  A null or empty page, or one without main text, gives an
    empty text.  A page that breaks off is read as far as it goes.  Repeated rows get a row each,
    and other columns are ignored.
    """
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text"))


def extracted_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract_pages(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
