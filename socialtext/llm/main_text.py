"""The main text of web pages, as a maximum-scoring subsequence.

A page is a sequence of words and tags. Words score above zero and tags below,
the more so the more often labelled pages have them outside the main text. The
contiguous run of blocks with the greatest sum is the content; one linear scan
finds it. Elements that never hold an article's text are left out first, so an
advert in the middle of an article does not cut it in two.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.llm.example_pages import EXAMPLE_PAGES
from socialtext.llm.tables import read
from socialtext.session import ensure_importable

# Elements that do not break a line of text.
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr
math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics""".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose next sibling of the same name ends them.
ENDED_BY_NEXT = set("dd dt li option p td th tr".split())
# Elements that hold no text of an article.
NEVER_TEXT = set("""annotation aside audio button canvas datalist dialog footer form head iframe menu nav noscript object
script select style svg template textarea title video""".split())
# Words in class, id and role names that mark menus, notices, adverts and reader comments.
MARKS = set("""ad ads advert advertisement advertising advertorial adverts alert banner breadcrumb breadcrumbs
comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager
pagination popup promo promoted promotion recommended related replies respond search share sharing sidebar signup
sitenav skip social sponsor sponsored subscribe toolbar topbar widget""".split())
# Words that such names add to a mark. Any other word gives a name another sense: "has-comments", "market-share".
PARTS = set("""actions area article articles aside bar block blocks blog body bottom box btn button buttons byline card
center close col column component container content desktop display element entry facebook feed field fixed form
global google grid group head header heading holder horizontal icon icons id image img inline inner input item items js
latest law layout left level link links list lists main message middle mobile module news outer overlay page panel
placeholder policy popular post posts primary rail reader readers recent region right root row secondary section site
sites slot small space sticky stories story sub submit tag tags text thread title toggle tools top twitter ul unit user
vertical video view web wp wrap wrapper zone""".split())
# The id of a heading or paragraph is made from what it says.
NAMED_BY_TEXT = set("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre table td th tr".split())
# Elements that readers' comments may use for themselves, but that menus and adverts never contain.
ARTICLE = {"article", "main"}
COMMENT_MARKS = {"comment", "comments", "commentlist", "discussion", "disqus", "replies", "respond"}

Weights = dict[tuple[str, str], float]


def marks_in(names: list[str]) -> set[str]:
    """The marks among names that consist of nothing but marks and words for parts of a page."""
    words = [set(re.findall(r"[^\W\d_]+", name)) for name in names]
    return {mark for name in words if name <= MARKS | PARTS for mark in name & MARKS}


@dataclass
class Block:
    """A line of text, with the words and tags that came up to its end."""
    inside: set[str] = field(default_factory=set)
    parts: list[str] = field(default_factory=list)
    tokens: Counter = field(default_factory=Counter)
    last_kind: str = ""

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Blocks(HTMLParser):
    """Cuts a page into blocks; text in elements that are left out is skipped."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.left_out = 0
        self.within = Counter()
        self.found: set[str] = set()
        self.has_post = False
        self.blocks = [Block()]
        self.feed(html)
        self.close()

    def _new_block(self) -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block())
        self.blocks[-1].inside = {t for t in ARTICLE if self.within[t]}

    def _why_left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in ("html", "body", "main"):
            return ""
        values = dict(attrs)
        styles, names = ((" ".join(values.get(k) or "" for k in keys)).lower().split() for keys in (("class", "role"), ("id",)))
        in_article = any(self.within[t] for t in ARTICLE)
        if in_article:
            # Studies have a section of this name.
            styles, names = ([n for n in some if n != "discussion"] for some in (styles, names))
        named = set() if tag in NAMED_BY_TEXT else marks_in(names)
        if tag == "section" and in_article:
            named &= COMMENT_MARKS
        marks = marks_in(styles) | named
        if tag == "article":
            # Comments follow the article they are about; without one, they are what the page has to say.
            comment = bool(marks & COMMENT_MARKS)
            self.has_post |= not comment
            return "comments" if comment and self.has_post else ""
        if marks & COMMENT_MARKS:
            return "comments"
        if tag in NEVER_TEXT or tag == "header" and not self.within["article"]:
            return "part"
        hidden = "hidden" in values or re.search(r"display\s*:\s*none", values.get("style") or "")
        return "part" if hidden or marks else ""

    def _pop(self) -> None:
        tag, why = self.open.pop()
        self.left_out -= bool(why)
        self.within[tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDED_BY_NEXT and self.open and self.open[-1][0] == tag:
            self._pop()
        why = self._why_left_out(tag, attrs)
        if tag in ARTICLE and not why and self.left_out and all(w != "comments" for _, w in self.open):
            # The mark was on a wrapper of the whole page, or its end tag is missing.
            self.open = [(t, "") for t, _ in self.open]
            self.left_out = 0
        if not self.left_out:
            if tag not in INLINE:
                self._new_block()
            self.blocks[-1].tokens[tag] += 1
        if tag in VOID:
            return
        self.open.append((tag, why))
        self.left_out += bool(why)
        self.within[tag] += 1
        if tag in ARTICLE and not self.left_out:
            self.found.add(tag)
            self.blocks[-1].inside.add(tag)

    def handle_endtag(self, tag: str) -> None:
        if all(t != tag for t, _ in self.open):
            return
        while self.open[-1][0] != tag:
            self._pop()
        self._pop()
        if not self.left_out:
            if tag not in INLINE:
                self._new_block()
            self.blocks[-1].tokens[tag] += 1

    def handle_data(self, data: str) -> None:
        if not self.left_out and (self.blocks[-1].parts or not data.isspace()):
            self.blocks[-1].parts.append(data)
            kind = "linked word" if self.within["a"] else "word"
            self.blocks[-1].tokens[kind] += len(re.findall(r"\w+", data))
            if not data.isspace():
                self.blocks[-1].last_kind = kind


def _blocks(html: str) -> list[tuple[str, str, Counter]]:
    """(place, text, tokens) of each block; the place tells whether the page marks its article and the block is in it."""
    page = Blocks(html)
    for b in page.blocks:
        # A line of signs alone, such as a row of stars, counts as a word; signs between links do not.
        if b.last_kind and not b.tokens["word"] + b.tokens["linked word"]:
            b.tokens[b.last_kind] += 1
    marked = next((t for t in ("article", "main") if t in page.found), None)
    return [("page" if not marked else "article" if marked in b.inside else "outside", b.text, b.tokens)
            for b in page.blocks]


def learned_weights(pages: Iterable[tuple[str, str]]) -> Weights:
    """Scores of words and tags by place, from pages labelled with their main text.

    A word scores the logarithm of how much more often it is content than not,
    plus one; a tag the same the other way round and below zero.
    """
    content, other = Counter(), Counter()
    for html, text in pages:
        lines = set(text.split("\n"))
        for place, block, tokens in _blocks(html):
            (content if block in lines else other).update({(place, t): n for t, n in tokens.items()})
    return {key: log(1 + content[key] / (other[key] + 0.5)) if "word" in key[1]
            else -log(1 + other[key] / (content[key] + 0.5)) for key in content | other}


def main_text(html: str | None, weights: Weights) -> str:
    """The page's best contiguous region, one line a block; empty if there is no text."""
    if not html:
        return ""
    blocks = _blocks(html)
    usual = {True: log(2), False: -log(2)}
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for k, (place, _, tokens) in enumerate(blocks):
        if total <= 0:
            total, start = 0.0, k
            tokens = Counter({t: n for t, n in tokens.items() if "word" in t})
        total += sum(n * weights.get((place, t), usual["word" in t]) for t, n in tokens.items())
        if total > best:
            best, region = total, (start, k + 1)
    return "\n".join(text for _, text, _ in blocks[slice(*region)] if text)


@cache
def default_weights() -> Weights:
    return learned_weights(EXAMPLE_PAGES)


def extracted(html: Column, weights: Weights | None = None) -> Column:
    """``main_text`` of each page; null counts as an empty page."""
    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        known = weights or default_weights()
        return pd.Series([main_text(p if isinstance(p, str) else None, known) for p in pages], dtype=object)

    return of(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without what stands around it."""
    ensure_importable(spark)
    return (read(spark, root, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
