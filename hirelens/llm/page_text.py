"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of element paths.  A node matters
if its content differs from page to page, or if its inner structure does; what
a site repeats on its pages is noise.  Each page then loses the branches that
matter little, and those whose element or class says menu, advert and the like.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hirelens.llm.site_trust import host_of

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that end with their start tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements and words in class, id or role that mark a branch as no part of the main text.
NOISE_ELEMENTS = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"}
NOISE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "replies", "share", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "widget"}
MAIN_ELEMENTS = {"article", "main"}
# Elements that hold the main text whatever their class, id or role says.
UNMARKED = {"html", "body", "main"}
# Elements whose class, id and role describe the page, not a place in it.
PAGE_ELEMENTS = {"html", "body", "main", "article"}
# Classes such as has-sidebar or no-ads describe a layout around the main text.
_LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    """An open element: whether its kind or its words mark it as noise, and whether it holds an article (1) or main (2)."""

    tag: str
    path: int = 0
    parent: Element | None = None
    by_kind: bool = False
    by_words: bool = False
    in_main: bool = False
    inner: int = 0
    holds: int = 0
    noise: bool = False
    spared: bool = False
    main: bool = False

    def hold(self, what: int) -> None:
        """Note for this element and those around it that they hold an article or main element."""
        at = self
        while at is not None and at.holds < what and not at.by_kind:
            at.holds = what
            at = at.parent

    def settle(self, least: int) -> None:
        """Decide on noise and main text, after the parent.  Words do not mark what holds ``least`` or more.

        An article that words speak against is kept, but does not displace the text around it.
        """
        around = self.parent or _NOTHING
        kept = self.by_words and self.holds >= least
        self.noise = around.noise or self.by_kind or self.by_words and not kept and self.tag != "article"
        self.spared = around.spared or kept and self.holds < 2
        self.main = around.main or self.tag in MAIN_ELEMENTS and not self.by_words and not self.spared


_NOTHING = Element("")


@dataclass
class Block:
    """A run of text in one block element."""

    element: Element
    parts: list[str] = field(default_factory=list)

    @property
    def path(self) -> int:
        return self.element.path

    @property
    def noise(self) -> bool:
        """Whether an element around the text marks it as no part of the main text."""
        return self.element.noise

    @property
    def main(self) -> bool:
        """Whether the text lies in the article."""
        return self.element.main

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=100_000)
def _step(trail: int, name: str) -> int:
    """The hash of a path that goes on with ``name``; paths of any length stay apart."""
    return _hash(f"{trail}/{name}")


def _style(attributes: str) -> str:
    """Class, id and role as one text, with numbers left out: post-17 and post-18 are the same kind of place."""
    return "".join(sorted("." + re.sub(r"\d+", "", "".join(a[1:])) for a in _ATTRIBUTE.findall(attributes)))


def _words_mark(attributes: str) -> bool:
    """Whether class, id or role has a noise word."""
    words = " ".join("".join(m[1:]) for m in _ATTRIBUTE.findall(attributes)) if attributes else ""
    if not words:
        return False
    words = re.sub(r"([a-z])([A-Z])", r"\1-\2", words).lower()
    named = lambda x: not NOISE_WORDS.isdisjoint(re.split(r"[^a-z]+", x))
    return named(words) and named(_LAYOUT.sub(" ", words))


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; end tags may be missing, and the page may break off anywhere.

    Noise words do not mark an element that holds a main element, nor one that
    holds an article if the page has no other article.
    """
    root = Element("")
    found, elements, stack = [Block(root)], [root], [root]
    at = 0

    for m in _MARKUP.finditer(page):
        found[-1].parts.append(page[at: m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        by_words = not m[2] and tag not in UNMARKED and bool(m[4].strip()) and _words_mark(m[4])
        if tag in INLINE and not by_words:
            # Only marked inline elements are kept open; plain ones inside them end first.
            if stack[-1].tag == tag and not m[2]:
                stack[-1].inner += 1
            elif stack[-1].tag == tag and stack[-1].inner:
                stack[-1].inner -= 1
            elif stack[-1].tag == tag:
                stack.pop()
                found.append(Block(stack[-1]))
            continue
        if tag in VOID:
            if tag not in INLINE:
                found[-1].parts.append(" ")
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
                found.append(Block(stack[-1]))
            continue
        if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1].tag == tag:
            stack.pop()
        around = stack[-1]
        style = _style(m[4]) if m[4] and tag not in PAGE_ELEMENTS else ""
        by_kind = tag in NOISE_ELEMENTS or tag == "header" and not around.in_main
        element = Element(tag, _step(around.path, tag + style), around, by_kind, by_words,
                          around.in_main or tag in MAIN_ELEMENTS)
        if tag in MAIN_ELEMENTS:
            element.hold(2 if tag == "main" else 1)
        stack.append(element)
        elements.append(element)
        found.append(Block(element))
    rest = page[at:]
    # A tag that the page's end cuts off is no text.
    found[-1].parts.append(rest[: m.start()] if (m := re.search(r"<[a-zA-Z/!][^<>]*\Z", rest)) else rest)
    for least in (2, 1):
        for element in elements:
            element.settle(least)
        if not root.holds or any(e.main and not e.noise for e in elements):
            break
    return found


HOST_SHARES = 64


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, path, n_pages, importance): the merged element paths of each host's pages.

    ``pages`` has (host, html).  Pages of a host with the same text count as
    one, so an article under many addresses does not look like what a site
    repeats.  Content importance is one minus the mean normalised entropy of a
    text over the host's pages: 0 if every page has the same text there, 1 if
    none repeats.  Presentation importance is the normalised entropy of how
    many blocks the path has on a page.  The larger of the two counts.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, page in zip(frame["host"], frame["html"], strict=True):
                seen: dict[int, list[str]] = {}
                for b in blocks(page):
                    if not b.noise and (text := b.text):
                        seen.setdefault(b.path, []).append(text)
                content = _hash(" ".join(sorted(t for texts in seen.values() for t in texts)))
                parts = [(path, _hash(t), len(texts)) for path, texts in seen.items() for t in sorted(set(texts))]
                rows.append((host, content, *([p[k] for p in parts] for k in range(3))))
            yield pd.DataFrame(rows, columns=["host", "content", "path", "text", "size"])

    read = pages.mapInPandas(run, "host string, content long, path array<long>, text array<long>, size array<int>")
    distinct = read.groupBy("host", "content").agg(F.min(F.struct("path", "text", "size")).alias("page"))
    parts = distinct.select("host", F.posexplode_outer(F.arrays_zip("page.path", "page.text", "page.size")).alias("at", "part"))
    parts = parts.select("host", "at", "part.path", "part.text", "part.size")
    sizes = parts.where("coalesce(at, 0) = 0").groupBy("host").agg(F.count("*").alias("all_pages"))
    parts = parts.where("at is not null")
    log_all = F.log(F.greatest(F.col("all_pages"), F.lit(2)))
    by_text = parts.groupBy("host", "path", "text").agg(F.count("*").alias("n")).groupBy("host", "path").agg(
        F.sum(F.log("n")).alias("entropy"), F.count("*").alias("texts"), F.max("n").alias("n_pages"))
    by_size = parts.groupBy("host", "path", "size").agg((F.count("*") / F.col("size")).alias("n")).groupBy("host", "path").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("sum"))
    return by_text.join(by_size, ["host", "path"]).join(sizes, "host").select(
        "host", "path", "n_pages", F.greatest(
            1 - F.col("entropy") / F.col("texts") / log_all,
            F.least((F.log("n") - F.col("sum") / F.col("n")) / log_all, F.lit(0.5))).alias("importance"))


def main_text(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 3) -> DataFrame:
    """(page_id, url, text) of every page: its blocks joined by single spaces.

    A path is cut from a host's pages if its importance is below
    ``least_importance`` and one of its texts stands on ``least_pages``
    different pages or more.  A page with an article or main element keeps
    only what lies in it.  White space inside a block becomes one space.  A
    null page gives an empty text; repeated rows are handled each.
    """
    located = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    noise = style_tree(located.select("host", "html")).where(
        (F.col("importance") < least_importance) & (F.col("n_pages") >= least_pages))
    # Every share of a host's pages gets its own copy of the host's paths, so a large host is spread over many tasks.
    noise = noise.groupBy("host").agg(F.collect_set("path").alias("noise")).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))))
    shared = located.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SHARES)).cast("int"))
    joined = shared.join(noise, ["host", "share"], "left").select("page_id", "url", "html", "noise")
    schema = StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType())])

    def extract(page: str, noisy: set[int]) -> str:
        left = [b for b in blocks(page) if not b.noise and b.path not in noisy]
        texts = [(b.main, t) for b in left if (t := b.text)]
        in_main = [t for main, t in texts if main]
        return " ".join(in_main or [t for _, t in texts])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            noisy = [set() if x is None else set(x) for x in frame["noise"]]
            text = [extract(p, n) for p, n in zip(frame["html"], noisy, strict=True)]
            yield frame[["page_id", "url"]].assign(text=pd.Series(text, index=frame.index, dtype=object))

    return joined.mapInPandas(run, schema)
