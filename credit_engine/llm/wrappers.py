"""Main text of web pages by wrappers inferred per host.

The pages of a host are aligned by the nesting of their block elements.  A text
that all pages with the same place have there is part of the wrapper; all other
texts fill slots.  Some pages may lack a place, and a page may have several
texts at one.  Copies of a page say nothing about what a site repeats, so pages
with equal texts count once.  Wrappers are merged by counting, so a host of any
size never comes together in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NUMBER = re.compile(r"\d+")

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "select", "button"}
#: Elements inside a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that mark what surrounds an article.
ASIDE = {"nav", "footer", "aside", "form", "head", "dialog"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|cookies?|consent|notice|alert|popup|modal"
    r"|newsletter|subscribe|share|sharing|social|related|comments?|repl(?:y|ies)|disqus|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
MAIN = {"article", "main"}


def blocks_of(html: str | None) -> list[tuple[int, bool, bool, str]]:
    """Blocks of text in page order: place in the nesting, in the main element, beside the article, text."""
    html = html or ""
    blocks: list[tuple[int, bool, bool, str]] = []
    nesting: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    line: list[str] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            blocks.append((*nesting[-1][1:], text))
        line.clear()

    def close(tag: str, within: tuple[str, ...] = ()) -> None:
        for k in range(len(nesting) - 1, 0, -1):
            if nesting[k][0] == tag:
                del nesting[k:]
                return
            if nesting[k][0] in within:
                return

    at = 0
    while found := _TOKEN.search(html, at):
        line.append(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        names = " ".join(x.strip("\"'") for x in _NAMES.findall(attributes)) if "=" in attributes else ""
        beside = bool(names and tag not in ("html", "body", "main") and ASIDE_NAMES.search(names))
        if tag in INLINE and not beside and not (closing and any(x[0] == tag for x in nesting[-3:])):
            if tag == "br":
                line.append(" ")
            continue
        end_block()
        if closing:
            close(tag)
            continue
        if tag in EMPTY:
            continue
        close("p", ("table", "td", "li", "blockquote"))
        if tag in ("li", "td", "tr", "dt", "dd", "option"):
            close(tag, ("ul", "ol", "table", "dl"))
        if tag in MAIN:  # an article never lies in a menu that was left open
            close("nav", ("div", "section"))
        _, place, main, aside = nesting[-1]
        label = _NUMBER.sub("0", f"{tag} {names}")
        aside = aside or beside or tag in ASIDE or (tag == "header" and not main)
        place = xxh3_64_intdigest(label.encode("utf-8", "surrogatepass"), place) >> 1
        nesting.append((tag, place, main or tag in MAIN or "role" in attributes and names.split()[-1:] == ["main"], aside))
    line.append(html[at:])
    end_block()
    return blocks


def _hash(*parts: str) -> int:
    return xxh3_64_intdigest("\n".join(parts).encode("utf-8", "surrogatepass")) >> 1


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[tuple[str, int, int, int], bool] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            blocks = [(place, _hash(text)) for place, _, aside, text in blocks_of(html.as_py()) if not aside]
            page, places = _hash(*(f"{place} {text}" for place, text in blocks)), set()
            for place, text in dict.fromkeys(blocks):
                found[host, page, place, text] = place not in places
                places.add(place)
        columns = [pa.array([k[i] for k in found], pa.int64() if i else pa.string()) for i in range(4)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([int(x) for x in found.values()], pa.int64())], ["host", "page", "place", "text", "first"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, place, text`` (a hash) of what three or more different pages of a host repeat, from pages with ``host`` and ``html``."""
    texts = pages.select("host", "html").mapInArrow(_texts, "host string, page long, place long, text long, first long").distinct()
    counts = texts.groupBy("host", "place", "text").agg(F.count("*").alias("n"), F.sum("first").alias("first"))
    places = counts.groupBy("host", "place").agg(F.sum("first").alias("pages"))
    return counts.where("n >= 3").join(places, ["host", "place"]).where("n = pages").select("host", "place", "text")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for html, fixed in zip(batch.column("html"), batch.column("fixed").to_pylist()):
            blocks = [x for x in blocks_of(html.as_py()) if not x[2]]
            known = {(x["place"], x["text"]) for x in fixed or ()}
            region = [x for x in blocks if x[1]] or blocks
            out.append("\n".join(x[3] for x in region if not known or (x[0], _hash(x[3])) not in known))
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(out, pa.string())], ["page", "text"])


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``page`` (a struct of the other input columns) and ``text``, the blocks of its main text by line.

    A page gives the slots of its host's wrapper, and only those inside an
    article or main element if it has one with text.  What the host repeats on
    all pages is left out.  Null, empty and textless pages have an empty text.
    Pages without a URL share one wrapper.  Equal rows get equal results.
    """
    others = [pages[f"`{c}`"] for c in pages.columns if c != html]
    host = F.coalesce(F.lower(F.regexp_extract(pages[f"`{url}`"], r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = pages.select(F.struct(*others).alias("page"), host.alias("host"), pages[f"`{html}`"].alias("html"))
    fixed = infer_wrappers(rows).groupBy("host").agg(F.collect_list(F.struct("place", "text")).alias("fixed"))
    return rows.join(fixed, "host", "left").select("page", "html", "fixed").mapInArrow(_extract, f"page {rows.schema['page'].dataType.simpleString()}, text string")
