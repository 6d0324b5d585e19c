"""The main text of web pages, found by how text is distributed over their lines."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendspark.llm.text import read_table

# Text runs over these many lines are summed; so many empty lines part two runs.
WINDOW = 3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|select|iframe|object|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_FORMULA = "math mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics"
_INLINE = frozenset(_FORMULA.split()) | frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav footer aside form menu header dialog button head fieldset".split())
_TEXT_PARTS = frozenset("section h1 h2 h3 h4 h5 h6 p".split())
_READERS = re.compile(r"comments?|respond|disqus_thread", re.IGNORECASE)
_CONTAINERS = frozenset("blockquote center details div dl figure ol section table ul".split())
_NAMES = re.compile(r"\b(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|login"
    r"|nav|navbar|navigation|menus?|breadcrumbs?|sidebar|header|masthead|footer|comments?|replies|respond|disqus|related|recommended|share|sharing|social"
    r"|pagination|pager|search|widget|toolbar|complementary|contentinfo|skip)(?:$|[\s_-])",
    re.IGNORECASE,
)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)


def _is_aside(tag: str, rest: str, in_article: bool = False) -> bool:
    """Whether an element holds something other than the page's own text.

    Inside an article, headings and sections are often named after what they
    are about, so their ids and labels say nothing, and a class or role counts
    only as a whole.
    """
    if tag in ("html", "body", "main"):
        return False
    if tag in _ASIDE or (rest and _HIDDEN.search(rest)):
        return True
    for kind, *values in _NAMES.findall(rest) if rest else ():
        names = "".join(values)
        if in_article and tag in _TEXT_PARTS:
            known = {"class": _ASIDE_NAMES, "role": _ASIDE_NAMES, "id": _READERS}.get(kind.lower())
            if known and any(known.fullmatch(name) for name in names.split()):
                return True
        elif _ASIDE_NAMES.search(names):
            return True
    return False


def _lines(page: str) -> tuple[list[str], list[bool], list[tuple[int, ...]]]:
    """The page's blocks as lines, whether each lies in an article, and the containers around it.

    Where an element is left out, and at either end of an article, empty
    lines stand, so that a run of text can't reach over it.
    """
    lines: list[str] = []
    inside: list[bool] = []
    around: list[tuple[int, ...]] = []
    block: list[str] = []
    open_tags: list[str] = []
    containers: tuple[int, ...] = ()
    articles = 0
    left_out, depth = "", 0
    at = 0

    def end_block(gap: bool = False) -> None:
        text = " ".join(unescape("".join(block)).split())
        block.clear()
        if text:
            lines.append(text)
            inside.append(articles > 0)
            around.append(containers)
        if gap:
            lines.extend([""] * WINDOW)
            inside.extend([False] * WINDOW)
            around.extend([()] * WINDOW)

    for found in _MARKUP.finditer(page):
        if not left_out:
            block.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        end = bool(found["end"])
        if left_out:
            if tag == left_out and not found["rest"].endswith("/"):
                depth += -1 if end else 1
            # An element left open must not swallow the article behind it.
            if depth and not (tag in ("article", "main") and not end and left_out not in ("article", "main") and not _is_aside(tag, found["rest"])):
                continue
            left_out, depth = "", 0
            if end:
                continue
        if not end and tag not in _VOID and _is_aside(tag, found["rest"], articles > 0):
            end_block(gap=True)
            left_out, depth = tag, 1
        elif tag in ("article", "main"):
            end_block(gap=True)
            articles = max(0, articles + (-1 if end else 1))
        elif tag == "br":
            block.append(" ")
        elif tag not in _INLINE:
            end_block()
            if tag not in _CONTAINERS:
                continue
            if not end:
                open_tags.append(tag)
                containers += (at,)
            elif tag in open_tags:
                while open_tags.pop() != tag:
                    containers = containers[:-1]
                containers = containers[:-1]
    if not left_out:
        block.append(page[at:])
    end_block()
    return lines, inside, around


def main_text(page: str | None) -> str:
    """The text between the points where the page's text surges and where it dies away."""
    lines, inside, containers = _lines(page or "")
    sizes = np.array([len(x) for x in lines], np.int64)
    if any(inside):
        sizes[~np.array(inside)] = 0
    if not sizes.any():
        return ""
    # Text in the lines around each line: it leaves zero at a surge and returns to it at a dive.
    around = np.convolve(sizes, np.ones(WINDOW, np.int64))[WINDOW // 2 : WINDOW // 2 + len(sizes)]
    flat = np.concatenate([[0], around > 0, [0]]).astype(np.int8)
    runs = list(zip(np.flatnonzero(np.diff(flat) > 0).tolist(), np.flatnonzero(np.diff(flat) < 0).tolist(), strict=True))
    if not any(inside):
        # Without an article, the largest run of text shows where the page's own text is: in the element
        # that holds most of it.  Shorter runs there belong to it, too.
        first, last = max(runs, key=lambda run: sizes[slice(*run)].sum())
        held: dict[tuple[int, ...], int] = {}
        for place in range(first, last):
            held[containers[place]] = held.get(containers[place], 0) + int(sizes[place])
        home = max(held, key=held.__getitem__)
        runs = [r for r in runs if r == (first, last) or any(sizes[k] and _within(containers[k], home) for k in range(*r))]
    return " ".join(lines[k] for first, last in runs for k in range(first, last) if sizes[k])


def _within(place: tuple[int, ...], home: tuple[int, ...]) -> bool:
    """Whether a line lies in an element; in the page itself only what no other element holds."""
    return place[: len(home)] == home if home else not place


@F.arrow_udf(StringType())
def extract(pages: pa.Array) -> pa.Array:
    """The main text of each page; a null page has none."""
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def main_texts(pages: DataFrame) -> DataFrame:
    """For each page its main text: page_id, url, text and n_chars.

    Markup is stripped first, along with menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles, comments and hidden elements.
    What is left is a row of lines, one for each block, with gaps where
    something was taken out.  Text lengths summed over a sliding window of
    lines show where text surges and where it dies away; all lines between
    are kept, short ones too.  If the page has an article, only its lines
    count; else those in the element that holds most of the largest run.
    Null and empty pages give an empty text, and repeated rows stay.
    """
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_texts(read_table(spark, location, "pages"))
