"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of a page is one line.  Menus, forms,
adverts and other page furniture are left out, and text of links counts as no
length.  Lengths are summed over a sliding window of lines: the article is
where the sums surge from nothing and stay up until they dive to nothing
again.  Stretches inside one article or main element belong together.  Of
several stretches the one with most text is kept whole, so short paragraphs and
linked lines inside it survive and isolated lines elsewhere do not.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import add_text_columns
from riskloom.sources.tables import read_table

#: Lines in one sliding sum.
WINDOW = 3

#: Comments, declarations and elements whose content is never page text; unclosed ones reach to the end of the page.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object|canvas)\b(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*')*+|[^>]*)>")
#: Put after a page, so that a tag left open ends there and is not searched for again from every later bracket.
_LAST = "<br>"
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that can hold a whole part of a page, and so have to be followed from start to end tag.
_CONTAINERS = frozenset("article aside blockquote details dialog div dl fieldset footer form header main menu nav ol section table ul".split())
_FURNITURE = frozenset("aside dialog footer form menu nav".split())
_ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Names in class, id or role that mark furniture built from plain elements.
_NAMES = (r"(?:ads?|advert[^\W_]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
          r"pagination|popup|promo[^\W_]*|related|replies|search|share|sharing|sidebar|social|sponsor[^\W_]*|subscribe|toolbar|widgets?)")
#: Words that may stand beside such a name; any other word, as in has-sidebar or related-work, gives it another meaning.
_BESIDE = r"(?:site|page|main|top|bottom|list|area|box|bar|block|container|wrapper|links|buttons|posts|articles|form)"
_MARK = re.compile(rf"(?:{_BESIDE}[-_])*{_NAMES}(?:[-_](?:{_NAMES}|{_BESIDE}))*", re.I)


def _marked(attributes: str) -> bool:
    """True if a whole class, id or role names furniture."""
    return any(_MARK.fullmatch(name) for found in _ATTRIBUTE.findall(attributes) for name in "".join(found).split())


def _lines(page: str) -> list[tuple[str, int, int]]:
    """The page's blocks in order, without furniture: (text, its length without links, the element it belongs to).

    Articles have positive numbers, main elements negative ones; 0 is outside both.
    """
    lines: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked = 0
    link = False
    # Furniture elements in order of their start: whether they count as such, and the one around them.
    counts, around = [False], [0]
    opened: list[tuple[str, int, int]] = []
    inside = owner = owners = 0
    begun: set[str] = set()
    # Elements that are furniture by definition.
    fixed: set[int] = set()

    def end_line() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                lines.append((text, max(0, len(text) - linked), owner, inside))
            parts.clear()
        linked = 0

    page += _LAST
    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * link
        at = tag.end()
        closing, name = tag[1], tag[2].lower()
        if name in _INLINE:
            if name == "a":
                link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        end_line()
        link = False
        if name not in _CONTAINERS:
            continue
        if not closing:
            opened.append((name, inside, owner))
            content = name in ("article", "main")
            if content and name not in begun:
                # What holds the page's article is layout, whatever its name; later articles in furniture are comments or other pages.
                holders = []
                k = inside
                while k:
                    holders.append(k)
                    k = around[k]
                if fixed.isdisjoint(holders):
                    begun.add(name)
                    for k in holders:
                        counts[k] = False
            # A header inside an article holds the article's own title; an article inside another can be a comment.
            if name in _FURNITURE or name == "header" and not owner or (not content or name == "article" and owner > 0) and _marked(tag[3]):
                if name in _FURNITURE and name != "form":
                    fixed.add(len(counts))
                counts.append(True)
                around.append(inside)
                inside = len(counts) - 1
            # Articles inside an article are part of it.
            if content and owner <= 0:
                owners += 1
                owner = owners if name == "article" else -owners
        elif any(x[0] == name for x in opened):
            while True:
                last, inside, owner = opened.pop()
                if last == name:
                    break
    parts.append(page[at:])
    end_line()
    for k in range(1, len(counts)):
        counts[k] = counts[k] or counts[around[k]]
    return [(text, size, owner) for text, size, owner, k in lines if not counts[k]]


def _stretches(sizes: list[int], window: int) -> list[tuple[int, int]]:
    """Ranges of lines from a surge of the sliding sums to the last line with text before they dive."""
    found: list[tuple[int, int]] = []
    for i, size in enumerate(sizes):
        if size:
            if found and i - found[-1][1] < window:
                found[-1] = found[-1][0], i + 1
            else:
                found.append((i, i + 1))
    return found


def main_text(page: str, window: int = WINDOW) -> str:
    """Blocks of the page's article, joined by an empty line; an empty string if there is none."""
    lines = _lines(_HIDDEN.sub(" ", page + _LAST))
    found = _stretches([size for _, size, _ in lines], window)
    ends = {lines[i][2]: b for a, b in found for i in range(a, b) if lines[i][1] and lines[i][2]}
    joined: list[tuple[int, int]] = []
    reach = 0
    for a, b in found:
        if a < reach:
            joined[-1] = joined[-1][0], b
        else:
            joined.append((a, b))
        reach = max([reach, *(ends.get(lines[i][2], 0) for i in range(a, b))])
    if not joined:
        return ""
    a, b = max(joined, key=lambda x: sum(size for _, size, _ in lines[slice(*x)]))
    # Linked lines at either end of an article, such as its heading, are part of it.
    while a and lines[a - 1][2] == lines[a][2] > 0:
        a -= 1
    while b < len(lines) and lines[b][2] == lines[b - 1][2] > 0:
        b += 1
    return "\n\n".join(text for text, _, _ in lines[a:b])


def with_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page; empty for null, empty and article-free pages."""
    return add_text_columns(pages, source, "text string", lambda texts: [pa.array([main_text(t) for t in texts.to_pylist()], pa.string())])


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = with_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
