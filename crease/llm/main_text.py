"""Main text of web pages by their line-block distribution.

A page becomes lines of text, one for each block. The lengths of the lines are
summed in a window that slides over the lines of each box of the page. The
article starts where these sums surge over a threshold taken from the page's own
sums, and ends at the last such line before they dive to nothing. All lines
between the two points are kept, short ones too. Names of elements and classes
only help to leave out parts inside the article, such as adverts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines in the sliding window; as many lines without text end an article.
WINDOW = 3
#: Share of a page's largest sum at which the text surges, and the characters that are always enough.
SURGE, ENOUGH = 1 / 3, 80

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|textarea|svg|iframe|select"
#: Elements that hold menus, headers, footers, sidebars and forms.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
#: Words in a class, id or role that mark such parts, notices, adverts and reader comments.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "header", "menu", "nav",
    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related", "respond", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Words behind such a mark that leave its meaning, as in "ad-box"; "share-price" is no mark.
LAYOUT = {
    "area", "bar", "block", "body", "box", "button", "buttons", "container", "content", "form", "icons", "inner", "item",
    "items", "label", "links", "list", "posts", "section", "signup", "slot", "text", "unit", "wrap", "wrapper",
}
#: Elements that may be marked so as a whole.
MARKED = {"div", "section", "ul", "ol", "dl", "table", "p", "article", "details", "figure"}
#: Elements that start and end a line.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
#: Blocks that hold others; text right inside one may be a paragraph of its parent.
BOXES = {"div", "main", "section"}
#: Elements that hold an article as a whole.
WHOLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*)(?P<rest>(?:[^"'<>]|"[^"<]*"|'[^'<]*')*+|[^<>]*)(?:>|\Z|(?=<))""",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


def _aside(name: str, rest: str) -> bool:
    """Whether an element is named or marked as something beside the article."""
    if name in ASIDE:
        return True
    if name not in MARKED or "=" not in rest:
        return False
    for mark in " ".join(NAMED.findall(rest)).lower().replace('"', " ").replace("'", " ").split():
        words = [w for w in re.split(r"[^a-z0-9]+", mark) if w and not w[0].isdigit()]
        while len(words) > 1 and words[-1] in LAYOUT:
            words.pop()
        if words and words[-1] in MARKS:
            return True
    return False


@dataclass(frozen=True)
class Line:
    """A line of a page, with the length of its text and the box that it stands in."""

    text: str = ""
    size: int = 0
    box: int = 0
    heading: bool = False


def _wrappers(page: str) -> set[int]:
    """Where marked elements start that hold the article, such as a layout "has-sidebar".

    They hold the largest article element. Readers' comments can be article
    elements too, so marked ones count only if there are no others and they are
    not inside a marked part. Without any, a wrapper holds a main element or
    more than half of the text outside links.
    """
    found: list[dict] = []
    opened: dict[str, list[dict]] = {name: [] for name in MARKED | WHOLE}
    size = at = link = marked = depth = 0
    aside = ""

    def close(name: str, end: int) -> None:
        nonlocal marked
        if opened[name]:
            element = opened[name].pop()
            element["end"], element["size"] = end, size - element["size"]
            marked -= element["marked"]

    for tag in MARKUP.finditer(page):
        if not link and not aside:
            size += len(page[at : tag.start()].strip())
        at = tag.end()
        name, ends, rest = (tag["name"] or "").lower(), bool(tag["end"]), tag["rest"] or ""
        if aside:
            if name == aside:
                depth += -1 if ends else 1
                aside = aside if depth else ""
        elif name == "a":
            link = 0 if ends else 1
        elif name in ASIDE and not ends and not rest.endswith("/"):
            aside, depth = name, 1
        elif name in opened:
            link = 0
            if ends or name == "p":
                close(name, at)
            if not ends and not rest.endswith("/"):
                element = {"name": name, "start": tag.start(), "size": size, "marked": _aside(name, rest), "inside": marked > 0}
                marked += element["marked"]
                opened[name].append(element)
                found.append(element)
        elif name in BLOCKS:
            link = 0
    if not link and not aside:
        size += len(page[at:].strip())
    for name, elements in opened.items():
        while elements:
            close(name, len(page))

    articles = [e for e in found if e["name"] == "article" and not e["marked"]]
    articles = articles or [e for e in found if e["name"] == "article" and not e["inside"]]
    centre = max(articles or [e for e in found if e["name"] == "main"], key=lambda e: e["size"], default=None)
    return {
        e["start"]
        for e in found
        if e["marked"]
        and (centre and e["start"] <= centre["start"] and e["end"] >= centre["end"] or not articles and 2 * e["size"] > size)
    }


def text_lines(page: str) -> tuple[list[Line], list[int]]:
    """The lines of a page, and the parent of every box; outside an article links have no size.

    Box 0 is the page itself, and an article element is one box with all it holds.
    Parts beside the article are left out. Those between two lines leave one
    empty line if they are inside an article or between text blocks of one
    parent, and else a whole window of them, as does the edge of an article.
    """
    lines: list[Line] = []
    parts: list[str] = []
    plain = link = whole = article = 0
    heading = False
    skipped, depth = "", 0
    boxes, parents, direct = [0], [0], True  # the open boxes, and whether text is right inside the last
    last: set[int] = set()  # the boxes of which the last text is a block
    left_out: set[int] = set()  # the boxes from which parts were left out since
    gap_due = False
    wrappers: set[int] | None = None

    def beside(name: str, tag: re.Match) -> bool:
        nonlocal wrappers
        rest = tag["rest"] or ""
        if rest.endswith("/") or not _aside(name, rest) or name == "header" and whole:
            return False
        if name in ASIDE:
            return True
        wrappers = _wrappers(page) if wrappers is None else wrappers
        return tag.start() not in wrappers

    def close(gap: int = 0) -> None:
        nonlocal plain, heading
        text = " ".join("".join(parts).split())
        if text:
            lines.append(Line(text, plain, article if whole else boxes[-1], heading))
        parts.clear()
        plain, heading = 0, False
        lines.extend([Line()] * gap)

    def read(text: str) -> None:
        nonlocal plain, last, gap_due
        if not skipped and text:
            text = html.unescape(text)
            if text.strip():
                here = set(boxes[-2:] if direct else boxes[-1:])
                if gap_due:
                    lines.extend([Line()] * (1 if left_out <= last & here else WINDOW))
                    left_out.clear()
                    gap_due = False
                last = here
            parts.append(text)
            plain += 0 if link and not whole else len(text.strip())

    at = 0
    for tag in MARKUP.finditer(page):
        read(page[at : tag.start()])
        at = tag.end()
        name, ends = (tag["name"] or "").lower(), bool(tag["end"])
        if skipped:
            if name == skipped:
                depth += -1 if ends else (0 if name == "p" else 1)
                skipped = skipped if depth else ""
            continue
        if name == "a":
            link = 0 if ends else 1
        elif not ends and beside(name, tag):
            close()
            gap_due = True
            if not whole:
                left_out.add(boxes[-1])
            skipped, depth = name, 1
        elif name == "article":
            close(0 if whole > (1 if ends else 0) else WINDOW)
            if not whole and not ends:
                article = len(parents)
                parents.append(0)
            whole = max(0, whole + (-1 if ends else 1))
            link = 0
        elif name in BLOCKS or name == "header":
            close(WINDOW if name == "main" and not whole else 0)
            link = 0
            heading = name in HEADINGS and not ends
            direct = ends or name in BOXES
            if name in BOXES and not ends:
                parents.append(boxes[-1])
                boxes.append(len(parents) - 1)
            elif name in BOXES and len(boxes) > 1:
                boxes.pop()
        elif name in ("br", "td", "th"):
            parts.append(" ")
    read(page[at:])
    close()
    return lines, parents


def line_levels(lines: list[Line], parents: list[int]) -> list[int]:
    """The level of every line: the largest sum of a window in its box, or in a box around it.

    A box with a single line is a line of its parent if that has only lines. The
    page as a whole lends its level to no box. Lines of links only have level 0,
    and a heading has at least that of the next line.
    """
    count = [0] * len(parents)
    for line in lines:
        count[line.box] += bool(line.text)
    single: list[list[int]] = [[] for _ in parents]
    plain = [True] * len(parents)
    unit = list(range(len(parents)))
    for box in range(len(parents) - 1, 0, -1):  # boxes come after their parents
        if plain[box]:
            for inner in single[box]:
                unit[inner] = box
            count[box] += len(single[box])
        if plain[box] and count[box] == 1:
            single[parents[box]].append(box)
        elif count[box] or not plain[box]:
            plain[parents[box]] = False
    for box in range(1, len(parents)):
        unit[box] = unit[unit[box]]

    sizes: list[list[int]] = [[] for _ in parents]
    for line in lines:
        if line.text:
            sizes[unit[line.box]].append(line.size)
    level = [max((sum(own[i : i + WINDOW]) for i in range(len(own))), default=0) for own in sizes]
    for box in range(1, len(parents)):
        if parents[box]:
            level[box] = max(level[box], level[parents[box]])

    levels, following = [0] * len(lines), 0
    for i in range(len(lines) - 1, -1, -1):
        if lines[i].size:
            levels[i] = max(level[unit[lines[i].box]], following if lines[i].heading else 0)
        if lines[i].text:
            following = levels[i]
    return levels


def article_span(sizes: list[int], levels: list[int]) -> tuple[int, int]:
    """First line of the article and the line after its last.

    Both ends are lines whose level reaches the threshold, no window between them is
    without text, and no other such span has more text; of equal ones the first counts.
    """
    surge = min(SURGE * max(levels, default=0), ENOUGH)
    best, most = (0, 0), 0
    start = end = empty = total = inside = 0
    for i, size in enumerate(sizes):
        empty = 0 if size else empty + 1
        if empty == WINDOW:
            total = 0
        if levels[i] and levels[i] >= surge:
            if not total:
                start = i
                inside = 0
            total, end = total + inside + size, i + 1
            inside = 0
            if total > most:
                best, most = (start, end), total
        else:
            inside += size
    return best


def main_text(page: str) -> str:
    """The lines from the surge to the dive, joined by empty lines."""
    lines, parents = text_lines(page)
    start, end = article_span([line.size for line in lines], line_levels(lines, parents))
    return "\n\n".join(line.text for line in lines[start:end] if line.text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``, to every page.

    Character references are decoded and white space in a line becomes one
    space. Pages without an article, or with null or empty ``html``, have an
    empty text. Returns ``page_id``, ``url`` and ``text``; repeated rows stay and
    other columns are not read.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], schema=schema)

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the whole ``pages`` table and its length."""
    found = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
