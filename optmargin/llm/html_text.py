"""The visible text of web pages, laid out as a reader sees it.

A page is read into a stream of elements that open and close in proper order:
tags that HTML lets authors leave out are put in, such as the end of a
paragraph before the next one. Elements that a browser doesn't show are passed
over. The rest is laid out: blocks on lines of their own, blank lines around
paragraphs and headings, marks before list items, and table cells in columns.

Defined results: a null or empty page has an empty text; broken markup never
fails, what can't be read as a tag is text; rows that repeat give equal texts.
All columns of the input are kept, but for one named ``text``, which is replaced.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WIDEST = 40  # characters up to which the cells of a table's column are padded

# Elements by how HTML defines them: without content, with raw text inside, and never shown.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes noscript xmp".split())
UNSEEN = frozenset(
    "head script style title template noscript noframes noembed iframe audio video canvas object datalist".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header "
    "hr html li main menu nav option section summary".split()
)
# Open elements that a new one closes, and the elements that keep those outside them open.
CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "tr": ("tr", "td", "th", "caption"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "thead": ("tr", "td", "th", "caption", "tbody"),
    "tbody": ("tr", "td", "th", "caption", "thead", "tbody"),
    "tfoot": ("tr", "td", "th", "thead", "tbody"),
    "body": ("head",),
}
SCOPES = {"li": ("ul", "ol", "menu", "table"), "dt": ("dl",), "dd": ("dl",), "option": ("select", "datalist")}

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
BLANKS = re.compile(r"[ \t\n\r\f]+")


def attributes(tag: str) -> dict[str, str]:
    """Names and values of a tag's attributes; the first of one name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def shown(own: dict[str, str]) -> tuple[bool, str]:
    """Whether an element with these attributes takes part in the layout, and its visibility if it sets one."""
    rules = (rule.partition(":") for rule in own.get("style", "").lower().split(";"))
    style = {name.strip(): value.replace("!important", "").strip() for name, _, value in rules}
    return "hidden" not in own and style.get("display") != "none", style.get("visibility", "")


def elements(page: str) -> Iterator[tuple[str, str, str]]:
    """Events of a well-formed tree: ``("open", name, attributes)``, ``("close", name, "")``, ``("text", "", text)``."""
    opened: list[str] = []

    def close(names: tuple[str, ...], scope: tuple[str, ...]) -> Iterator[tuple[str, str, str]]:
        """Close the outermost of ``names`` within the innermost scope, and all in it."""
        first = None
        for at in range(len(opened) - 1, -1, -1):
            if opened[at] in scope:
                break
            if opened[at] in names:
                first = at
        while first is not None and len(opened) > first:
            yield "close", opened.pop(), ""

    end = 0
    while found := MARKUP.search(page, end):
        if found.start() > end:
            yield "text", "", html.unescape(page[end : found.start()])
        end = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            scope = ("table",) if name not in ("table", "body", "html") else ()
            if name in opened:
                innermost = len(opened) - 1 - opened[::-1].index(name)
                if not any(x in scope for x in opened[innermost + 1 :]):
                    while len(opened) > innermost:
                        yield "close", opened.pop(), ""
            continue
        if name in BLOCKS:  # a paragraph ends where a block begins
            yield from close(("p",), ("td", "th", "table", "button", "object"))
        if name in CLOSED_BY:
            yield from close(CLOSED_BY[name], SCOPES.get(name, ("table",)))
        yield "open", name, found[3]
        if name in VOID:
            yield "close", name, ""
        elif name in RAW:
            stop = re.compile(f"</{name}(?=[\\s/>])", re.I).search(page, end)
            last = stop.start() if stop else len(page)
            yield "text", "", html.unescape(page[end:last]) if name == "textarea" else page[end:last]
            yield "close", name, ""
            end = last
        else:
            opened.append(name)
    if end < len(page):
        yield "text", "", html.unescape(page[end:])
    while opened:
        yield "close", opened.pop(), ""


class Lines:
    """Text that is being laid out: finished lines, and the one that is being filled."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.parts: list[str] = []
        self.mark = ""

    def add(self, text: str) -> None:
        text = BLANKS.sub(" ", text)
        if text.startswith(" ") and (not self.parts or self.parts[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.parts.append(text)

    def end_line(self) -> None:
        line = "".join(self.parts).rstrip(" ")
        if line:
            self.done.append(self.mark + line)
            self.mark = " " * len(self.mark)
        self.parts = []

    def blank_line(self) -> None:
        self.end_line()
        if self.done and self.done[-1]:
            self.done.append("")

    def finish(self) -> list[str]:
        self.end_line()
        while self.done and not self.done[-1]:
            self.done.pop()
        return self.done


def table_lines(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells, each a list of lines, as text in columns."""
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for k, cell in enumerate(row):
            widths[k] = min(WIDEST, max([widths[k], *map(len, cell)]))
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            cells = (cell[k] if k < len(cell) else "" for cell in row)
            lines.append("  ".join(map(str.ljust, cells, widths)).rstrip())
    return lines


def visible_text(page: str) -> str:
    """Lay out one page."""
    out, outer = Lines(), []  # outer: what tables and lists around the current place have so far
    tables: list[list[list[list[str]]]] = []
    lists: list[list] = []  # kind and number of items of each open list
    hidden = preformatted = 0
    path: list[tuple[bool, bool]] = []  # for each open element, whether it is left out, and whether its text is seen
    for event, name, value in elements(page):
        if event == "open":
            own = attributes(value) if value else {}
            present, visibility = shown(own)
            seen = path[-1][1] if path else True
            if visibility:
                seen = visibility not in ("hidden", "collapse")
            path.append((name in UNSEEN or not present, seen))
            hidden += path[-1][0]
        elif event == "close":
            gone, _ = path.pop()
            hidden -= gone
            if gone:
                continue
        if hidden or event == "text" and path and not path[-1][1]:
            continue
        if event == "text":
            if preformatted:
                first, *others = value.split("\n")
                out.parts.append(first)
                for line in others:
                    out.end_line()
                    out.parts.append(line)
            else:
                out.add(value)
            continue
        if name in SPACED and not (name in ("ul", "ol") and len(lists) > (event == "close")):
            out.blank_line()
        elif name in BLOCKS or name == "br":
            out.end_line()
        if name == "pre":
            preformatted += 1 if event == "open" else -1
        elif name in ("ul", "ol"):
            if event == "open":
                start = own.get("start", "")
                lists.append([name, int(start) - 1 if re.fullmatch(r"-?[0-9]{1,9}", start) else 0])
            elif lists:
                lists.pop()
            out.mark = ""
        elif name == "li":
            out.mark = ""
            if event == "open" and lists:
                lists[-1][1] += 1
                bullet = "- " if lists[-1][0] == "ul" else f"{lists[-1][1]}. "
                out.mark = "  " * (len(lists) - 1) + bullet
        elif name == "table":
            if event == "open":
                tables.append([])
            elif tables:
                out.done += table_lines(tables.pop())
                out.blank_line()
        elif name == "tr" and event == "open" and tables:
            tables[-1].append([])
        elif name in ("td", "th") and tables:
            if event == "open":
                outer.append((out, lists))
                out, lists = Lines(), []
            elif outer:
                cell = out.finish()
                out, lists = outer.pop()
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append(cell)
    return "\n".join(out.finish())


def extract(pages: DataFrame) -> DataFrame:
    """Add the column ``text`` with what each page's ``html`` shows."""

    @F.pandas_udf(StringType())
    def lay_out(page: pd.Series) -> pd.Series:
        return page.map(visible_text)

    return pages.withColumn("text", lay_out(F.coalesce("html", F.lit(""))))
