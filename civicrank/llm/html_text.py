"""Visible text of web pages, laid out as a reader sees it.

Each page is parsed into a tree, closing the elements that HTML lets authors
leave open, and rendered: blocks start on lines of their own with blank lines
around paragraphs, list items get bullets or numbers and indentation, and
table cells line up in columns.  What a browser does not show (head, scripts,
styles, comments, hidden elements) is left out; everything else is kept,
navigation and footers included.

Cases: a null page gives null; markup that is cut off, unclosed or wrongly
nested is read as browsers read it; plain text comes out as text; elements
nested deeper than ``MAX_DEPTH`` become siblings, as in browsers; the result
column replaces one of the same name, and other columns pass through.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.sources.tables import read_table

MAX_DEPTH = 256

# Cells longer than this do not widen their column.
MAX_COLUMN = 40

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
SPACES = re.compile(r"[ \t\n\r\f]+")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW_TEXT = frozenset("script style textarea title noscript iframe xmp".split())
UNSEEN = frozenset("head title script style template noscript iframe datalist object audio video canvas".split())

# Parts of drawings and formulas that are not displayed.  The same names mean
# nothing elsewhere, nor in HTML inside a drawing.
NOT_DRAWN = {
    "svg": frozenset("defs desc metadata symbol clippath mask marker pattern filter lineargradient radialgradient".split()),
    "math": frozenset("annotation annotation-xml".split()),
    "foreignobject": frozenset(),
}
DRAWING = re.compile(r"<(?:svg|math)[\s/>]", re.I)
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
LINES = frozenset(
    "address article aside body caption center dd details dialog div dt figcaption footer form header html legend li main "
    "menu nav option section summary tbody tfoot thead tr".split()
)
HEAD_ONLY = frozenset("base link meta title style script template noscript head".split())

# An element that starts closes these open ones, down to the nearest barrier.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
} | dict.fromkeys((PARAGRAPHS | LINES) - set("li dt dd option tr tbody tfoot thead html body".split()), ({"p"}, {"td", "th", "li", "button", "table"}))
TABLE_PARTS = frozenset("table caption tbody thead tfoot tr td th".split())


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        for key, *values in ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape("".join(values))
        return None

    def visible(self) -> bool:
        if self.tag in UNSEEN:
            return False
        if not self.attributes:
            return True
        if "hidden" in self.attributes.lower() and (self.attribute("hidden") is not None or (self.tag == "input" and (self.attribute("type") or "").lower() == "hidden")):
            return False
        return "style" not in self.attributes.lower() or not HIDING_STYLE.search(self.attribute("style") or "")


def parse(html: str) -> Node:
    """The tree of a page."""
    root = Node("html")
    stack, at = [root], 0
    drawings = DRAWING.search(html) is not None

    def close(names: set[str] | frozenset[str], barriers: set[str] | frozenset[str]) -> None:
        """Close the outermost open element of ``names`` within a barrier."""
        cut = 0
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in barriers:
                break
            if stack[k].tag in names:
                cut = k
        if cut:
            del stack[cut:]

    while at < len(html):
        found = TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            if stack[-1].tag == "head" and not text.isspace():
                stack.pop()
            stack[-1].children.append(unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag == "br":
                stack[-1].children.append(Node("br"))
            else:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].tag == tag:
                        del stack[k:]
                        break
                    if stack[k].tag in ("table", "td", "th", "caption") and tag not in TABLE_PARTS:
                        break
            continue
        if tag in ("html", "body"):
            close({"head"}, set())
            if tag == "body" and HIDING_STYLE.search(attributes):
                stack[-1].children.append(node := Node(tag, attributes))
                stack.append(node)
            continue
        if stack[-1].tag == "head" and tag not in HEAD_ONLY:
            stack.pop()
        if tag in CLOSES:
            close(*CLOSES[tag])
        around = next((n.tag for n in reversed(stack) if n.tag in NOT_DRAWN), "") if drawings else ""
        if tag in NOT_DRAWN.get(around, ()):
            attributes = f" hidden {attributes}"
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if attributes.endswith("/") and (around in ("svg", "math") or tag in ("svg", "math")):
            continue
        if tag in RAW_TEXT:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            if tag in ("textarea", "xmp"):
                node.children.append(unescape(html[at : end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(node)
    return root


class Page:
    """Lines of text, as blocks and inline text fill them."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = False
        self.indent, self.mark = "", ""

    def text(self, text: str) -> None:
        text = SPACES.sub(" ", text)
        self.line += text.lstrip(" ") if not self.line or self.line[-1] == " " else text

    def end_line(self, gap: bool = False) -> None:
        line = self.line.rstrip(" ")
        if line:
            self.put(line)
        self.line = ""
        self.gap |= gap

    def put(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        lead = self.indent[: len(self.indent) - len(self.mark)] + self.mark
        self.lines.append((lead + line).rstrip() if line else "")
        self.mark = ""

    def render(self, node: Node) -> None:
        for child in node.children:
            if isinstance(child, str):
                self.text(child)
            elif child.visible():
                self.element(child)

    def element(self, node: Node) -> None:
        tag = node.tag
        if tag == "br":
            if self.line.strip():
                self.end_line()
            else:
                self.gap = True
        elif tag in PARAGRAPHS or tag in LINES:
            # A list inside another one continues it without a blank line.
            gap = tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.indent)
            self.end_line(gap)
            if tag in ("ul", "ol", "menu"):
                self.items(node)
            elif tag == "table":
                self.table(node)
            elif tag == "pre":
                for line in "".join(strings(node)).strip("\n").split("\n"):
                    self.put(line.rstrip())
            elif tag in ("dd", "blockquote"):
                self.indented(node, "  ")
            else:
                self.render(node)
            self.end_line(gap)
        elif tag == "mfrac":
            for k, part in enumerate(c for c in node.children if not isinstance(c, str) and c.visible()):
                self.text("/" if k else "")
                self.element(part)
        elif tag in ("textarea", "select", "button", "text"):
            self.text(" ")
            self.render(node)
            self.text(" ")
        elif tag == "input":
            if (node.attribute("type") or "").lower() in ("submit", "button", "reset"):
                self.text(f" {node.attribute('value') or ''} ")
        else:
            self.render(node)

    def indented(self, node: Node, lead: str, mark: str = "") -> None:
        outer, unused = self.indent, self.mark
        self.indent, self.mark = outer + lead, unused + mark
        self.render(node)
        self.end_line()
        self.indent, self.mark = outer, ""

    def items(self, node: Node) -> None:
        start = node.attribute("start") or "1"
        number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
        for child in node.children:
            if isinstance(child, str):
                self.text(child)
            elif child.tag != "li":
                if child.visible():
                    self.element(child)
            else:
                if child.visible():
                    self.end_line()
                    mark = f"{number}. " if node.tag == "ol" else "- "
                    self.indented(child, " " * len(mark), mark)
                number += 1

    def table(self, node: Node) -> None:
        rows: list[list[list[str]]] = []
        for row in table_rows(node, self):
            cells: list[list[str]] = []
            for cell in row.children:
                if isinstance(cell, str) or not cell.visible():
                    continue
                inner = Page()
                inner.render(cell)
                inner.end_line()
                span = cell.attribute("colspan") or "1"
                cells += [inner.lines, *[[]] * (min(int(span), 100) - 1 if re.fullmatch(r"\d{1,4}", span) else 0)]
            rows.append(cells)
        widths = [max((len(line) for cell in column for line in cell if len(line) <= MAX_COLUMN), default=0) for column in zip_longest(*rows, fillvalue=[])]
        for cells in rows:
            for parts in zip_longest(*cells, fillvalue=""):
                line = "  ".join(part.ljust(width) for part, width in zip(parts, widths, strict=False)).rstrip()
                if line:
                    self.put(line)


def strings(node: Node) -> list[str]:
    """All text under a node, as written."""
    out: list[str] = []
    for child in node.children:
        if isinstance(child, str):
            out.append(child)
        elif child.tag == "br":
            out.append("\n")
        elif child.visible():
            out += strings(child)
    return out


def table_rows(node: Node, page: Page) -> list[Node]:
    """The rows of a table.  What stands outside them is shown before it."""
    rows = []
    for child in node.children:
        if isinstance(child, str):
            page.text(child)
        elif not child.visible():
            continue
        elif child.tag == "tr":
            rows.append(child)
        elif child.tag in ("tbody", "thead", "tfoot"):
            rows += table_rows(child, page)
        elif child.tag in ("td", "th"):
            rows.append(row := Node("tr"))
            row.children.append(child)
        else:
            page.element(child)
    page.end_line()
    return rows


def page_text(html: str) -> str:
    """The visible text of one page."""
    page = Page()
    page.render(parse(html))
    page.end_line()
    return "\n".join(page.lines).replace("\xa0", " ")


def visible_text(html: Column) -> Column:
    """The visible text of a column of pages."""

    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(page_text, na_action="ignore")

    return F.pandas_udf(texts, "string")(html)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html, any other columns) with their visible ``text`` in
    place of the markup."""
    others = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]
    return pages.select(*others, visible_text(F.col("html")).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every stored page."""
    return extract_text(read_table(spark, data_dir, "pages"))
