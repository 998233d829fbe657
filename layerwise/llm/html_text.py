"""Visible text of web pages, laid out as a browser would order it.

Tags are read with the standard parser into a tree; end tags that HTML lets authors leave out are
implied, and whatever stands in a table outside its cells moves before the table. The tree is then
rendered: hidden elements are skipped, white space is folded, blocks
stand on lines of their own with paragraphs set apart, list items are marked and indented, and the
cells of a table are padded so that columns line up. Elements may be nested to any depth.

Defined results: a null or empty page gives an empty text. Broken markup is rendered as far as it
can be read; unclosed elements end with the page. Repeated rows repeat their text. An empty table
gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import share_package

HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "select",
          "datalist", "textarea", "audio", "video", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote",
          "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "section", "article", "header", "footer", "main", "nav",
                   "aside", "address", "form", "fieldset", "li", "dt", "dd", "tr", "td", "th",
                   "caption", "thead", "tbody", "tfoot", "details", "summary", "figcaption"}
# An opening tag ends these open elements, up to the nearest of the given ancestors.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
# Any other tag, and any text, ends an open head.
IN_HEAD = {"base", "link", "meta", "title", "script", "style", "template", "noscript"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
# Only these hold rows or cells, and only rows, cells and captions may stand in them.
TABLE_FRAME = ROW_GROUPS | {"table", "tr"}
TABLE_PARTS = ROW_GROUPS | {"tr", "td", "th", "caption", "colgroup", "col"}
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "td", "th", "tr", "caption", "thead", "tbody", "tfoot"}
REMOVED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
FOLDED = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Node:
    tag: str
    hidden: bool = False  # with all that it holds
    veiled: bool = False  # only its own text; elements in it may be visible again
    start: int = 1  # number of the first item, if it is a numbered list
    children: list = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.count = Counter({"html": 1})  # open elements by tag

    def _close(self, depth: int) -> None:
        """End the open elements from ``depth`` on."""
        self.count.subtract(n.tag for n in self.open[depth:])
        del self.open[depth:]

    def _end(self, tags: set[str], within: set[str]) -> None:
        if not any(self.count[tag] > 0 for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self._close(depth)
                return
            if self.open[depth].tag in within:
                return

    def _add(self, child: Node | str) -> None:
        """Append to the open element, or before the table if it may not stand in there."""
        at = len(self.open) - 1
        if child.strip() if isinstance(child, str) else child.tag not in TABLE_PARTS | {"table"}:
            while at > 0 and self.open[at].tag in TABLE_FRAME:
                at -= 1
        if at < len(self.open) - 1 and self.open[at + 1].tag == "table":
            self.open[at].children.insert(-1, child)
        else:
            self.open[-1].children.append(child)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(-1)
        if tag == "form" and self.open[-1].tag in TABLE_FRAME:
            return  # it holds no content there; rows and cells stay in the table
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, {"td", "th", "li", "div", "table"})
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag in TABLE_PARTS and self.count["table"] > 0:
            while self.open[-1].tag not in TABLE_FRAME:
                self._close(-1)
        given = dict(attrs)
        style, start = given.get("style") or "", given.get("start") or ""
        hidden = tag in HIDDEN or "hidden" in given or bool(REMOVED.search(style))
        visibility = VISIBILITY.search(style)
        veiled = visibility[1].lower() != "visible" if visibility else self.open[-1].veiled
        node = Node(tag, hidden, veiled, int(start) if re.fullmatch(r"-?\d{1,9}", start, re.A) else 1)
        self._add(node)
        if tag not in VOID:
            self.open.append(node)
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set() if tag == "table" else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(-1)
        if not self.open[-1].veiled:
            self._add(data)


# The steps below render parts of an element by yielding the step for each part and getting its result
# back. A list of waiting steps takes the place of nested calls, whose depth Python limits.
Step = Generator["Step", object, object]


def _run(step: Step) -> object:
    waiting, result = [step], None
    while waiting:
        try:
            inner = waiting[-1].send(result)
        except StopIteration as done:
            waiting.pop()
            result = done.value
        else:
            waiting.append(inner)
            result = None
    return result


def _table(table: Node) -> Step:
    """Rows of padded cells; a cell is rendered on one line."""
    rows, waiting, above = [], table.children[::-1], []
    while waiting:
        child = waiting.pop()
        if isinstance(child, str) or child.hidden:
            continue
        if child.tag == "tr":
            cells = [c for c in child.children if isinstance(c, Node) and not c.hidden]
            rows.append([])
            for cell in cells:
                rows[-1].append(" ".join(" ".join((yield _lines(cell))).split()))
        elif child.tag in ("thead", "tbody", "tfoot"):
            waiting += child.children[::-1]
        else:
            above += yield _lines(child)
    columns = max(map(len, rows), default=0)
    widths = [max((len(r[i]) for r in rows if i < len(r)), default=0) for i in range(columns)]
    return above + ["  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows]


def _lines(node: Node) -> Step:
    """Rendered lines of the content of ``node``; empty lines keep blocks apart."""
    lines, current, number = [], [], node.start - 1

    def flush() -> None:
        text = FOLDED.sub(" ", "".join(current)).replace(" \v", "\v").replace("\v ", "\v").strip()
        current.clear()
        if text:
            lines.extend(part.strip() for part in text.split("\v"))

    def inline(child: Node | str) -> Step:
        nonlocal number
        if isinstance(child, str):
            current.append(child.replace("\v", " "))
        elif child.hidden:
            return
        elif child.tag == "br":
            current.append("\v")
        elif child.tag not in BLOCKS:
            for part in child.children:
                yield inline(part)
        else:
            flush()
            if child.tag == "pre":
                inner = _plain(child).strip("\n").split("\n")
            else:
                inner = yield _table(child) if child.tag == "table" else _lines(child)
            if child.tag == "li":
                number += 1
                mark = f"{number}. " if node.tag == "ol" else "- "
                inner = [(mark if i == 0 else " " * len(mark)) + x for i, x in enumerate(inner)]
            apart = child.tag in SPACED and node.tag != "li"
            if apart and lines and lines[-1]:
                lines.append("")
            lines.extend(inner)
            if apart and inner:
                lines.append("")

    for child in node.children:
        yield inline(child)
    flush()
    while lines and not lines[-1].strip():
        lines.pop()
    return lines


def _plain(node: Node) -> str:
    """The text in ``node`` with its white space as it is."""
    out, waiting = [], node.children[::-1]
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            out.append(child)
        elif child.tag == "br":
            out.append("\n")
        elif not child.hidden:
            waiting += child.children[::-1]
    return "".join(out)


def visible_text(html: str | None) -> str:
    """The visible text of one page."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(line.rstrip() for line in _run(_lines(builder.root))).strip("\n")


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and the visible text of every page."""
    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(visible_text, na_action=None)

    return share_package(pages).select(key, text(F.col(html)).alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"))
