"""Visible text of web pages, laid out as a reader sees it.

A tree is built with the end tags that HTML lets authors leave out, what a
browser would not show is passed over, and the rest is rendered: paragraphs and
headings stand apart, lists keep their marks and depth, and table cells line up
in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.frames import pick

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas".split())
#: What a head may hold; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template head".split())
#: Parts of drawings and formulas that are not drawn themselves.
NOT_DRAWN = frozenset("defs symbol desc metadata annotation annotation-xml".split())
#: Blocks with a blank line around them, and those that only start a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
PLAIN = frozenset("address article aside body center details dd dialog div dt fieldset figcaption footer form header hgroup "
                  "html legend li main menu nav option search section summary tbody tfoot thead tr caption".split())
#: A start tag ends these open elements, unless one of the others stands between.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr"),
    "tbody": ("thead tbody tfoot", "table"), "tfoot": ("thead tbody tfoot", "table"), "thead": ("thead tbody tfoot", "table"),
    "body": ("head", "html"),
} | {tag: ("p", "td th li table button") for tag in (SPACED | PLAIN) - set("li dt dd option tr body html tbody tfoot thead".split())}
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\f\r]+")


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self, parent: str) -> bool:
        has = self.attributes
        if self.tag in HIDDEN or "hidden" in has or _NOT_SHOWN.search(has.get("style") or ""):
            return False
        return not (self.tag == "dialog" and "open" not in has or parent == "closed details" and self.tag != "summary")


class TreeBuilder(HTMLParser):
    """``root`` holds the page; tags that never end, or end twice, do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", {})
        self.open = [self.root]
        #: Where elements of each tag stand among the open ones, so that no end tag has to search them.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def _enter(self, node: Node) -> None:
        self.places[node.tag].append(len(self.open))
        self.open.append(node)

    def _leave(self, place: int) -> None:
        """Closes the open elements from ``place`` on."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _last(self, tags: str) -> int:
        return max((self.places[tag][-1] for tag in tags.split() if self.places[tag]), default=0)

    def _end(self, tags: str, limits: str) -> None:
        place = self._last(tags)
        if place and place >= self._last(limits):
            self._leave(place)

    def _drawing(self) -> bool:
        return self._last("svg math") > 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._leave(len(self.open) - 1)
        if tag in ENDS:
            self._end(*ENDS[tag])
        node = Node(tag, dict(attrs))
        if tag in NOT_DRAWN and self._drawing():
            node.attributes["hidden"] = None
        elif tag == "text" and self._drawing():
            # Labels of a drawing stand apart.
            self.open[-1].children.append(" ")
        self.open[-1].children.append(node)
        if tag not in VOID:
            self._enter(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self._drawing():
            self._leave(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, "" if tag in ("table", "body", "html") else "table" if tag in ENDS else "td th table")

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\f\r"):
            self._leave(len(self.open) - 1)
        self.open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)


def whole_number(node: Node, name: str, default: int) -> int:
    """The number in an attribute, or ``default`` without one."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", node.attributes.get(name) or "")
    return int(found[1]) if found else default


class Flow:
    """Lines of text in the making."""

    def __init__(self, node: Node | None = None, mark: str = ""):
        self.node, self.mark = node, mark
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False
        self.rows: list[list[list[str]]] = []
        #: By column, the rows that a cell above still reaches into, and the columns taken in the current row.
        self.below: dict[int, int] = {}
        self.taken: set[int] = set()
        self.item = whole_number(node, "start", 1) - 1 if node is not None and node.tag == "ol" else 0

    def begin_row(self) -> None:
        self.taken = set(self.below)
        self.below = {column: left - 1 for column, left in self.below.items() if left > 1}
        self.rows.append([])
        self._skip_taken()

    def add_cell(self, cell: Node, lines: list[str]) -> None:
        reaches = whole_number(cell, "rowspan", 1)
        if reaches != 1:
            # Zero stands for all rows that follow.
            self.below[len(self.rows[-1])] = reaches - 1 if reaches > 1 else 1 << 16
        self.rows[-1].append(lines)
        self._skip_taken()

    def _skip_taken(self) -> None:
        while len(self.rows[-1]) in self.taken:
            self.rows[-1].append([])

    def add(self, text: str, keep: bool) -> None:
        if keep:
            first, *rest = text.split("\n")
            self.line.append(first)
            for line in rest:
                self.end(always=True)
                self.line.append(line)
            return
        text = _SPACES.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.line.append(text)

    def end(self, always: bool = False) -> None:
        line = "".join(self.line).rstrip()
        self.line = []
        if line or always:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if lines and self.blank and self.lines:
            self.lines.append("")
        if lines:
            self.blank = False
        self.lines += lines


def stands_apart(node: Node, flow: Flow) -> bool:
    """Whether a blank line sets the block off; a list inside a list item has none."""
    return node.tag in SPACED and not (node.tag in ("ul", "ol") and flow.node is not None and flow.node.tag == "li")


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """Table rows as lines; each cell is a list of lines, and columns are two spaces apart."""
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            widths += [0] * (i + 1 - len(widths))
            widths[i] = max([widths[i], *map(len, cell)])
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            cells = [(cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths, strict=False)]
            lines.append("  ".join(cells).rstrip())
    return lines


def render(root: Node) -> str:
    """The visible text below ``root``; no nesting is too deep."""
    flows = [Flow()]
    tables: list[Flow] = []
    kept = 0
    todo: list[tuple[Node | str, str, bool]] = [(root, "", False)]
    while todo:
        node, parent, leaving = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if parent != "closed details":
                flow.add(node, kept > 0)
            continue
        tag = node.tag
        if not leaving:
            if not node.visible(parent):
                continue
            if tag == "br":
                flow.end(always=True)
                continue
            if tag in SPACED or tag in PLAIN or tag == "hr":
                flow.end()
                flow.blank |= stands_apart(node, flow)
            kept += tag in ("pre", "textarea")
            if tag in ("ul", "ol", "table"):
                flows.append(Flow(node))
                if tag == "table":
                    tables.append(flows[-1])
            elif tag == "li":
                flow.item = whole_number(node, "value", flow.item + 1)
                numbered = flow.node is not None and flow.node.tag == "ol"
                flows.append(Flow(node, f"{flow.item}. " if numbered else "- "))
            elif tag == "blockquote":
                flows.append(Flow(node, "  "))
            elif tag in ("td", "th"):
                flows.append(Flow(node))
            elif tag == "tr":
                (tables[-1] if tables else flow).begin_row()
            todo.append((node, parent, True))
            inside = "closed details" if tag == "details" and "open" not in node.attributes else tag
            todo += [(child, inside, False) for child in reversed(node.children)]
            continue
        kept -= tag in ("pre", "textarea")
        if flow.node is node or tag in SPACED or tag in PLAIN:
            flow.end()
        if flow.node is node:
            flows.pop()
            outer = flows[-1]
            if tag in ("td", "th"):
                if outer.node is not None and outer.node.tag == "table" and outer.rows:
                    outer.add_cell(node, flow.lines)
                else:
                    outer.put(flow.lines)
            elif tag == "table":
                tables.pop()
                outer.put(flow.lines + aligned(flow.rows))
            elif flow.mark and flow.lines:
                pad = " " * len(flow.mark)
                outer.put([(pad if i else flow.mark) + line if line else "" for i, line in enumerate(flow.lines)])
            else:
                outer.put(flow.lines)
            flow = outer
        flow.blank |= stands_apart(node, flow)
    flows[0].end()
    return "\n".join(flows[0].lines).strip("\n")


def page_text(html: str) -> str:
    """Visible text of one page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def extract(pages: DataFrame, id_column: str = "page_id", html: str = "html") -> DataFrame:
    """``(page_id, text)`` for every page; a null page has a null text, repeated rows stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [None if page is None else page_text(page) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), pa.array(texts, pa.string())],
                                                 names=["page_id", "text"])

    rows = pick(pages, page_id=id_column, html=html).withColumn("page_id", F.col("page_id").cast("long"))
    return rows.mapInArrow(run, "page_id long, text string")
