"""Render HTML pages as plain text, preserving block spacing, lists and table alignment."""

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame

from reelrank.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse_visible_tree,
)
from reelrank.llm.steps import replace_last_column

BULLET = "* "
INDENT = "  "
COLUMN_GAP = 2
# Wider cells overflow on their own line without truncation, so that they do not pad every row of the table.
MAX_COLUMN_WIDTH = 120
MAX_COLUMN_SPAN = 50
# Cells beyond these limits are not aligned, because the padding could grow quadratically with the page length.
MAX_ALIGNED_WIDTH = 500
MAX_ALIGNED_COLUMNS = 100

_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(
    pages: DataFrame, id_column: str = "page_id", html_column: str = "html"
) -> DataFrame:
    """Return one row per input row with the id and the page's visible ``text``, including navigation.

    Null or empty HTML produces an empty string, and malformed markup is repaired much as a browser would. Each page
    is rendered in full and independently, without a shuffle. Other columns are ignored.
    """
    html_df = pages.select(id_column, html_column)
    return replace_last_column(
        html_df,
        "text string",
        lambda column: [[render_html(html or "") for html in column.to_pylist()]],
    )


def render_html(html: str) -> str:
    """Render HTML as text: blank lines separate paragraphs, headings, lists and tables; line breaks, other blocks."""
    return "\n".join(_FlowLayout().lay_out(parse_visible_tree(html)))


class _FlowLayout:
    """Lays out one box as lines of text. Margins between blocks collapse, and top and bottom margins are dropped."""

    def __init__(self, in_item: bool = False):
        self._lines: list[str] = []
        self._line: list[str] = []
        self._wants_gap = False
        self._in_item = in_item
        self._numbering: tuple[int, int] | None = None

    def lay_out(self, element: Element, preserve_whitespace: bool = False) -> list[str]:
        self._add_children(element, preserve_whitespace)
        self._end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _add_children(self, element: Element, preserve_whitespace: bool) -> None:
        white_space = element.style.get(
            "white-space", "pre" if element.tag in PREFORMATTED_TAGS else None
        )
        if white_space:
            preserve_whitespace = white_space.startswith("pre")
        for child in element.children:
            if isinstance(child, str):
                self._add_text(child, preserve_whitespace)
            else:
                self._add_element(child, preserve_whitespace)

    def _add_text(self, text: str, preserve_whitespace: bool) -> None:
        if preserve_whitespace:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self._end_line()
        else:
            text = _WHITE_SPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _add_element(self, element: Element, preserve_whitespace: bool) -> None:
        tag = element.tag
        display = element.style.get(
            "display",
            "block" if tag in BLOCK_TAGS or tag in ("option", "tr") else "inline",
        )
        if tag == "br":
            self._end_line()
        elif display.startswith("inline") and tag != "table":
            self._add_text(" " if tag in CELL_TAGS else "", False)
            self._add_children(element, preserve_whitespace)
        else:
            has_margin = tag in SPACED_BLOCK_TAGS and not (
                tag in LIST_TAGS and self._in_item
            )
            self._end_block(has_margin)
            self._add_block(element, preserve_whitespace)
            self._end_block(has_margin)

    def _add_block(self, element: Element, preserve_whitespace: bool) -> None:
        if element.tag == "table":
            self._add_lines(_render_table(element))
        elif element.tag == "li":
            self._add_lines(
                _FlowLayout(in_item=True).lay_out(element, preserve_whitespace),
                self._marker(element),
            )
        elif element.tag in ("blockquote", "dd"):
            self._add_lines(_FlowLayout().lay_out(element, preserve_whitespace), INDENT)
        elif element.tag in LIST_TAGS:
            outer_numbering, self._numbering = self._numbering, _numbering(element)
            self._add_children(element, preserve_whitespace)
            self._numbering = outer_numbering
        else:
            self._add_children(element, preserve_whitespace)

    def _marker(self, item: Element) -> str:
        if not self._numbering:
            return BULLET
        number = _get_int_attribute(item, "value", self._numbering[0])
        step = self._numbering[1]
        self._numbering = number + step, step
        return f"{number}. "

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        """Append lines, prefixing the first with ``marker`` and giving the rest a hanging indent."""
        for line in lines:
            self._line += marker, line
            self._end_line()
            marker = " " * len(marker)

    def _end_line(self) -> None:
        line, self._line = "".join(self._line).replace("\xa0", " ").rstrip(" "), []
        if line and self._wants_gap and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._wants_gap = False

    def _end_block(self, has_margin: bool = False) -> None:
        if self._line:
            self._end_line()
        self._wants_gap |= has_margin


class _Cell(NamedTuple):
    column: int
    span: int
    alignment: str
    lines: list[str]


def _render_table(table: Element) -> list[str]:
    """Render a table as lines, placing the caption and any other non-cell content before the rows."""
    preamble = Element("div")
    rows = list(
        _place_cells(
            [
                list(_iter_table_parts(row, CELL_TAGS, preamble))
                for row in _iter_table_parts(table, {"tr"}, preamble)
            ]
        )
    )
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for cell in cells:
        min_width = (
            min(max(map(_display_width, cell.lines), default=0), MAX_COLUMN_WIDTH)
            + COLUMN_GAP
        )
        widths[cell.column + cell.span - 1] += max(
            0, min_width - sum(widths[cell.column : cell.column + cell.span])
        )
    column_offsets = list(accumulate(widths, initial=0))
    return [
        *_FlowLayout().lay_out(preamble),
        *(line for row in rows for line in _render_row(row, column_offsets)),
    ]


def _iter_table_parts(
    element: Element, tags: frozenset[str] | set[str], preamble: Element
) -> Iterator[Element]:
    """Yield a table's rows or a row's cells, recursing into wrappers. Other content is appended to ``preamble``."""
    for child in element.children:
        if isinstance(child, str) or child.tag == "table":
            preamble.children.append(child)
        elif child.tag in tags:
            yield child
        else:
            preamble.children.append(
                wrapper := Element(child.tag, child.attributes, child.style)
            )
            yield from _iter_table_parts(child, tags, wrapper)


def _place_cells(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    occupied_until: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        placed_cells, column = [], 0
        for cell in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            span = min(max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN)
            if column < MAX_ALIGNED_COLUMNS:
                occupied_until |= dict.fromkeys(
                    range(column, column + span),
                    row_index + _get_int_attribute(cell, "rowspan", 1),
                )
            alignment = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            placed_cells.append(
                _Cell(column, span, alignment, _FlowLayout().lay_out(cell))
            )
            column += span
        yield placed_cells


def _render_row(row: list[_Cell], column_offsets: list[int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    lines = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        cell_width = (
            column_offsets[cell.column + cell.span]
            - column_offsets[cell.column]
            - COLUMN_GAP
        )
        for i, text in enumerate(cell.lines):
            width = _display_width(text)
            slack = max(0, cell_width - width)
            start = column_offsets[cell.column] + {
                "right": slack,
                "center": slack // 2,
            }.get(cell.alignment, 0)
            padding = max(
                min(start, MAX_ALIGNED_WIDTH - width) - line_widths[i],
                COLUMN_GAP if line_widths[i] else 0,
            )
            lines[i] += " " * padding, text
            line_widths[i] += padding + width
    return ["".join(line) for line in lines]


def _numbering(element: Element) -> tuple[int, int] | None:
    """Return ``(start, step)`` for an ordered list, or None for any other element."""
    if element.tag != "ol":
        return None
    if "reversed" not in element.attributes:
        return _get_int_attribute(element, "start", 1), 1
    return (
        _get_int_attribute(
            element,
            "start",
            sum(getattr(child, "tag", None) == "li" for child in element.children),
        ),
        -1,
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the monospace width, counting combining marks as 0 columns and wide East Asian characters as 2."""
    if text.isascii():
        return len(text)
    return sum(
        2 if east_asian_width(char) in "WF" else not combining(char) for char in text
    )
