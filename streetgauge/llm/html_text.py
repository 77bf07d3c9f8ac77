"""Render web pages as plain text, preserving their layout."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from streetgauge.llm.columns import unique_column_name, text_or_empty
from streetgauge.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    parse,
)
from streetgauge.llm.udfs import text_udf
from streetgauge.plans.sizes import repartition_if_small

# Padding limits keep output size proportional to input size. Cells over a limit are kept in full but not aligned.
MAX_ALIGNED_CELL_WIDTH = 60
MAX_ALIGNED_COLUMNS = 64
MAX_ALIGNED_LINES = 8

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``, replacing any existing columns of those names.

    Block elements start a new line, and paragraphs, headings, lists and tables are separated by a blank line. List
    items get a marker and indentation, preformatted text is preserved, and table cells are aligned in columns. Scripts,
    styles, comments and content hidden by an attribute or inline style are omitted. Style sheets are not applied.

    Malformed markup is repaired much as a browser would. A null or empty page yields empty text, and a missing title is
    null. Rows are processed independently, so ids and duplicates have no effect. Text is never truncated, regardless
    of page length or nesting depth. Empty input yields no rows.
    """

    @text_udf("title string, text string")
    def render_batch(sources: pa.Array) -> pa.Array:
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        return pa.array([render(source.as_py()) for source in sources], result_type)

    temp_col = unique_column_name(pages, "rendered")
    rendered = repartition_if_small(pages).withColumn(
        temp_col, render_batch(make_valid_utf8(text_or_empty(html)))
    )
    return rendered.withColumns(
        {field: col(temp_col)[field] for field in ("title", "text")}
    ).drop(temp_col)


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    root, title = parse(html)
    return title, _inner_text(root)


def _inner_text(element: Element) -> str:
    builder = _TextBuilder()
    builder.draw_children(element)
    return "".join(builder.parts)


class _TextBuilder:
    """Text buffer that defers line breaks and spaces until the next write, so they collapse and never end the text."""

    def __init__(self):
        self.parts: list[str] = []
        self._breaks, self._space = 0, False
        self._indent, self._marker = "", ""
        self._is_preformatted = False
        self._next_numbers: list[int | None] = []

    def draw_children(self, element: Element) -> None:
        for child in element.children:
            self._draw(child)

    def _draw(self, node: Element | str) -> None:
        if isinstance(node, str):
            self._draw_lines(node) if self._is_preformatted else self._draw_words(node)
            return
        if node.tag == "br":
            self._breaks += 1
            return
        margin = self._margin(node)
        outer_indent = self._indent
        was_preformatted = self._is_preformatted
        self._breaks = max(self._breaks, margin)
        self._is_preformatted |= node.tag in PREFORMATTED or node.style.get(
            "white-space", ""
        ).startswith("pre")

        if node.tag == "table":
            self._draw_table(node)
        elif node.tag == "li":
            self._draw_item(node)
        elif node.tag in LISTS:
            self._next_numbers.append(
                _int_attribute(node, "start", 1) if node.tag == "ol" else None
            )
            self.draw_children(node)
            self._next_numbers.pop()
        else:
            if node.tag in ("blockquote", "dd") and not self._marker:
                self._indent += "  "
            if (
                node.tag in PREFORMATTED
                and node.children
                and isinstance(node.children[0], str)
            ):
                node.children[0] = node.children[0].removeprefix("\n")
            self.draw_children(node)

        self._indent, self._is_preformatted = outer_indent, was_preformatted
        self._breaks = max(self._breaks, margin)

    def _margin(self, element: Element) -> int:
        """Return the number of line breaks required before and after an element."""
        display = element.style.get("display", "")
        if display.startswith("inline"):
            return 0
        if element.tag in SPACED_BLOCKS:
            return 1 if self._next_numbers else 2
        return int(
            element.tag in _LINE_BREAK_TAGS
            or display in ("block", "flex", "grid", "list-item", "table")
        )

    def _draw_words(self, text: str) -> None:
        if "\n" in text or "  " in text or "\t" in text or "\f" in text:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def _draw_lines(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self._breaks += line_index > 0
            if line:
                self._write(line)

    def _draw_item(self, item: Element) -> None:
        marker, outer_marker = "- ", self._marker
        if self._next_numbers and self._next_numbers[-1] is not None:
            number = _int_attribute(item, "value", self._next_numbers[-1])
            marker, self._next_numbers[-1] = f"{number}. ", number + 1
        self._marker += marker
        self._indent += " " * len(marker)
        self.draw_children(item)
        self._marker = self._marker and outer_marker

    def _draw_table(self, table: Element) -> None:
        """Render a data table as aligned columns, or a layout table as one block per cell."""
        rows = [
            [(cell, _inner_text(cell)) for cell in cells] for cells in self._rows(table)
        ]
        if any(_is_layout_cell(*cell) for row in rows for cell in row):
            blocks = [text for row in rows for _, text in row]
        else:
            blocks = _align_columns(_build_grid(rows))
        for block in blocks:
            self._breaks = max(self._breaks, 1)
            self._draw_lines(block)

    def _rows(self, parent: Element) -> Iterator[list[Element]]:
        """Yield the cells of each row. The caption and any content outside cells are rendered before the table."""
        cells = []
        for child in parent.children:
            tag = None if isinstance(child, str) else child.tag
            if tag in CELLS:
                cells.append(child)
            elif tag in ROW_GROUPS or tag in ("tr", "form"):
                yield from self._rows(child)
            else:
                self._draw(child)
        if cells:
            yield cells

    def _write(self, text: str) -> None:
        if self._breaks or not self.parts:
            prefix = (
                self._indent[: len(self._indent) - len(self._marker)] + self._marker
            )
            self.parts.append("\n" * self._breaks + prefix if self.parts else prefix)
        elif self._space:
            self.parts.append(" ")
        self.parts.append(text)
        self._breaks, self._space, self._marker = 0, False, ""


def _is_layout_cell(cell: Element, text: str) -> bool:
    """Check for a multiline cell with paragraphs, long or many lines, or a nested table. A few short lines are data."""
    lines = text.split("\n", MAX_ALIGNED_LINES)
    if len(lines) == 1:
        return False
    is_short = len(lines) <= MAX_ALIGNED_LINES and all(
        0 < len(line) <= MAX_ALIGNED_CELL_WIDTH for line in lines
    )
    return not is_short or _contains_table(cell)


def _contains_table(element: Element) -> bool:
    child_elements = (child for child in element.children if isinstance(child, Element))
    return any(
        child.tag == "table" or _contains_table(child) for child in child_elements
    )


def _build_grid(rows: list[list[tuple[Element, str]]]) -> list[list[str]]:
    """Place each cell's lines in its first column, leaving the rest of its colspan and rowspan empty."""
    grid, rowspan_ends = [], {}
    for row_index, row in enumerate(rows):
        row_texts = []
        for cell, text in row:
            while rowspan_ends.get(len(row_texts), 0) > row_index:
                row_texts.append("")
            for column in range(
                len(row_texts),
                min(
                    len(row_texts) + _int_attribute(cell, "colspan", 1),
                    MAX_ALIGNED_COLUMNS,
                ),
            ):
                rowspan_ends[column] = row_index + _int_attribute(cell, "rowspan", 1)
            row_texts.append(text)
        grid += map(
            list, zip_longest(*[text.split("\n") for text in row_texts], fillvalue="")
        )
    return grid


def _align_columns(grid: list[list[str]]) -> list[str]:
    widths = {}
    for line in grid:
        for column, width in enumerate(map(_display_width, line[:MAX_ALIGNED_COLUMNS])):
            if width <= MAX_ALIGNED_CELL_WIDTH:
                widths[column] = max(widths.get(column, 0), width)

    def pad_cell(column: int, text: str) -> str:
        return text + " " * (widths.get(column, 0) - _display_width(text))

    return [
        " | ".join(pad_cell(*cell) for cell in enumerate(line)).rstrip(" ")
        for line in grid
        if any(line)
    ]


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in ("W", "F"))
        for c in text
        if not unicodedata.combining(c)
    )


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default
