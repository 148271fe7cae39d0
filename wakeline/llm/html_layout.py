"""Render the visible text of an element tree as plain text.

Pages can nest beyond Python's recursion limit, so rendering uses a trampoline: each step is a generator that yields
its nested steps.
"""

import re
import sys
import unicodedata
from collections.abc import Generator
from dataclasses import dataclass, replace
from itertools import accumulate, zip_longest
from typing import NamedTuple

from wakeline.llm.html_styles import apply_styles
from wakeline.llm.html_tree import (
    BLOCKS,
    HEADINGS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
)

# Elements that browsers do not render, and block elements that have a vertical margin by default.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | {"caption", "optgroup", "option", "textarea"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

# Roman numerals keyed by value, in descending order.
_ROMAN_NUMERALS = dict(
    zip(
        (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1),
        "m cm d cd c xc l xl x ix v iv i".split(),
    )
)

_COLUMN_GAP = 2

_Step = Generator["_Step", object, object]


def render_text(body: Element, max_indent: int | None = None) -> str:
    """Return all visible text, stripped of leading and trailing blank lines and of trailing whitespace on each line.

    If ``max_indent`` is set, block indentation is capped at that width and cells starting beyond it are not aligned.
    """
    apply_styles(body)
    stack = [
        _render_lines(
            body, _Inherited(sys.maxsize if max_indent is None else max_indent)
        )
    ]
    result = None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return "\n".join(result)


@dataclass(frozen=True)
class _Inherited:
    """Layout state inherited by an element's children. ``room`` is the remaining indentation budget in columns."""

    room: int
    visible: bool = True
    preformatted: bool = False
    in_list_item: bool = False

    def within(self, element: Element) -> "_Inherited":
        style = element.style
        if not style and element.tag not in PREFORMATTED and element.tag != "li":
            return self
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), self.visible
        )
        white_space = style.get(
            "white-space",
            "pre" if self.preformatted or element.tag in PREFORMATTED else "normal",
        )
        return _Inherited(
            self.room,
            visible,
            white_space.startswith("pre"),
            self.in_list_item or element.tag == "li",
        )


def _is_rendered(element: Element) -> bool:
    is_hidden = (
        "hidden" in element.attributes
        or element.tag == "dialog"
        and "open" not in element.attributes
    )
    return (
        element.tag not in _NON_RENDERED_TAGS
        and element.style.get("display", "none" if is_hidden else "") != "none"
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_lines(element: Element, context: _Inherited) -> _Step:
    flow = _TextFlow()
    yield flow.add_element(element, context)
    return flow.lines()


class _ListCounter:
    """Ascending or descending item counter for an ordered list, with decimal, alphabetic or Roman numeral labels."""

    def __init__(self, ordered_list: Element):
        is_reversed = "reversed" in ordered_list.attributes
        items = (
            child
            for child in ordered_list.children
            if isinstance(child, Element) and child.tag == "li"
        )
        self._next = _parse_int_attribute(
            ordered_list, "start", sum(map(_is_rendered, items)) if is_reversed else 1
        )
        self._step = -1 if is_reversed else 1
        self._kind = ordered_list.attributes.get("type", "1")

    def label(self, item: Element) -> str:
        """Return the item's label and advance the counter. Numbers outside the list type's range use decimal."""
        number = _parse_int_attribute(item, "value", self._next)
        text = ""
        self._next = number + self._step
        if self._kind in ("a", "A"):
            while number > 0:
                number, letter_index = divmod(number - 1, 26)
                text = chr(ord("a") + letter_index) + text
        elif self._kind in ("i", "I") and 0 < number < 4000:
            for value, numeral in _ROMAN_NUMERALS.items():
                count, number = divmod(number, value)
                text += numeral * count
        return (text.upper() if self._kind.isupper() else text) or str(number)


class _TextFlow:
    """Buffers text in reading order. Spaces and line breaks are deferred until text follows, so they can collapse."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks_owed = 0
        self._space_owed = False
        self._numbering: _ListCounter | None = None

    def lines(self) -> list[str]:
        text = "\n".join(
            line.rstrip() for line in "".join(self._parts).split("\n")
        ).strip("\n")
        return text.replace("\N{NO-BREAK SPACE}", " ").split("\n") if text else []

    def add_element(self, element: Element, parent_context: _Inherited) -> _Step:
        tag, style = element.tag, element.style
        if not _is_rendered(element):
            return
        context = parent_context.within(element)
        is_block = (
            style["display"] in _BLOCK_DISPLAYS
            if "display" in style
            else tag in _LINE_BREAK_TAGS
        )
        has_margin = tag in _BLANK_LINE_TAGS and not (
            tag in LISTS and parent_context.in_list_item
        )
        line_breaks = is_block * (1 + has_margin)
        self._breaks_owed = max(self._breaks_owed, line_breaks)
        self._space_owed |= style.get("display") == "table-cell"
        if tag == "br":
            self._breaks_owed += 1
        elif tag == "table":
            self._write("\n".join((yield _render_table(element, context))))
        elif tag in LISTS:
            outer_numbering, self._numbering = self._numbering, (
                _ListCounter(element) if tag == "ol" else None
            )
            yield from self._add_content(element, context)
            self._numbering = outer_numbering
        elif is_block and (tag == "li" or tag in _INDENTS):
            yield from self._add_indented(
                element, context, _INDENTS.get(tag) or self._next_marker(element)
            )
        else:
            yield from self._add_content(element, context)
        self._breaks_owed = max(self._breaks_owed, line_breaks)

    def _add_content(self, element: Element, context: _Inherited) -> _Step:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        for child in children:
            if isinstance(child, Element):
                yield self.add_element(child, context)
            elif not context.visible:
                self._space_owed = True
            elif context.preformatted:
                text = (
                    child.removeprefix("\n")
                    if element.tag in PREFORMATTED and child is children[0]
                    else child
                )
                self._write(text.rstrip("\n"))
                self._breaks_owed += len(text) - len(text.rstrip("\n"))
            else:
                text = (
                    child
                    if child.isprintable() and "  " not in child
                    else _COLLAPSIBLE_WHITESPACE.sub(" ", child)
                )
                self._space_owed |= text.startswith(" ")
                self._write(text.strip(" "))
                self._space_owed |= text.endswith(" ")

    def _add_indented(
        self, element: Element, context: _Inherited, marker: str
    ) -> _Step:
        inner_flow = _TextFlow()
        indent = min(len(marker), context.room)
        yield from inner_flow._add_content(
            element, replace(context, room=context.room - indent)
        )
        if lines := inner_flow.lines():
            self._write(
                (marker[:indent] if marker.isspace() else marker)
                + ("\n" + " " * indent).join(lines)
            )

    def _next_marker(self, item: Element) -> str:
        return "- " if self._numbering is None else f"{self._numbering.label(item)}. "

    def _write(self, text: str) -> None:
        if text:
            separator = "\n" * self._breaks_owed or " " * self._space_owed
            self._parts.append(separator + text if self._parts else text)
            self._breaks_owed, self._space_owed = 0, False


@dataclass(frozen=True)
class _Cell:
    """A rendered table cell spanning columns ``[start, end)``."""

    start: int
    end: int
    lines: list[str]
    is_right_aligned: bool


class _RowSpan(NamedTuple):
    """Columns ``[start, end)`` occupied by a cell until ``end_row`` (exclusive)."""

    start: int
    end: int
    end_row: int


def _get_rendered_children(
    parent: Element, context: _Inherited
) -> list[tuple[Element, _Inherited]]:
    """Return each rendered child of a table, row group or row with its context. These parents have no text nodes."""
    return [
        (child, context.within(child))
        for child in parent.children
        if _is_rendered(child)
    ]


def _render_table(table: Element, context: _Inherited) -> _Step:
    order, lines, rows = ["caption", "thead", "tbody", "tfoot"], [], []
    for section, section_context in sorted(
        _get_rendered_children(table, context), key=lambda x: order.index(x[0].tag)
    ):
        if section.tag in ROW_GROUPS:
            rows += yield _place_cells(section, section_context)
        else:
            lines += yield _render_lines(section, section_context)
    offsets = _compute_column_offsets(
        [cell for row in rows for cell in row], context.room
    )
    for row in rows:
        for texts in zip_longest(*(cell.lines for cell in row), fillvalue=""):
            lines.append(_align_row(row, texts, offsets))
    return lines


def _place_cells(group: Element, context: _Inherited) -> _Step:
    """Lay out a row group, assigning each cell to the next columns not occupied by a rowspan from an earlier row."""
    rows, spans = [], []
    for index, (row, row_context) in enumerate(_get_rendered_children(group, context)):
        spans = [span for span in spans if span.end_row > index]
        cells = []
        start = 0
        pending_spans = sorted(spans, reverse=True)
        for cell, cell_context in _get_rendered_children(row, row_context):
            while pending_spans and pending_spans[-1].start <= start:
                start = max(start, pending_spans.pop().end)
            end = start + max(_parse_int_attribute(cell, "colspan", 1), 1)
            spans.append(
                _RowSpan(
                    start,
                    end,
                    index
                    + (_parse_int_attribute(cell, "rowspan", 1) or len(group.children)),
                )
            )
            alignment = cell.style.get(
                "text-align", cell.attributes.get("align", "").lower()
            )
            cells.append(
                _Cell(
                    start,
                    end,
                    (yield _render_lines(cell, cell_context)),
                    alignment == "right",
                )
            )
            start = end
        rows.append(cells)
    return rows


def _compute_column_offsets(cells: list[_Cell], max_offset: int) -> dict[int, int]:
    """Return the start offset of each column. A cell wider than the columns it spans widens the last of them."""
    columns = sorted({column for cell in cells for column in (cell.start, cell.end)})
    positions = {column: index for index, column in enumerate(columns)}
    widths = [0] * len(columns)
    for cell in sorted(cells, key=lambda cell: cell.end - cell.start):
        if cell.lines:
            width = max(map(_display_width, cell.lines)) + _COLUMN_GAP
            widths[positions[cell.end] - 1] += max(
                width - sum(widths[positions[cell.start] : positions[cell.end]]), 0
            )
    return {
        column: min(offset, max_offset)
        for column, offset in zip(columns, accumulate(widths, initial=0))
    }


def _align_row(
    row: list[_Cell], texts: tuple[str, ...], offsets: dict[int, int]
) -> str:
    parts, line_width = [], 0
    for cell, text in zip(row, texts):
        if text:
            start = (
                offsets[cell.end] - _COLUMN_GAP - _display_width(text)
                if cell.is_right_aligned
                else offsets[cell.start]
            )
            padding = max(start - line_width, _COLUMN_GAP if parts else 0)
            parts.append(" " * padding + text)
            line_width += padding + _display_width(text)
    return "".join(parts)


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
