"""Cell text of the first matching table of an HTML page.

Standard library only, so it can run inside executor tasks without the rest
of the package installed there.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser


class _TableParser(HTMLParser):
    """Collects the header and row cells of the first table whose class
    attribute equals ``css_class`` as a whole string."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.depth = 0          # table nesting inside the matched table (1 = the table itself)
        self.done = False
        self.headers: list[str] = []
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None
        self._cell_tag: str | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif dict(attrs).get("class") == self.css_class:
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_cell()
            self._row = []
            self.rows.append(self._row)
        elif tag in ("td", "th"):
            self._close_cell()
            self._cell, self._cell_tag = [], tag

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if not self.depth:
                self._close_cell()
                self.done = True
        elif self.depth == 1 and tag in ("td", "th"):
            self._close_cell()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def _close_cell(self):
        if self._cell is None:
            return
        text = "".join(self._cell).strip()
        if self._cell_tag == "th":
            self.headers.append(text)
        elif self._row is not None:
            self._row.append(text)
        self._cell, self._cell_tag = None, None


def parse_first_table(html: str, css_class: str) -> tuple[list[str], list[list[str]]] | None:
    """Headers and body rows (every row after the first) of the first
    matching table, or None when the page has none."""
    parser = _TableParser(css_class)
    parser.feed(html)
    parser.close()
    if not parser.depth and not parser.done:
        return None
    return parser.headers, parser.rows[1:]


#: A column span above this counts as this.
MOST_COLUMNS = 1000


def _span(value: str | None) -> int | None:
    """The number a span attribute starts with, or None if it is absent or no number."""
    digits = re.match(r"[ \t\n\f\r]*\+?([0-9]+)", value or "")
    return int(digits[1]) if digits else None


class _SpanParser(HTMLParser):
    """Collects the cells of the first table of a class with the places they ask for.

    ``rows`` holds per row the number of its section (thead, tbody or tfoot)
    and its cells as [text parts, column span, row span]. Tables inside a cell
    only add to the cell's text.
    """

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.depth, self.done, self.section = 0, False, 0
        self.rows: list[tuple[int, list[list]]] = []
        self._cell: list[str] | None = None
        self._in_row = False

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth or dict(attrs).get("class") == self.css_class:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self._close_row(new_section=True)
        elif tag == "tr":
            self._open_row()
        elif tag in ("td", "th"):
            if not self._in_row:
                self._open_row()
            spans = dict(attrs)
            columns, rows = _span(spans.get("colspan")), _span(spans.get("rowspan"))
            self._cell = []
            self.rows[-1][1].append([self._cell, min(columns or 1, MOST_COLUMNS), 1 if rows is None else rows])

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            self.done = not self.depth
        elif self.depth == 1:
            if tag in ("td", "th"):
                self._cell = None
            elif tag in ("thead", "tbody", "tfoot", "tr"):
                self._close_row(new_section=tag != "tr")

    def handle_data(self, data):
        if self._cell is not None and not self.done:
            self._cell.append(data)

    def _open_row(self):
        self._close_row()
        self._in_row = True
        self.rows.append((self.section, []))

    def _close_row(self, new_section=False):
        self._in_row, self._cell = False, None
        self.section += new_section


def parse_grid(html: str, css_class: str) -> list[list[str | None]] | None:
    """The first matching table as rows of equal width, or None when the page has none.

    A cell fills every place it spans, from the first free place of its row on;
    a place that is taken keeps its earlier cell. Cells end with the last row of
    their section. Places without a cell are None.
    """
    parser = _SpanParser(css_class)
    parser.feed(html)
    parser.close()
    if not parser.depth and not parser.done:
        return None
    last = {section: i for i, (section, _) in enumerate(parser.rows)}
    grid: list[dict[int, str]] = [{} for _ in parser.rows]
    for i, (section, cells) in enumerate(parser.rows):
        place = 0
        for parts, columns, rows in cells:
            while place in grid[i]:
                place += 1
            text = "".join(parts).strip()
            end = last[section] + 1
            for row in grid[i:min(end, i + rows) if rows else end]:
                for column in range(place, place + columns):
                    row.setdefault(column, text)
            place += columns
    width = max((max(row) + 1 for row in grid if row), default=0)
    return [[row.get(column) for column in range(width)] for row in grid]
