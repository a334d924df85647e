"""Plain-text layout for lines, indented blocks and aligned tables."""

import re
import unicodedata
from dataclasses import dataclass
from itertools import groupby

# Cap indentation and alignment at this column so that padding cannot grow a page without bound.
_MAX_START_COLUMN = 240
_COLUMN_GAP = 2
_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


class Canvas:
    """A line buffer that tracks the indent, list marker and pending blank line for the next line."""

    def __init__(self):
        self.lines: list[str] = []
        self.indent = 0
        self.marker = ""
        self._words: list[str] = []
        self._owes_space = self._owes_blank_line = False

    def write(self, text: str) -> None:
        """Append text, collapsing whitespace."""
        collapsed = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self._owes_space |= collapsed.startswith(" ")
        if stripped := collapsed.strip(" "):
            self._add(stripped)
            self._owes_space = collapsed.endswith(" ")

    def write_lines(self, text: str, keep_spaces: bool) -> None:
        """Append text, preserving line breaks."""
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if not keep_spaces:
                self.write(line)
            elif line:
                self._add(line)

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        if self._words:
            self.end_block()
        elif self.lines:
            self.lines.append("")

    def end_block(self, spaced: bool = False) -> None:
        """Flush the current line if it has text. Adjacent `spaced` blocks are separated by a single blank line."""
        if self._words:
            if self._owes_blank_line and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines.append(
                (
                    self.marker.rjust(min(self.indent, _MAX_START_COLUMN))
                    + "".join(self._words)
                ).rstrip(" ")
            )
            self._words, self.marker, self._owes_blank_line = [], "", False
        self._owes_blank_line |= spaced

    def finish(self) -> list[str]:
        """Flush pending text and return all lines, dropping trailing blank lines."""
        self.end_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def _add(self, text: str) -> None:
        self._words.append(f" {text}" if self._owes_space and self._words else text)
        self._owes_space = False


@dataclass(frozen=True)
class _Cell:
    row: int
    first_column: int
    end_column: int
    lines: list[str]
    alignment: str


class Table:
    """A plain-text table. A cell that spans multiple rows is rendered in its first row."""

    def __init__(self):
        self._cells: list[_Cell] = []
        self._row = self._column = 0
        self._spanned: dict[int, tuple[int, int]] = {}

    def start_row(self) -> None:
        """Move to the first column of a new row."""
        self._row, self._column = self._row + 1, 0

    def add_cell(
        self, lines: list[str], colspan: int, rowspan: int, alignment: str
    ) -> None:
        """Add a cell at the next column not covered by a rowspan from an earlier row."""
        while self._spanned.get(self._column, (0, 0))[0] > self._row:
            self._column = self._spanned[self._column][1]
        cell = _Cell(self._row, self._column, self._column + colspan, lines, alignment)
        self._cells.append(cell)
        self._spanned[cell.first_column] = self._row + rowspan, cell.end_column
        self._column = cell.end_column

    def lines(self) -> list[str]:
        """Render the table as lines of text with aligned columns."""
        offsets, max_offset = {0: 0}, 0
        for cell in sorted(self._cells, key=lambda cell: cell.end_column):
            width = max(
                (_display_width(line) + _COLUMN_GAP for line in cell.lines), default=0
            )
            max_offset = offsets[cell.end_column] = min(
                max(max_offset, offsets[cell.first_column] + width), _MAX_START_COLUMN
            )
        rows = groupby(self._cells, lambda cell: cell.row)
        return [line for _, row in rows for line in _render_row(list(row), offsets)]


def _render_row(cells: list[_Cell], offsets: dict[int, int]) -> list[str]:
    height = max(len(cell.lines) for cell in cells)
    line_parts = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in cells:
        cell_width = offsets[cell.end_column] - offsets[cell.first_column] - _COLUMN_GAP
        for line_index, line in enumerate(cell.lines):
            width = _display_width(line)
            slack = max(cell_width - width, 0)
            start = offsets[cell.first_column] + {
                "right": slack,
                "center": slack // 2,
            }.get(cell.alignment, 0)
            padding = max(
                start - line_widths[line_index],
                _COLUMN_GAP if line_parts[line_index] else 0,
            )
            line_parts[line_index].append(" " * padding + line)
            line_widths[line_index] += padding + width
    return ["".join(line).rstrip(" ") for line in line_parts]


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )
