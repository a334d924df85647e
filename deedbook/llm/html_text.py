"""Extract all visible text from a web page, laid out as a browser would show it.

Blocks start new lines, paragraphs are separated, lists get indents and markers, table cells are aligned, and
preformatted text keeps its whitespace. Boilerplate is not removed. Runs in a single pass without a shuffle.
"""

import re
from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from deedbook.llm.batches import apply_in_slices, sanitise_text
from deedbook.llm.html_style import PREFORMATTED_TAGS, StyleSheet
from deedbook.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse_html,
)
from deedbook.llm.text_layout import Canvas, Table

# Block elements that browsers give vertical margins, and those that they indent.
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_INDENTS = {"blockquote": 2, "dd": 2}
_BLOCK_LAYOUT_TAGS = BLOCK_TAGS | {"caption", "option"}
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-cell table-row".split()
)
_BULLET = "* "
_INTEGER_PATTERN = re.compile(r"\s*([-+]?[0-9]{1,9})")


def extract_visible_text(html: Column | str) -> Column:
    """Extract the visible text of each page, returning an empty string for null.

    Malformed markup is repaired as in a browser. The output excludes comments, scripts, the head, fallback content,
    closed dialogs and details, and anything hidden by the `hidden` attribute, `display` or `visibility`. Rows are
    rendered independently: duplicates get the same text, other columns are ignored, and empty input gives empty output.
    """

    def render_batch(pages: pa.Array) -> pa.Array:
        return pa.array([render_page(page) for page in pages.to_pylist()], pa.string())

    return apply_in_slices(render_batch, "STRING", sanitise_text(html))


def render_page(page: str) -> str:
    """Return the visible text of a single page."""
    root, styles = parse_html(
        page.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    )
    canvas = Canvas()
    stack = [_render_element(root, _LayoutContext(StyleSheet.of(styles), canvas))]
    while stack:
        if child_renderer := next(stack[-1], None):
            stack.append(child_renderer)
        else:
            stack.pop()
    return "\n".join(canvas.finish())


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    sheet: StyleSheet
    canvas: Canvas
    table: Table | None = None
    markers: Iterator[str] | None = None
    visibility: str = "visible"
    white_space: str = "normal"


def _render_element(element: Element, context: _LayoutContext) -> Iterator[Iterator]:
    """Render one element, yielding a generator per child element for the caller to run, which avoids recursion."""
    tag, attributes, _ = element
    style, sheet = context.sheet.applied_to(element)
    display = style.get("display")
    if display == "none":
        return
    if style or sheet is not context.sheet:
        overrides = {name: value for name, value in style.items() if value != "inherit"}
        context = context._replace(
            sheet=sheet,
            visibility=overrides.get("visibility", context.visibility),
            white_space=overrides.get("white-space", context.white_space),
        )

    if tag in ("td", "th"):
        cell = Canvas()
        yield from _render_children(
            element, context._replace(canvas=cell, markers=None)
        )
        colspan, rowspan = (
            max(_get_int_attribute(element, span, 1), 1)
            for span in ("colspan", "rowspan")
        )
        alignment = style.get("text-align", attributes.get("align", "").lower())
        context.table.add_cell(cell.finish(), colspan, rowspan, alignment)
    elif tag == "tr":
        context.table.start_row()
        yield from _render_children(element, context)
    elif (
        tag == "table"
        or display in _BLOCK_DISPLAYS
        or (tag in _BLOCK_LAYOUT_TAGS and display != "inline")
    ):
        yield from _render_block(element, context)
    elif tag == "br":
        context.canvas.break_line()
    else:
        yield from _render_children(element, context)


def _render_block(element: Element, context: _LayoutContext) -> Iterator[Iterator]:
    tag = element.tag
    canvas = context.canvas
    marker = ""
    has_margin = tag in _MARGIN_TAGS and not (tag in LIST_TAGS and context.markers)
    if tag in LIST_TAGS:
        context = context._replace(
            markers=(
                _iter_list_markers(element, context.sheet)
                if tag == "ol"
                else repeat(_BULLET)
            )
        )
    elif tag == "li":
        marker = next(context.markers or repeat(_BULLET))
    elif tag == "table":
        context = context._replace(table=Table())

    indent = len(marker) + _INDENTS.get(tag, 0)
    canvas.end_block(has_margin)
    canvas.indent += indent
    canvas.marker += marker
    yield from _render_children(element, context)
    if tag == "table":
        canvas.end_block()
        canvas.write_lines("\n".join(context.table.lines()), keep_spaces=True)
    canvas.end_block(has_margin)
    canvas.indent -= indent
    canvas.marker = canvas.marker.removesuffix(marker)


def _render_children(element: Element, context: _LayoutContext) -> Iterator[Iterator]:
    tag, attributes, children = element
    if tag == "details" and "open" not in attributes:
        children = _get_children_by_tag(element, "summary")[:1]
    for index, child in enumerate(children):
        if not isinstance(child, str):
            yield _render_element(child, context)
        elif context.visibility in ("collapse", "hidden"):
            context.canvas.write(" ")
        elif context.white_space.startswith(("pre", "break-spaces")):
            text = (
                child.removeprefix("\n")
                if index == 0 and tag in PREFORMATTED_TAGS
                else child
            )
            context.canvas.write_lines(
                text, keep_spaces=context.white_space != "pre-line"
            )
        else:
            context.canvas.write(child)


def _iter_list_markers(ordered_list: Element, sheet: StyleSheet) -> Iterator[str]:
    """Yield an ordered list's markers, respecting its `start` and `reversed` attributes and each item's `value`."""
    items = [
        item
        for item in _get_children_by_tag(ordered_list, "li")
        if sheet.applied_to(item)[0].get("display") != "none"
    ]
    step = -1 if "reversed" in ordered_list.attributes else 1
    number = _get_int_attribute(ordered_list, "start", 1 if step > 0 else len(items))
    for item in items:
        number = _get_int_attribute(item, "value", number)
        yield f"{number}. "
        number += step
    yield from (f"{next_number}. " for next_number in count(number, step))


def _get_children_by_tag(element: Element, tag: str) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.tag == tag
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else default
