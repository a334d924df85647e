"""Parse HTML into a tree the way browsers do: missing tags are implied and stray ones ignored.

Parsing takes linear time and uses no recursion, however malformed or deeply nested the page is.
"""

import html
import re
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

# Element categories from the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
        header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input keygen link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_ESCAPABLE_RAW_TEXT_TAGS = frozenset("textarea title".split())
_RAW_TEXT_TAGS = _ESCAPABLE_RAW_TEXT_TAGS | frozenset(
    "iframe noembed noframes noscript script style xmp".split()
)
# Elements that belong in the head are already hidden, so these tags do not affect the visible text.
_IGNORED_TAGS = frozenset("body colgroup head html".split())
_TABLE_DEPTHS = {
    "table": 0,
    "caption": 1,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}
_SCOPE_TAGS = frozenset(
    "applet button caption marquee object table td template th".split()
)
_SPECIAL_TAGS = BLOCK_TAGS | _SCOPE_TAGS | frozenset(_TABLE_DEPTHS) | {"select"}
_TAG_CATEGORIES = {
    "#scope": _SCOPE_TAGS,
    "#special": _SPECIAL_TAGS,
    "#item-scope": _SPECIAL_TAGS - {"address", "div", "p"},
    "#list-scope": _SCOPE_TAGS | LIST_TAGS,
    "#table-scope": {"table", "template"},
    "#heading": HEADING_TAGS,
    "#definition": {"dd", "dt"},
    "#annotation": {"rp", "rt"},
    "#foreign": {"math", "svg"},
    "#section": {"tbody", "tfoot", "thead"},
    "#cell": {"caption", "td", "th"},
}
_LOOKUP_KEYS_BY_TAG = {
    tag: (tag, *(category for category, tags in _TAG_CATEGORIES.items() if tag in tags))
    for members in _TAG_CATEGORIES.values()
    for tag in members
}
# Start tag -> (target, scope boundary). The tag closes an open target unless a boundary element is open inside it.
_IMPLIED_END_TAGS = {
    "a": ("a", "#special"),
    "button": ("button", "#scope"),
    "dd": ("#definition", "#item-scope"),
    "dt": ("#definition", "#item-scope"),
    "li": ("li", "#item-scope"),
    "optgroup": ("optgroup", "#special"),
    "option": ("option", "#special"),
    "rp": ("#annotation", "ruby"),
    "rt": ("#annotation", "ruby"),
    "table": ("table", "#cell"),
}
# Ignore a misnested end tag that spans more open elements than this. Browsers have a similar limit.
_MAX_MISNESTING_DEPTH = 16

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """An HTML tree node whose children are elements and decoded text."""

    tag: str
    attributes: dict[str, str]
    children: list


def parse_html(page: str) -> tuple[Element, list[Element]]:
    """Parse a page and return its root element and its `style` elements."""
    tree, styles, position = _TreeBuilder(), [], 0
    while markup := _MARKUP_PATTERN.search(page, position):
        tree.add_text(_decode_entities(page[position : markup.start()]))
        is_end_tag, tag, attributes = markup.groups("")
        position, tag = markup.end(), tag.lower()
        if not tag or tag in _IGNORED_TAGS:
            continue
        if is_end_tag:
            tree.end(tag)
        elif tree.start(tag, attributes) and tag in _RAW_TEXT_TAGS:
            end = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
            text = page[position : end.start() if end else None]
            tree.add_text(
                _decode_entities(text) if tag in _ESCAPABLE_RAW_TEXT_TAGS else text
            )
            position += len(text)
            if tag == "style":
                styles.append(tree.path[-1])
    tree.add_text(_decode_entities(page[position:]))
    return tree.path[0], styles


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_ENTITY_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return (
        {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(source))
        }
        if source
        else {}
    )


class _TreeBuilder:
    """Tracks the stack of open elements (`path`) and the depths at which each tag and tag category is open."""

    def __init__(self):
        self.path = [Element("body", {}, [])]
        self._depths = defaultdict(lambda: [0])

    def add_text(self, text: str) -> None:
        if text:
            self.path[-1].children.append(text)

    def start(self, tag: str, attributes: str) -> bool:
        """Handle a start tag and return whether its element is now open."""
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close("p", "#scope")
            if tag in HEADING_TAGS and self.path[-1].tag in HEADING_TAGS:
                self._close("#heading", "#scope")
        elif tag in _TABLE_DEPTHS and not self._enter_table(_TABLE_DEPTHS[tag]):
            return False
        element = Element(tag, _parse_attributes(attributes), [])
        if tag in _VOID_TAGS or (
            attributes.endswith("/")
            and (tag in _TAG_CATEGORIES["#foreign"] or self._depth("#foreign"))
        ):
            self.path[-1].children.append(element)
            return False
        self._open(element)
        return True

    def end(self, tag: str) -> None:
        if tag in _TABLE_DEPTHS or tag == "template":
            self._close(tag, "template" if tag == "template" else "#table-scope")
        elif tag not in _SPECIAL_TAGS and tag != "br":
            if not self._close(tag, "#special") and tag in _FORMATTING_TAGS:
                self._end_across_blocks(tag)
        elif not self._close(
            "#heading" if tag in HEADING_TAGS else tag,
            "#list-scope" if tag == "li" else "#scope",
        ):
            if tag in ("br", "p"):
                self.path[-1].children.append(Element(tag, {}, []))

    def _end_across_blocks(self, tag: str) -> None:
        """Close a formatting element that contains open blocks, so that it applies only to their content so far."""
        depth = self._depth(tag)
        if (
            depth <= self._depth("#scope")
            or len(self.path) - depth > _MAX_MISNESTING_DEPTH
        ):
            return
        closed_elements = self.path[depth:]
        blocks = [
            parent.children.pop()
            for parent, child in pairwise(closed_elements)
            if child.tag in _SPECIAL_TAGS
        ]
        self._cut_path(depth)
        for block in blocks:
            self._open(
                block._replace(
                    children=[closed_elements[0]._replace(children=block.children)]
                )
            )

    def _enter_table(self, depth: int) -> bool:
        """Prepare the innermost table for an element at `depth`, closing or inserting sections and rows as needed."""
        parent_depth = self._depth("#table-scope")
        if self.path[parent_depth].tag != "table":
            return False
        for name, implied_tag in (("#section", "tbody"), ("tr", "tr"))[: depth - 1]:
            if self._depth(name) < parent_depth:
                self._cut_path(parent_depth + 1)
                self._open(Element(implied_tag, {}, []))
            parent_depth = self._depth(name)
        self._cut_path(parent_depth + 1)
        return True

    def _depth(self, name: str) -> int:
        return self._depths[name][-1]

    def _open(self, element: Element) -> None:
        self.path[-1].children.append(element)
        for name in _LOOKUP_KEYS_BY_TAG.get(element.tag) or (element.tag,):
            self._depths[name].append(len(self.path))
        self.path.append(element)

    def _close(self, name: str, scope_boundary: str) -> bool:
        in_scope = self._depth(name) >= max(self._depth(scope_boundary), 1)
        if in_scope:
            self._cut_path(self._depth(name))
        return in_scope

    def _cut_path(self, length: int) -> None:
        while len(self.path) > length:
            tag = self.path.pop().tag
            for name in _LOOKUP_KEYS_BY_TAG.get(tag) or (tag,):
                self._depths[name].pop()
