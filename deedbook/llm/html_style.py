"""Resolve the subset of CSS properties that control visibility and whitespace handling."""

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from deedbook.llm.html_tree import Element

# Elements hidden by the user-agent style sheet, plus those that contain only fallback content.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())

_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE_PATTERN = re.compile(r"([{}])")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?[-\w]+")
_COMPOUND_SELECTOR_PATTERN = r"[.#]?[-\w]++(?:[.#][-\w]++)*+"
_SELECTOR_STEP_PATTERN = re.compile(rf"\s*+(>?)\s*+({_COMPOUND_SELECTOR_PATTERN})")
_SELECTOR_PATTERN = re.compile(
    rf"{_COMPOUND_SELECTOR_PATTERN}(?:{_SELECTOR_STEP_PATTERN.pattern})*"
)
# Specificity counts ids, classes and all simple selectors. An inline `style` attribute outranks any selector.
_INLINE_SPECIFICITY = (math.inf,)


class _Declaration(NamedTuple):
    """A declared property value, ordered by cascade priority so that the greatest takes precedence."""

    is_important: bool
    specificity: tuple[float, ...]
    order: int
    value: str


class _SelectorNode:
    """A selector trie node, holding the declarations of selectors that end here and edges for those that continue.

    Each edge is the set of tag, `.class` and `#id` names that an element must have, indexed by one of those names.
    """

    def __init__(self):
        self.declarations: dict[str, _Declaration] = {}
        self.descendants: dict[str, dict[frozenset[str], _SelectorNode]] = {}
        self.children: dict[str, dict[frozenset[str], _SelectorNode]] = {}

    def add(
        self, selector: str, declarations: dict[str, _Declaration], order: int
    ) -> None:
        node = self
        for is_child, compound in _SELECTOR_STEP_PATTERN.findall(selector):
            names = frozenset(
                name if name[0] in ".#" else name.lower()
                for name in _SIMPLE_SELECTOR_PATTERN.findall(compound)
            )
            edge_index = node.children if is_child else node.descendants
            node = edge_index.setdefault(min(names), {}).setdefault(
                names, _SelectorNode()
            )
        specificity = (
            selector.count("#"),
            selector.count("."),
            len(_SIMPLE_SELECTOR_PATTERN.findall(selector)),
        )
        ranked = {
            name: decl._replace(specificity=specificity, order=order)
            for name, decl in declarations.items()
        }
        node.declarations = _resolve_cascade([node.declarations, ranked])


class StyleSheet(NamedTuple):
    """A page's CSS matching state inside an element: selectors partially matched by `ancestors` and `parent`.

    Supports tag, class and id selectors with descendant and child combinators. Other selectors, and rules nested
    in at-rules such as `@media`, are ignored.
    """

    ancestors: frozenset[_SelectorNode]
    parent: tuple[_SelectorNode, ...] = ()

    @classmethod
    def of(cls, styles: Iterable[Element]) -> "StyleSheet":
        """Build the initial style sheet, to be applied to the root, from a page's `style` elements."""
        root = _SelectorNode()
        screen_styles = (
            style
            for style in styles
            if style.attributes.get("media", "").lower() in ("", "all", "screen")
        )
        rules = (
            rule
            for style in screen_styles
            for rule in _iter_top_level_rules("".join(style.children))
        )
        for order, (selectors, body) in enumerate(rules):
            if declarations := _parse_declarations(body):
                for selector in filter(
                    _SELECTOR_PATTERN.fullmatch, map(str.strip, selectors.split(","))
                ):
                    root.add(selector, declarations, order)
        return cls(frozenset([root] if root.descendants else []))

    def applied_to(self, element: Element) -> tuple[dict[str, str], "StyleSheet"]:
        """Return the element's cascaded values (defaults, rules, inline `style`) and the sheet for its children."""
        tag, attributes, _ = element
        values = {}
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            values["display"] = "none"
        if tag in PREFORMATTED_TAGS:
            values["white-space"] = "pre"
        matched = self._matches(element) if self.ancestors else []
        if matched or "style" in attributes:
            declared = [
                *(node.declarations for node in matched),
                _parse_declarations(attributes.get("style", "")),
            ]
            values |= {
                name: decl.value for name, decl in _resolve_cascade(declared).items()
            }
        if not (matched or self.parent):
            return values, self
        ancestors = self.ancestors.union(node for node in matched if node.descendants)
        return values, StyleSheet(
            ancestors, tuple(node for node in matched if node.children)
        )

    def _matches(self, element: Element) -> list[_SelectorNode]:
        tag, attributes, _ = element
        names = {
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        edge_indexes = [
            *(node.descendants for node in self.ancestors),
            *(node.children for node in self.parent),
        ]
        candidates = (
            edge_index[name]
            for edge_index in edge_indexes
            for name in names
            if name in edge_index
        )
        return [
            node
            for edges in candidates
            for required_names, node in edges.items()
            if required_names <= names
        ]


def _parse_declarations(body: str) -> dict[str, _Declaration]:
    matches = enumerate(_DECLARATION_PATTERN.findall(body.lower()))
    return _resolve_cascade(
        {name: _Declaration(bool(important), _INLINE_SPECIFICITY, order, value)}
        for order, (name, value, important) in matches
    )


def _resolve_cascade(
    sources: Iterable[dict[str, _Declaration]],
) -> dict[str, _Declaration]:
    return dict(
        sorted(entry for declarations in sources for entry in declarations.items())
    )


def _iter_top_level_rules(css: str) -> Iterator[tuple[str, str]]:
    depth = 0
    selectors = ""
    parts = _BRACE_PATTERN.split(_COMMENT_PATTERN.sub("", css))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2].strip()
        elif brace == "}" and depth == 1 and not selectors.startswith("@"):
            yield selectors, text
        depth = max(depth + (1 if brace == "{" else -1), 0)
