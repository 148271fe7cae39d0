"""Resolve the CSS properties that control visibility and layout from a page's embedded and inline styles.

A rule is *certain* if it selects only by tag, class and id. Other rules also depend on the element's context, its
state or the device. To keep text when in doubt, these can reveal what a lower-priority rule hides, but never hide it.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from wakeline.llm.html_tree import Element

_HIDING_VALUES = frozenset({"collapse", "hidden", "none"})

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]+)([^;!]*+!\s*+important)?"
)
_ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_COMBINATOR = re.compile(r"[\s>+~]+")
_COMPOUND = re.compile(r"(?:\*|[\w-]++)?(?:[.#][\w-]++)*+")
_NAME = re.compile(r"[.#]?[\w-]+")


class _Declaration(NamedTuple):
    """A CSS property and its value. Declarations sort by cascade priority, so the greatest takes precedence."""

    is_important: bool
    specificity: tuple[float, ...]
    order: tuple[int, int]
    name: str
    value: str
    is_certain: bool


# Declarations keyed by one simple selector, such as ``p``, ``.note`` or ``#top``, then by the full set a rule requires.
_SelectorIndex = dict[str, dict[frozenset[str], list[_Declaration]]]


def apply_styles(body: Element) -> None:
    """Populate each element's ``style`` in place from the page's ``style`` elements and attributes."""
    elements = list(_iter_elements(body))
    index = _build_selector_index(
        [element for element in elements if element.tag == "style"]
    )
    for element in elements:
        declarations = _match_declarations(element, index) if index else []
        if "style" in element.attributes:
            declarations += _parse_declarations(
                element.attributes["style"], (math.inf,), 0, is_certain=True
            )
        for *_, name, value, is_certain in sorted(declarations):
            if is_certain or element.style.get(name) in _HIDING_VALUES:
                element.style[name] = value


def _iter_elements(body: Element) -> Iterator[Element]:
    """Yield elements in document order, skipping ``template`` subtrees."""
    stack: list[Element | str] = [body]
    while stack:
        if isinstance(node := stack.pop(), Element) and node.tag != "template":
            yield node
            stack += reversed(node.children)


def _parse_declarations(
    block: str, specificity: tuple[float, ...], rule_index: int, is_certain: bool
) -> list[_Declaration]:
    return [
        _Declaration(
            bool(important),
            specificity,
            (rule_index, position),
            name,
            value,
            is_certain,
        )
        for position, (name, value, important) in enumerate(
            _DECLARATION.findall(block.lower())
        )
    ]


def _parse_rules(sheets: list[Element]) -> Iterator[tuple[str, str, bool]]:
    """Yield each selector that sets a supported property, its declaration block, and whether it is unconditional."""
    for sheet in sheets:
        preludes, all_screens = [], sheet.attributes.get(
            "media", ""
        ).strip().lower() in ("", "all", "screen")
        for text, brace in _UP_TO_BRACE.findall(
            _COMMENT.sub("", "".join(sheet.children))
        ):
            if brace == "{":
                preludes.append(_ARGUMENTS.sub("()", text.rpartition(";")[2]).strip())
            elif (
                preludes
                and not (prelude := preludes.pop()).startswith("@")
                and _DECLARATION.search(text)
            ):
                yield from (
                    (part.strip(), text, all_screens and not preludes)
                    for part in prelude.split(",")
                    if part.strip()
                )


def _build_selector_index(sheets: list[Element]) -> _SelectorIndex:
    index: _SelectorIndex = defaultdict(lambda: defaultdict(list))
    for rule_index, (selector, block, is_unconditional) in enumerate(
        _parse_rules(sheets)
    ):
        subject = _COMPOUND.match(_COMBINATOR.split(selector)[-1])[0]
        names = [
            name if name[0] in ".#" else name.lower() for name in _NAME.findall(subject)
        ] or ["*"]
        specificity = (
            selector.count("#"),
            sum(map(selector.count, ".:(")),
            len(_NAME.findall(selector)),
        )
        is_certain = is_unconditional and subject == selector
        index[names[-1]][frozenset(names)] += _parse_declarations(
            block, specificity, rule_index, is_certain
        )
    return index


def _match_declarations(element: Element, index: _SelectorIndex) -> list[_Declaration]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    names = {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}
    candidates = (
        entry for name in names if name in index for entry in index[name].items()
    )
    return [
        declaration
        for required, declarations in candidates
        if required <= names
        for declaration in declarations
    ]
