"""Parse real-world HTML into an element tree, inferring omitted optional tags."""

import html
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field

# Groups of element names from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
PREFORMATTED = frozenset("listing pre textarea xmp".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup hr legend li listing main nav p pre search section summary table xmp".split()
).union(HEADINGS, LISTS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_CONTAINERS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_SCOPES = CELLS | {"button", "caption", "object", "table", "template"}
_BLOCKS_KEPT_OPEN = BLOCKS - {"p"}
_ITEM_SCOPES = _SCOPES | BLOCKS - {"address", "div", "p"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_ENDS = {
    "li": ({"li"}, _ITEM_SCOPES),
    "dd": ({"dd", "dt"}, _ITEM_SCOPES),
    "dt": ({"dd", "dt"}, _ITEM_SCOPES),
    "option": ({"option"}, _SCOPES | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPES | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPES | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPES | {"ruby"}),
    "a": ({"a"}, _SCOPES | BLOCKS),
    "table": ({"table"}, _SCOPES),
}

_MARKUP = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


_CLOSED_SENTINEL = Element("")


def parse_html(source: str) -> Element:
    """Parse a page or fragment into its implied ``body``. Accepts any input and drops comments and declarations."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(source, position):
        builder.add_text(_unescape(source[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["slash"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, match["attributes"])
            if tag in _RAW_TEXT_TAGS:
                start = position
                position = _RAW_TEXT_ENDS[tag].search(source, position).start()
                content = source[start:position]
                builder.add_text(
                    _unescape(content) if tag in ("textarea", "title") else content
                )
    builder.add_text(_unescape(source[position:]))
    return builder.open[0]


def _unescape(text: str) -> str:
    """Decode character references. Overlong numeric references are truncated first but remain out of range."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Maintains the stack of open elements, indexed by tag so that lookup cost is independent of nesting depth.

    An element closed while others above it remain open is replaced on the stack by ``_CLOSED_SENTINEL``.
    """

    def __init__(self) -> None:
        self.open = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._inline_depths: list[int] = []

    def add_text(self, text: str) -> None:
        if text and not (self.open[-1].tag in _TABLE_CONTAINERS and text.isspace()):
            self._insert(text)

    def start(self, tag: str, attribute_text: str) -> None:
        matches = reversed(_ATTRIBUTE.findall(attribute_text))
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in matches}
        )
        if tag in ("html", "body"):
            self.open[0].attributes |= element.attributes
        elif tag in _TABLE_PARTS:
            self._start_table_part(element)
        elif tag not in ("head", "colgroup"):
            if tag in _IMPLIED_ENDS:
                self._close(*_IMPLIED_ENDS[tag])
            if tag in BLOCKS:
                self._close({"p"}, _SCOPES)
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self._close_from(len(self.open) - 1)
            self._insert(element)
            self._push(element)
            if (
                tag in _VOID_TAGS
                or attribute_text.endswith("/")
                and self._find({"math", "svg"}, ())
            ):
                self._close_from(len(self.open) - 1)

    def end(self, tag: str) -> None:
        if tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag == "template":
            self._close({tag}, ())
        elif tag == "br" or tag == "p" and not self._find({"p"}, _SCOPES):
            self._insert(Element(tag))
        elif depth := self._find(HEADINGS if tag in HEADINGS else {tag}, _SCOPES):
            if tag in BLOCKS or tag in _SCOPES:
                self._close_from(depth)
            else:
                self._close_inline_from(depth)

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self.open))
        if element.tag not in _BLOCKS_KEPT_OPEN:
            self._inline_depths.append(len(self.open))
        self.open.append(element)

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth or self.open[-1] is _CLOSED_SENTINEL:
            if (element := self.open.pop()) is not _CLOSED_SENTINEL:
                self._depths[element.tag].pop()
                if element.tag not in _BLOCKS_KEPT_OPEN:
                    self._inline_depths.pop()

    def _close_inline_from(self, depth: int) -> None:
        """Close inline elements at ``depth`` or deeper. Blocks opened inside a misnested inline element stay open."""
        while self._inline_depths and self._inline_depths[-1] >= depth:
            inline_depth = self._inline_depths.pop()
            self._depths[self.open[inline_depth].tag].pop()
            self.open[inline_depth] = _CLOSED_SENTINEL
        self._close_from(len(self.open))

    def _start_table_part(self, element: Element) -> None:
        """Open a table part, closing conflicting elements and inserting any implied ``tbody`` and ``tr`` parents."""
        depth = self._find({"table"}, {"template"})
        if not depth:
            self._insert(" ")
            return
        for parent_tag in (
            ("tbody", "tr")
            if element.tag in CELLS
            else ("tbody",) if element.tag == "tr" else ()
        ):
            depth += 1
            if depth == len(self.open) or self.open[depth].tag not in _TABLE_CONTAINERS:
                self._open_at(depth, Element(parent_tag))
        self._open_at(depth + 1, element)

    def _open_at(self, depth: int, element: Element) -> None:
        self.open[depth - 1].children.append(element)
        self._close_from(depth)
        self._push(element)

    def _insert(self, node: Element | str) -> None:
        """Append a node. Table content outside any cell is inserted before the table (foster parenting)."""
        if self.open[-1].tag in _TABLE_CONTAINERS:
            self.open[self._find({"table"}, ()) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _close(self, tags: Collection[str], scopes: Collection[str]) -> None:
        if depth := self._find(tags, scopes):
            self._close_from(depth)

    def _find(self, tags: Collection[str], scopes: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is within the nearest scope."""
        depth = self._innermost(tags)
        return (
            depth
            if depth in (0, len(self.open) - 1) or depth >= self._innermost(scopes)
            else 0
        )

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )
