"""Parse HTML into a tree of visible content, inferring omitted tags and dropping hidden elements."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main nav search section summary".split()
)
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
# Scope boundaries: a tag inside one of these cannot close an element opened outside it.
SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
TABLE_SCOPE_TAGS = frozenset({"table", "template"})
# Maps a start tag to (the open elements it implicitly closes, the scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "tr": (CELL_TAGS | {"caption", "tr"}, TABLE_SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, TABLE_SCOPE_TAGS)),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, TABLE_SCOPE_TAGS)),
}
# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_CHAR_REF = re.compile(r"&#0*([0-9]{8})[0-9]*")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    """An HTML element. ``displayed=False`` excludes the subtree from layout; descendants can override ``visible``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    displayed: bool = True
    visible: bool = True

    def shows(self, tag: str | None) -> bool:
        """Return whether a child with ``tag`` (None for text) is displayed. Closed details show only their summary."""
        return self.displayed and (
            self.tag != "details" or tag == "summary" or "open" in self.attributes
        )


def parse_visible_tree(html: str) -> Element:
    """Parse any string into an element tree in linear time. Style sheets and scripts are not applied."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(_decode_entities(html[pos : markup.start()]))
        (is_end_tag, tag, attributes), pos = markup.groups(), markup.end()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag := tag.lower(), attributes)
            if tag in RAW_TEXT_TAGS and builder.open[-1].tag == tag:
                raw_text = html[
                    pos : (pos := _RAW_TEXT_END[tag].search(html, pos).start())
                ]
                builder.add_text(
                    _decode_entities(raw_text) if tag == "textarea" else raw_text
                )
    builder.add_text(_decode_entities(html[pos:]))
    return builder.open[0]


class _TreeBuilder:
    """Builds the tree from a stack of open elements, indexing stack positions by tag to avoid linear scans."""

    def __init__(self):
        self.open = [Element("body")]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._last_blocks = [0]

    def add_text(self, text: str) -> None:
        if text and self.open[-1].visible and self.open[-1].shows(None):
            self._attach(text)

    def start(self, tag: str, attributes: str = "") -> None:
        # The root represents html, head and body. This is safe because head-only elements are never rendered.
        if tag in ("html", "head", "body") or (
            tag in TABLE_PART_TAGS and not self._places["table"]
        ):
            return self.add_text(" ")
        if tag in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close(["p"], SCOPE_TAGS)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        if tag in CELL_TAGS and self._innermost(["tr"]) < self._innermost(["table"]):
            self.start("tr")
        element = _build_element(tag, attributes, self.open[-1])
        if element.displayed:
            self._attach(element)
        is_self_closing = attributes.endswith("/") and (
            tag in ("math", "svg") or self._innermost(["math", "svg"])
        )
        if tag not in VOID_TAGS and not is_self_closing:
            self._places[tag].append(len(self.open))
            self._last_blocks.append(
                len(self.open)
                if tag in BLOCK_TAGS or tag in SCOPE_TAGS
                else self._last_blocks[-1]
            )
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "p" and not self._close(["p"], SCOPE_TAGS):
            self.start(tag)
            self._close(["p"], ())
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close([tag], TABLE_SCOPE_TAGS)
        elif tag in HIDDEN_TAGS:
            self._close([tag], ())
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag],
                SCOPE_TAGS | LIST_TAGS if tag == "li" else SCOPE_TAGS,
            )
        elif (depth := self._innermost([tag])) > self._last_blocks[-1]:
            self._close([tag], ())
        elif depth > self._innermost(SCOPE_TAGS):
            # An inline end tag cannot close a block opened inside the element, so defer it until that block closes.
            self._places[tag].pop()

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost of ``tags`` and its open descendants, unless one of ``scope_tags`` is open inside it."""
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self.open) - 1 and depth < self._innermost(scope_tags)
        ):
            return False
        while (top := len(self.open) - 1) and (
            top >= depth or top != self._innermost([self.open[top].tag])
        ):
            depths = self._places[self.open.pop().tag]
            self._last_blocks.pop()
            if depths and depths[-1] == top:
                depths.pop()
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._places.get(tag))], default=0
        )

    def _attach(self, child: Element | str) -> None:
        self.open[min(len(self.open) - 1, MAX_DEPTH)].children.append(child)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight digits.

    Eight digits already exceed the Unicode range, and thousands of digits would fail integer conversion.
    """
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _build_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
    declarations = (
        part.partition(":")
        for part in attributes.get("style", "").lower().split(";")
        if part
    )
    style = {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }
    hidden_by_default = "hidden" in attributes or (
        tag == "dialog" and "open" not in attributes
    )
    is_hidden = (
        tag in HIDDEN_TAGS
        or style.get("display", "none" if hidden_by_default else "") == "none"
    )
    displayed = parent.shows(tag) and not is_hidden and style.get("opacity") != "0"
    visibility = style.get("visibility")
    visible = visibility == "visible" or (
        parent.visible and visibility not in ("hidden", "collapse")
    )
    return Element(tag, attributes, style, [], displayed, visible)
