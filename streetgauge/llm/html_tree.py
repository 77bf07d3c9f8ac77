"""Parse real-world HTML into an element tree, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape

# As in browsers, elements nested beyond this depth are flattened into siblings. No text is lost.
MAX_DEPTH = 128

# Element categories from the HTML standard's parsing and rendering rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
PREFORMATTED = frozenset("listing plaintext pre textarea xmp".split())
SPACED_BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p plaintext pre table xmp".split())
)
BLOCKS = SPACED_BLOCKS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_SCOPES = CELLS | frozenset("button caption object table template".split())
_ITEM_SCOPES = (_SCOPES | BLOCKS) - {"address", "div", "p"}
_INLINE_SCOPES = _SCOPES | BLOCKS
_TABLE_SCOPES = frozenset({"table", "template"})

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPES),
    "a": ({"a"}, _INLINE_SCOPES),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (CELLS | {"caption", "tr"}, _TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPES)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPES)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _TABLE_SCOPES)),
}

# Matches a tag, comment or declaration. Unterminated markup consumes the remaining input, so nothing is scanned twice.
# The standard library's parser is avoided because, depending on its version, it fails or is quadratic on such input.
_MARKUP = re.compile(
    r"""<(?:(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<inside>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""", re.ASCII)
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
}
# Numbers this large are not valid code points and can exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)


class Element:
    """An HTML element. A false ``is_shown`` hides the whole subtree, while descendants can override ``is_visible``."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None = None
    ):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        style = attributes.get("style")
        self.style = dict(_CSS_DECLARATION.findall(style.lower())) if style else {}

        visibility = self.style.get("visibility")
        is_parent_visible = parent is None or parent.is_visible
        self.is_visible = visibility == "visible" or (
            is_parent_visible and visibility not in ("hidden", "collapse")
        )
        self.is_shown = not (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or self.style.get("display") == "none"
            or (tag == "dialog" and "open" not in attributes)
            or (parent is not None and not parent.shows(tag))
        )

    def shows(self, child_tag: str | None = None) -> bool:
        is_collapsed = self.tag == "details" and "open" not in self.attributes
        return self.is_shown and (not is_collapsed or child_tag == "summary")


def parse(html: str) -> tuple[Element, str | None]:
    """Return the element tree of the page's visible content and the page title."""
    builder = _TreeBuilder()
    html = _OVERLONG_CHAR_REFERENCE.sub("&#xFFFD;", html).removeprefix(
        "\N{BYTE ORDER MARK}"
    )
    builder.feed(html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", ""))
    return builder.open_elements[0], builder.title


class _TreeBuilder:
    def __init__(self):
        self.open_elements = [Element("html", {})]
        self.title: str | None = None
        self._open_tags = Counter()

    def feed(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(unescape(html[pos : markup.start()]))
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end_tag(tag)
            elif tag:
                attributes = reversed(_ATTRIBUTE.findall(markup["inside"]))
                self._start_tag(
                    tag,
                    {name.lower(): value.strip("\"'") for name, value in attributes},
                )
                # Self-closing syntax (<tag/>) only takes effect in SVG and MathML.
                if markup["inside"].endswith("/") and (
                    self._open_tags["svg"] or self._open_tags["math"]
                ):
                    self._close((tag,), _INLINE_SCOPES)
                elif tag in _RAW_TEXT_ENDS:
                    raw_text = html[pos : _RAW_TEXT_ENDS[tag].search(html, pos).start()]
                    self._text(
                        unescape(raw_text) if tag in ("textarea", "title") else raw_text
                    )
                    pos += len(raw_text)
        self._text(unescape(html[pos:]))

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        # Elements that belong in <head> are hidden by their own tags, so there is no need to track where it ends.
        if tag in ("html", "head", "colgroup") or (
            tag in _TABLE_PARTS and not self._open_tags["table"]
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCKS:
            self._close(("p",), _SCOPES)
        if tag in HEADINGS and self.open_elements[-1].tag in HEADINGS:
            self._pop()
        if tag in CELLS and self._depth_of(("tr",), _TABLE_SCOPES) is None:
            self._push("tr", {})
        self._push(tag, attributes)
        if tag in _VOID:
            self._pop()

    def _end_tag(self, tag: str) -> None:
        if tag in ("html", "body"):
            return
        if tag in _HIDDEN_TAGS:
            scopes = ()
        elif tag in _TABLE_PARTS or tag == "table":
            scopes = _TABLE_SCOPES
        elif tag == "li":
            scopes = _SCOPES | LISTS
        else:
            scopes = _SCOPES if tag in _INLINE_SCOPES else _INLINE_SCOPES
        if not self._close(HEADINGS if tag in HEADINGS else (tag,), scopes) and tag in (
            "p",
            "br",
        ):
            self._push(tag, {})
            self._pop()

    def _text(self, data: str) -> None:
        if not data:
            return
        parent = self.open_elements[-1]
        if parent.is_visible and parent.shows():
            parent.children.append(data)
        elif (
            parent.tag == "title" and self.title is None and not self._open_tags["svg"]
        ):
            self.title = " ".join(data.split())

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes, self.open_elements[-1])
        if len(self.open_elements) >= MAX_DEPTH:
            self._pop()
        if element.is_shown:
            self.open_elements[-1].children.append(element)
        self.open_elements.append(element)
        self._open_tags[tag] += 1

    def _pop(self) -> None:
        self._open_tags[self.open_elements.pop().tag] -= 1

    def _close(self, tags: Collection[str], scopes: Collection[str]) -> bool:
        """Close the innermost element in ``tags`` and its descendants, unless one of ``scopes`` is reached first."""
        depth = self._depth_of(tags, scopes)
        while depth is not None and len(self.open_elements) > depth:
            self._pop()
        return depth is not None

    def _depth_of(self, tags: Collection[str], scopes: Collection[str]) -> int | None:
        for depth in range(len(self.open_elements) - 1, 0, -1):
            tag = self.open_elements[depth].tag
            if tag in tags:
                return depth
            if tag in scopes:
                break
        return None
