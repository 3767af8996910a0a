"""Parse an HTML page into text blocks, each with its tag path from the root.

Parsing is lenient, as in a browser: end tags may be missing or unmatched, and a page may be
truncated anywhere. Inline elements are excluded from paths, and those named as ads are skipped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from string import digits
from typing import NamedTuple

from tillworks.llm.html_names import ADVERT_NAMES, BOILERPLATE_NAMES, name_words

# HTML elements, grouped by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_ELEMENTS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure "
    "figcaption hgroup details summary".split()
)
CONTAINERS = frozenset(
    "div section article main header footer nav aside form fieldset address center menu "
    "dialog".split()
)
IGNORED_ELEMENTS = frozenset(
    "svg template button select object canvas video audio".split()
)
RAW_TEXT_ELEMENTS = frozenset(
    "script style title textarea noscript iframe noframes noembed".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, nested scope elements that prevent the close).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class TagPath:
    """A path from the root to a group of elements, keyed by tag, class, id, role and table column.

    Each `article` is self-contained, so it always gets its own path.
    """

    parent: TagPath | None = None
    tag: str = ""
    names: str = ""
    role: str = ""
    children: dict[tuple[str, str, int], TagPath] = field(default_factory=dict)
    opened: dict[tuple[str, str], int] = field(default_factory=dict)
    cells_so_far: int = 0

    @property
    def instances(self) -> int:
        """The number of elements under the parent path with the same tag and names."""
        return self.parent.opened[self.tag, self.names] if self.parent else 1


class Block(NamedTuple):
    path: TagPath
    text: str
    link_length: int


class Page:
    """A parsed page, with `blocks` in document order and `paths` ordered parents first."""

    def __init__(self, markup: str):
        self.paths, self.blocks = [TagPath()], []
        self._path = self.paths[0]
        self._open = Counter()
        self._never_closed = set()
        self._pieces = []
        self._link_length = 0
        self._in_link = False
        pos = 0
        while match := _MARKUP.search(markup, pos):
            self._add_text(markup[pos : match.start()])
            pos, (closing_slash, tag, attribute_text) = match.end(), match.groups("")
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                pos = self._start(tag.lower(), attribute_text, markup, pos)
        self._add_text(markup[pos:])
        self._end_block()

    def _start(self, tag: str, attribute_text: str, markup: str, pos: int) -> int:
        """Open an element, or skip one with no visible text. Return the offset to resume from."""
        matches = _ATTRIBUTE.findall(attribute_text)
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        names = _names(tag, attributes)
        is_custom_container = "-" in tag and name_words(names) & BOILERPLATE_NAMES
        if (
            tag in VOID_ELEMENTS
            or (tag in IGNORED_ELEMENTS or is_custom_container)
            and attribute_text.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._end_block()
        elif tag in ("html", "body"):
            pass
        elif (
            tag in RAW_TEXT_ELEMENTS
            or tag in IGNORED_ELEMENTS
            or hidden
            and tag not in TEXT_ELEMENTS
        ):
            return self._skip(tag, markup, pos)
        elif tag in TEXT_ELEMENTS or tag in CONTAINERS or is_custom_container:
            self._end_block()
            self._end_implied(tag)
            self._descend(
                tag, f"{names} hidden" if hidden else names, attributes.get("role", "")
            )
        elif name_words(names) & ADVERT_NAMES:
            return self._skip(tag, markup, pos)
        elif tag == "a":
            self._in_link = "href" in attributes
        return pos

    def _descend(self, tag: str, names: str, role: str) -> None:
        parent = self._path
        parent.cells_so_far += tag == "td"
        instance = parent.opened[tag, names] = parent.opened.get((tag, names), 0) + 1
        child_key = (tag, names, instance if tag == "article" else parent.cells_so_far)
        if child_key not in parent.children:
            parent.children[child_key] = TagPath(parent, tag, names, role.lower())
            self.paths.append(parent.children[child_key])
        self._path = parent.children[child_key]
        self._path.cells_so_far = 0
        self._open[tag] += 1

    def _end_implied(self, tag: str) -> None:
        if self._path.tag == "p" or self._path.tag in HEADINGS:
            self._end(self._path.tag)
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open[name] for name in tags_to_close):
            path = self._path
            while path.tag not in tags_to_close and path.tag not in scope_tags:
                path = path.parent
            if path.tag in tags_to_close:
                self._end(path.tag)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif open_count := self._open[tag]:
            self._end_block()
            self._in_link = False
            while self._open[tag] == open_count:
                self._open[self._path.tag] -= 1
                self._path = self._path.parent

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append(html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)))
            self._link_length += self._in_link and len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._path, text, min(self._link_length, len(text)))
            )
        self._pieces, self._link_length = [], 0

    def _skip(self, tag: str, markup: str, pos: int) -> int:
        """Return the offset just past the element's end tag.

        An unclosed raw text element consumes the rest of the page; other unclosed elements consume
        nothing.
        """
        depth = 1
        slash = "/" if tag in RAW_TEXT_ELEMENTS else "/?"
        pattern = re.compile(
            rf"<({slash}){re.escape(tag)}(?=[\s/>])[^>]*>?", re.IGNORECASE
        )
        for match in () if tag in self._never_closed else pattern.finditer(markup, pos):
            depth += -1 if match[1] else 1
            if depth == 0:
                return match.end()
        self._never_closed.add(tag)
        return len(markup) if tag in RAW_TEXT_ELEMENTS else pos


def _names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's class, role, itemprop, id, custom tag name and single-word ARIA label.

    List entries have numbered ids, so trailing digits are stripped. A heading's id is usually just
    a slug of its text, so it is dropped unless it is purely alphabetic.
    """
    id_attr = attributes.get("id", "")
    label = attributes.get("aria-label", "")
    if tag in HEADINGS and not id_attr.isalpha():
        id_attr = ""
    elif tag in ("article", "li", "p") or "class" in attributes:
        id_attr = id_attr.rstrip(digits)
    names = [attributes.get(name) for name in ("class", "role", "itemprop")]
    return " ".join(
        filter(None, [*names, id_attr, "-" in tag and tag, label.isalpha() and label])
    )
