"""Parse HTML, including malformed markup, into text blocks and their tag paths in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title noscript template textarea select iframe svg canvas object video audio".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q
    rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}, "p": HEADING_TAGS} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button label".split()
)
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead banner topbar
    footer contentinfo copyright sidebar side aside complementary widget related recommended share social
    notice alert cookie cookies consent gdpr disclaimer popup modal dialog ad ads adv advert advertisement
    advertising sponsor sponsored promo form search login signup subscribe newsletter comment comments reply
    replies responses discussion hidden hdr ftr foot""".split()
)
# Boilerplate words that also match as substrings, as in "mainmenu" or "commentlist".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "menu|sidebar|footer|cookie|notice|advert|comment(?!ary)|nav(?![a-z])"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in _NON_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{32,};?")


@dataclass(eq=False, slots=True)
class TagPath:
    """A group of elements with the same path of tags and names from the root, with totals for their direct text."""

    parent: TagPath | None
    tag: str
    names: frozenset[str]
    is_furniture: bool
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0


class TextBlock(NamedTuple):
    """The text between two block boundaries."""

    path: TagPath
    text: str
    link_chars: int


class ParsedPage:
    """A parsed HTML page, with ``blocks`` in document order and ``paths`` ordered parents first.

    Inline elements are omitted from paths unless they are boilerplate, such as a button in a paragraph.
    """

    def __init__(self, source: str) -> None:
        root = TagPath(None, "body", frozenset(), False)
        self.blocks: list[TextBlock] = []
        self._paths = {None: root}
        self._open = [("body", root)]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        position = 0
        while markup := _MARKUP_PATTERN.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(source, position).end()
            elif tag and tag not in _NON_TEXT_TAGS and tag not in _DOCUMENT_TAGS:
                self._start(tag, attributes)
        self._add_text(source[position:])
        self._end_block()
        self.paths: list[TagPath] = list(self._paths.values())

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
        self._parts.append(text)
        if self._n_open["a"]:
            self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._parts.append(" ")
            return
        # Ignore attributes inside <pre> and <code>, where syntax highlighters use classes such as "comment".
        names = (
            _extract_attribute_words(attributes)
            if attributes and not (self._n_open["pre"] or self._n_open["code"])
            else frozenset()
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not names.isdisjoint(
            _BOILERPLATE_WORDS
        )
        if tag == "a":
            self._end(tag)
            if "href" not in attributes.lower():
                return
        if tag not in _INLINE_TAGS:
            while (
                parent_tag := self._open[-1][1].tag
            ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(parent_tag)
        path = self._open[-1][1]
        if is_boilerplate or tag not in _INLINE_TAGS:
            self._end_block()
            key = path, tag, names
            path = self._paths.get(key) or self._paths.setdefault(
                key, TagPath(path, tag, names, is_boilerplate)
            )
            path.elements += 1
        self._open.append((tag, path))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        while True:
            current_tag, path = self._open[-1]
            if path is not self._open[-2][1]:
                self._end_block()
            self._open.pop()
            self._n_open[current_tag] -= 1
            if current_tag == tag:
                return


@lru_cache(maxsize=1024)
def _tokenize_name(value: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(value)
        + _BOILERPLATE_STEM_PATTERN.findall(value)
    )


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    """Return the words in an element's class, id and role, ignoring digits, plus "hidden" if it is not displayed."""
    words = frozenset()
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "id", "role"):
            words |= _tokenize_name(value)
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            words |= {"hidden"}
    return words
