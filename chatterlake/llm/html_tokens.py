"""Tokenize HTML into a flat sequence of layout element starts, ends and text blocks.

Each token is a hash that includes its ancestor path, so identical markup or text under different
paths produces different tokens. Malformed markup is repaired during parsing, in linear time.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Token bit flags. A token with neither START nor END set is a text block.
START, END, CONTAINER, ARTICLE, MAIN, FURNITURE, TITLE, SECTION = (
    1 << bit for bit in range(8)
)

# HTML elements grouped by layout role. All others are inline.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_GROUP_TAGS = frozenset(
    "blockquote details dl fieldset figure hgroup ol table th tr ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _GROUP_TAGS | _PARAGRAPH_TAGS | _BOILERPLATE_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORD_PATTERN = re.compile(
    "(?:ad|advert|advertisement|advertising|alert|banner|breadcrumb|comment|complementary|consent"
    "|contentinfo|cookie|dialog|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter"
    "|notice|pagination|popup|promo|related|replies|reply|share|sharing|sidebar|social|sponsor"
    "|sponsored|subscribe|toolbar|widget)s?"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.I)
    for name in _RAW_TEXT_TAGS
}
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+\b|\d{3,}")
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

_ELEMENT_CACHE: dict[tuple[str, str], tuple[str, int, bool]] = {}


class PageOutline(NamedTuple):
    """A page's tokens with their flags, text lengths and link text lengths in code points."""

    tokens: list[int]
    flags: list[int]
    sizes: list[int]
    linked: list[int]


def read_page(markup: str | None, seed: int = 0) -> tuple[PageOutline, list[str]]:
    """Parse a page into its outline and the text of each token. Null is treated as an empty page.

    Character references are decoded and whitespace is collapsed. Text in scripts, styles,
    controls and hidden elements is skipped.
    """
    parser = _PageParser(seed)
    markup = markup or ""
    pos = 0
    while tag := _MARKUP_PATTERN.search(markup, pos):
        if tag.start() > pos:
            parser.add_text(markup[pos : tag.start()])
        (is_end, name, attributes), pos = tag.groups(""), tag.end()
        name = name.lower()
        if not name or name in ("html", "head", "body"):
            continue
        if is_end:
            parser.end(name)
        elif name in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[name].search(markup, pos).end()
        else:
            parser.start(name, attributes)
    parser.add_text(markup[pos:])
    parser.end("body")
    return parser.outline, parser.texts


class _Element(NamedTuple):
    name: str
    path: int
    box_flags: int
    is_unseen: bool


class _PageParser:
    """Tracks the stack of open elements and the tokens emitted so far."""

    def __init__(self, seed: int) -> None:
        self.outline = PageOutline([], [], [], [])
        self.texts = []
        self._open = [_Element("", seed, 0, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked, self._is_in_link = 0, False
        self.start("body", "")

    def add_text(self, text: str) -> None:
        if self._open[-1].is_unseen:
            return
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._is_in_link:
            self._n_linked += len(text)

    def start(self, name: str, attributes: str) -> None:
        if name in _VOID_TAGS or (
            attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"
        ):
            self._separate(name)
            return
        classify = (
            _classify_element_cached if len(attributes) < 100 else _classify_element
        )
        label, box_flags, is_hidden = classify(name, attributes)
        if name in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].name == "p":
                self._close()
            while self._open[-1].name in _IMPLIED_END_TAGS.get(name, ()):
                self._close()
        elif not is_hidden and not self._open[-1].is_unseen:
            self._is_in_link |= name == "a" and "href" in attributes.lower()
            return
        parent = self._open[-1]
        element = _Element(
            name, _hash(label, parent.path), box_flags, is_hidden or parent.is_unseen
        )
        self._open.append(element)
        self._n_open[name] += 1
        if box_flags and not element.is_unseen:
            self._emit(element.path, box_flags)

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
        elif name == "a":
            self._is_in_link = False
        self._separate(name)
        if self._n_open.get(name):
            while self._close() != name:
                pass

    def _separate(self, name: str) -> None:
        if name == "br":
            self.add_text(" ")
        elif name == "hr":
            self._end_block()

    def _close(self) -> str:
        self._end_block()
        element = self._open.pop()
        self._n_open[element.name] -= 1
        if element.box_flags and not element.is_unseen:
            self._emit(_hash("/", element.path), END)
        return element.name

    def _end_block(self) -> None:
        if not self._pieces or self._open[-1].is_unseen:
            return
        if text := " ".join("".join(self._pieces).split()):
            flags = TITLE if self._n_open.get("h1") else 0
            token = _hash(text, self._open[-1].path + 1)
            self._emit(token, flags, text, min(self._n_linked, len(text)))
        self._pieces, self._n_linked = [], 0

    def _emit(
        self, token: int, flags: int, text: str = "", n_link_chars: int = 0
    ) -> None:
        tokens, all_flags, sizes, link_sizes = self.outline
        tokens.append(token)
        all_flags.append(flags)
        sizes.append(len(text))
        link_sizes.append(n_link_chars)
        self.texts.append(text)


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _classify_element(name: str, attributes: str) -> tuple[str, int, bool]:
    """Return an element's path label, its layout flags (0 if none) and whether it is hidden."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(
        attrs[key] for key in ("id", "class", "role") if key in attrs
    )
    # A heading's id is generated from its text, so it does not indicate a layout role.
    role_hints = (
        attrs.get("class", "")
        if name in _PARAGRAPH_TAGS and name != "p"
        else identifiers
    )
    is_boilerplate = any(
        _BOILERPLATE_WORD_PATTERN.fullmatch(word.lower())
        for word in _WORD_PATTERN.findall(role_hints)
    )
    is_hidden = "hidden" in attrs or (
        "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    flags = (
        CONTAINER * (name in _CONTAINER_TAGS)
        | ARTICLE * (name == "article")
        | SECTION * (name == "section")
        | MAIN * (name == "main" or attrs.get("role") == "main")
        | FURNITURE * (is_boilerplate or name in _BOILERPLATE_TAGS)
    )
    is_layout_element = name in _BLOCK_TAGS and (flags or name not in _PARAGRAPH_TAGS)
    label = (
        f"{name} {_SERIAL_NUMBER_PATTERN.sub('', identifiers)}" if identifiers else name
    )
    return (
        label,
        START | flags if is_layout_element else 0,
        name in _HIDDEN_TAGS or bool(is_hidden),
    )


def _classify_element_cached(name: str, attributes: str) -> tuple[str, int, bool]:
    """Call :func:`_classify_element` through a bounded cache, since templates repeat their tags."""
    if (name, attributes) not in _ELEMENT_CACHE:
        if len(_ELEMENT_CACHE) > 10_000:
            _ELEMENT_CACHE.clear()
        _ELEMENT_CACHE[name, attributes] = _classify_element(name, attributes)
    return _ELEMENT_CACHE[name, attributes]
