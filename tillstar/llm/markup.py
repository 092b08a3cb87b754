"""Parse HTML into a balanced stream of block elements and text blocks.

Inline markup is flattened to text, scripts and comments are stripped, and missing end tags are
inferred, so pages that share a template produce similar streams even if their HTML is malformed.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT, LINK = "#text", "#link"
BOILERPLATE_MARKER = "!"

# Block-level tags: prose, boilerplate (never part of an article) and generic containers.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption caption".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select noscript template svg".split()
)
CONTAINER_TAGS = frozenset(
    "main article section div center address details summary fieldset "
    "table thead tbody tfoot tr td th".split()
)
BODY_TEXT_TAGS = PROSE_TAGS | {TEXT, LINK}

# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)

# Boilerplate that can appear mid-sentence: widgets, and inline elements that are hidden or have
# one of these keywords in their class, id or role.
WIDGET_TAGS = frozenset("button select noscript template svg".split())
INLINE_TAGS = frozenset("a b em i ins label small span strong".split())
AD_NOTICE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement consent cookie cookies notice promo sponsor "
    "sponsored".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Beyond this depth, nested elements of the same kind are flattened to keep the tree shallow.
MAX_DEPTH = 64

_BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(script|style|title|textarea|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTR_PATTERN = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
# Skip modifiers such as "has-sidebar" or "no-ads", which do not denote a sidebar or an ad.
_ATTR_KEYWORD_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S+|([a-z]+)")
_FRAGMENT_LINK_PATTERN = re.compile(r"""href\s*=\s*["']?#\w""", re.IGNORECASE)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?=[\s=]|$)|aria-hidden=["']?true|display\s*:\s*none"""
)


class Element(NamedTuple):
    """A block element with its children, or a text block with its index and length."""

    label: str
    children: list["Element"]
    block: int | None = None
    chars: int = 0


def get_tag(label: str) -> str:
    return label.removesuffix(BOILERPLATE_MARKER).partition(".")[0]


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, its first class, id or role, and a marker if boilerplate."""
    is_boilerplate = tag in BOILERPLATE_TAGS
    if attributes := attributes.lower():
        names = " ".join(_NAME_ATTR_PATTERN.findall(attributes))
        has_keyword = not BOILERPLATE_KEYWORDS.isdisjoint(
            _ATTR_KEYWORD_PATTERN.findall(names)
        )
        is_boilerplate = (
            is_boilerplate or has_keyword or bool(_HIDDEN_PATTERN.search(attributes))
        )
        if name_match := re.search("[a-z][a-z_-]{0,40}", names):
            tag = f"{tag}.{name_match[0]}"
    return tag + BOILERPLATE_MARKER * is_boilerplate


@lru_cache(1024)
def _is_inline_boilerplate(attributes: str) -> bool:
    """Return whether an inline element is hidden, an ad or a notice."""
    attributes = attributes.lower()
    keywords = _ATTR_KEYWORD_PATTERN.findall(
        " ".join(_NAME_ATTR_PATTERN.findall(attributes))
    )
    return not AD_NOTICE_KEYWORDS.isdisjoint(keywords) or bool(
        _HIDDEN_PATTERN.search(attributes)
    )


def _element_kind(element: Element) -> tuple[str, bool]:
    return get_tag(element.label), element.label.endswith(BOILERPLATE_MARKER)


def _open_at_depth_limit(
    path: tuple[Element, ...], element: Element
) -> tuple[Element, ...]:
    """Open an element on a path that starts at the depth limit, and return the path to its text.

    If the path already has an element of the same kind, boilerplate is added as its sibling to
    preserve the marker. Any other element is unwrapped, so its content goes to its parent.
    """
    ancestor_kinds = list(map(_element_kind, path[1:]))
    kind = _element_kind(element)
    if kind in ancestor_kinds:
        if not element.label.endswith(BOILERPLATE_MARKER):
            return path
        path = path[: ancestor_kinds.index(kind) + 1]
    path[-1].children.append(element)
    return (*path, element)


class Page:
    """A parsed HTML page: the ``root`` element and the text ``blocks`` its leaves index into."""

    def __init__(self, html: str) -> None:
        self.root = Element("page", [])
        self.blocks: list[str] = []
        self._tags, self._paths = ["page"], [(self.root,)]
        self._open_tags: Counter[str] = Counter()
        parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        text_parts = [parts[0]]
        link_chars = 0
        in_link = False
        tokens = zip(*(parts[field::5] for field in range(2, 6)))
        for slash, tag, attributes, text in self._without_inserts(tokens):
            if tag in _BLOCK_TAGS or tag in ("br", "hr"):
                if text_parts:
                    self._add_block(text_parts, link_chars)
                    text_parts, link_chars = [], 0
                if slash:
                    self._close(tag)
                    in_link = False
                elif tag in _BLOCK_TAGS:
                    self._open(tag, attributes)
            elif tag == "a":
                is_heading_anchor = self._tags[
                    -1
                ] in _HEADINGS and _FRAGMENT_LINK_PATTERN.search(attributes)
                in_link = "href" in attributes.lower() and not is_heading_anchor
            if text:
                text_parts.append(text)
                link_chars += in_link * len(text.strip())
        self._add_block(text_parts, link_chars)

    def _without_inserts(self, tokens: Iterator[tuple]) -> Iterator[tuple]:
        """Yield lowercased tags with their trailing text, skipping inline boilerplate.

        An unclosed boilerplate element ends with its enclosing block.
        """
        skipped_tag, depth = None, 0
        for slash, tag, attributes, text in tokens:
            tag = tag and tag.lower()
            if tag in WIDGET_TAGS and attributes.endswith("/"):
                tag = None
            if depth and (tag not in _BLOCK_TAGS or tag in WIDGET_TAGS):
                if tag == skipped_tag:
                    depth += -1 if slash else 1
                if not depth:
                    yield None, None, None, text
            elif not slash and self._interrupts(tag, attributes):
                skipped_tag, depth = tag, 1
            else:
                if depth and skipped_tag in WIDGET_TAGS and not slash:
                    # Treat a widget that contains block elements as block-level boilerplate.
                    yield "", skipped_tag, "", ""
                depth = 0
                yield slash, tag, attributes, text

    def _interrupts(self, tag: str | None, attributes: str | None) -> bool:
        if tag in WIDGET_TAGS:
            return self._tags[-1] in PROSE_TAGS
        return (
            tag in INLINE_TAGS
            and bool(attributes)
            and _is_inline_boilerplate(attributes)
        )

    def _add_block(self, text_parts: list[str], link_chars: int) -> None:
        if text := " ".join("".join(map(_unescape_html, text_parts)).split()):
            label = LINK if link_chars > 0.7 * len(text) else TEXT
            self._paths[-1][-1].children.append(
                Element(label, [], len(self.blocks), len(text))
            )
            self.blocks.append(text)

    def _open(self, tag: str, attributes: str) -> None:
        while self._tags[-1] == "p" or self._tags[-1] in _IMPLICITLY_CLOSED_BY.get(
            tag, ()
        ):
            self._close(self._tags[-1])
        path = self._paths[-1]
        element = Element(_build_label(tag, attributes), [])
        if len(self._tags) < MAX_DEPTH:
            path[-1].children.append(element)
            self._paths.append((element,))
        else:
            self._paths.append(_open_at_depth_limit(path, element))
        self._tags.append(tag)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._tags.pop()
            self._paths.pop()
            self._open_tags[closed_tag] -= 1


def _unescape_html(text: str) -> str:
    """Decode character references, replacing huge numeric ones that Python may refuse to parse."""
    return unescape(re.sub(r"&#\d{99,};?", "\ufffd", text)) if "&" in text else text
