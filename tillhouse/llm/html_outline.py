"""Parse an HTML page into text blocks and score its containers as article candidates."""

import functools
import hashlib
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in a page.
_CONTAINER_TAGS = set("body main article section div td center form".split())
_BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
_HIDDEN_TAGS = set(
    "button select label svg canvas audio video object template datalist".split()
)
_BLOCK_TAGS = {
    *_CONTAINER_TAGS,
    *_BOILERPLATE_TAGS,
    *"p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption tr th blockquote pre".split(),
    *"address figure figcaption details summary fieldset legend br hr".split(),
}
_VOID_AND_ROOT_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split(),
    *"html head body".split(),
}
# Elements that a start tag implicitly closes when they are innermost, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that mark an element as boilerplate or as article content.
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"ad(?:s|v|box|unit|slot|sense|banner|sbygoogle)?|advert\w*|sponsor\w*|promo\w*|banner"
    r"|\w*nav|navbar|navigation|\w*menu|menubar|breadcrumbs?|crumbs|pagination|pager|toolbar"
    r"|topbar|header|hdr|masthead|\w*footer|foot|ftr|contentinfo|copyright|legal|disclaimer"
    r"|side|\w*sidebar\w*|aside|rail|complementary|widgets?|related|recommended|popular|trending"
    r"|share|sharing|social|newsletter|subscribe|signup|login|search|paywall"
    r"|cookie\w*|consent|gdpr|notices?|notification|alert\w*|popup|modal|dialog|overlay"
    r"|comment(?!ary)\w*|disqus|discussion|reply|replies|respond|responses"
)
_ARTICLE_WORD_PATTERN = re.compile(
    r"article\w*|content|entry|post|story|main|text|prose"
)
# Classes that describe a state or a topic, such as "has-sidebar" or "tag-social".
_IGNORED_LABEL_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|no|is|tag|category)[-_]|^(?:odd|even|first|last)$"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>
        (?:[^<]++|<(?!/\1[\s>]))*+[^>]*+>?
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.I | re.S | re.X,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# These numbers aren't valid code points, and the longest exceed Python's int conversion limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Longer paths are hashed before being used as a prefix for child paths, which keeps them distinct.
_MAX_PATH_PREFIX_LENGTH = 1000
_MENU_LINK_DENSITY = 0.7
_ARTICLE_BONUS = 1.5
# Fraction of a container's score propagated to its parent: by default, and for a single paragraph.
_CONTAINER_SHARE = 0.5
_PARAGRAPH_SHARE = 0.85


class _TagInfo(NamedTuple):
    """Element properties parsed from a start tag. ``step`` is the normalised path segment."""

    step: str
    unseen: bool
    furniture: bool
    article: bool


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Counts and ``landmarks`` (main, article and h1 tags) cover all descendants.

    ``stem`` is the path prefix for its children. ``in_article`` is also true for an article itself.
    """

    tag: str
    look: _TagInfo
    parent: "Element | None"
    path: str
    stem: str
    in_article: bool = False
    n_blocks: int = 0
    n_links: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    landmarks: set[str] = field(default_factory=set)
    dropped: bool = False
    score: float = 0.0

    def lies_in(self, other: "Element") -> bool:
        ancestor = self.parent
        while ancestor is not None and ancestor is not other:
            ancestor = ancestor.parent
        return ancestor is not None


class Outline:
    """A parsed page whose ``containers`` are the article candidates, in document order.

    A container's score is the number of non-link characters in its own blocks plus a fraction of
    its nested containers' scores. Boilerplate, detected by tag, attributes or link density,
    scores 0.
    """

    def __init__(self, html: str) -> None:
        parser = _OutlineParser(html)
        self._elements = parser.elements
        self._blocks = parser.blocks
        descendants = self._elements[1:]
        for element in reversed(descendants):
            _add_counts_to_parent(element)
        for element in descendants:
            element.dropped = _should_drop(element, body=self._elements[0])
        for element in reversed(descendants):
            _propagate_score(element)
        self.containers = [
            e for e in self._elements if e.tag in _CONTAINER_TAGS and not e.dropped
        ]

    def text_of(self, containers: list[Element]) -> str:
        """Return the text of the given containers and any sibling headline, one block per line."""
        included = set(containers)
        wrappers = {c.parent for c in containers if "h1" not in c.landmarks} - {
            self._elements[0]
        }
        for element in self._elements:
            if element.parent in included or (
                element.tag == "h1" and element.parent in wrappers
            ):
                included.add(element)
        return "\n".join(
            text
            for owner, text in self._blocks
            if owner in included and not owner.dropped
        )


class _OutlineParser:
    """A linear-time HTML parser that tolerates malformed markup.

    Block elements are tracked at any depth, and inline elements only if they hide their text.
    """

    def __init__(self, html: str) -> None:
        self.elements = [
            Element("body", _parse_tag_info("body", ""), None, "body", "body")
        ]
        self.blocks: list[tuple[Element, str]] = []
        self._stack = self.elements[:1]
        self._n_open = Counter()
        self._holder = self._stack[0]
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position, (_, closing, tag, attributes) = match.end(), match.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].look.unseen:
            self._holder = self._stack[-1]
            text = (
                unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._link_chars += self._in_link * len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._stack[-1].n_links += self._in_link
        elif tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _VOID_AND_ROOT_TAGS:
            return
        tag_info = _parse_tag_info(tag, attributes)
        if tag in _BLOCK_TAGS:
            while self._stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close()
        elif attributes.endswith("/") or not (
            tag_info.unseen or tag_info.furniture or self._n_open[tag]
        ):
            return
        parent = self._stack[-1]
        tag_info = (
            tag_info._replace(unseen=True)
            if parent.look.unseen or tag not in _BLOCK_TAGS
            else tag_info
        )
        path = f"{parent.stem}>{tag_info.step}"
        in_article = parent.in_article or tag == "article"
        self._stack.append(
            Element(tag, tag_info, parent, path, _shorten_path(path), in_article)
        )
        self.elements.append(self._stack[-1])
        self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        while self._n_open[tag] and self._close() != tag:
            pass

    def _close(self) -> str:
        self._n_open[tag := self._stack.pop().tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            owner = self._holder
            prose_chars = max(len(text) - self._link_chars, 0)
            self.blocks.append((owner, text))
            owner.n_blocks += 1
            owner.link_chars += len(text) - prose_chars
            owner.prose_chars += prose_chars
            owner.score += prose_chars
        self._pieces, self._link_chars = [], 0


def _shorten_path(path: str) -> str:
    if len(path) <= _MAX_PATH_PREFIX_LENGTH:
        return path
    return f"~{hashlib.blake2b(path.encode(), digest_size=16).hexdigest()}"


def _add_counts_to_parent(element: Element) -> None:
    parent = element.parent
    parent.n_blocks += element.n_blocks
    parent.n_links += element.n_links
    parent.link_chars += element.link_chars
    parent.prose_chars += element.prose_chars
    parent.landmarks |= element.landmarks
    if element.tag in ("main", "article", "h1"):
        parent.landmarks.add(element.tag)


def _should_drop(element: Element, body: Element) -> bool:
    parent = element.parent
    landmarks = element.landmarks
    # Keep the headline in an article's header, even if the header itself is dropped.
    if (
        element.tag == "h1"
        and "header" in parent.look.step
        and parent.parent.look.article
    ):
        parent = parent.parent
    if parent.dropped or element.look.unseen:
        return True
    if element.look.furniture:
        # Apparent boilerplate may wrap the whole page, due to a misleading name or an unclosed tag.
        wraps_content = "h1" in landmarks and 2 * element.prose_chars > body.prose_chars
        is_masthead = "header" in element.look.step and "article" not in landmarks
        return "main" not in landmarks and (not wraps_content or is_masthead)
    is_link_dense = element.link_chars > _MENU_LINK_DENSITY * (
        element.link_chars + element.prose_chars
    )
    may_be_menu = (
        element.n_links > 1
        and not landmarks
        and element.tag not in ("p", "article", "main")
    )
    return is_link_dense and may_be_menu


def _propagate_score(element: Element) -> None:
    if element.dropped:
        element.score = 0
    elif element.tag not in _CONTAINER_TAGS or element.parent.in_article:
        element.parent.score += element.score
    else:
        is_paragraph = element.n_blocks == 1 and not element.look.article
        share = _PARAGRAPH_SHARE if is_paragraph else _CONTAINER_SHARE
        element.parent.score += element.score * share
    if element.look.article:
        element.score *= _ARTICLE_BONUS


@functools.lru_cache(maxsize=4096)
def _parse_tag_info(tag: str, attributes: str) -> _TagInfo:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not _IGNORED_LABEL_PATTERN.search(name)
    ]
    names = " ".join(
        [*classes, *(values.get(key, "") for key in ("id", "role", "itemprop"))]
    )
    words = [
        word.lower() for word in re.findall("[A-Z]?[a-z]{1,30}|[A-Z]{1,30}", names)
    ]
    selectors = [f".{name}" for name in classes] or [
        f"#{n}" for n in values.get("id", "").split()
    ]
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    has_boilerplate_name = (tag in _BLOCK_TAGS or tag == "ins") and any(
        map(_BOILERPLATE_WORD_PATTERN.fullmatch, words)
    )
    return _TagInfo(
        step=tag
        + "".join(
            sorted({re.sub(r"[0-9][0-9a-f]*", "*", selector) for selector in selectors})
        ),
        unseen=tag in _HIDDEN_TAGS
        or is_hidden
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
        furniture=tag in _BOILERPLATE_TAGS or has_boilerplate_name,
        article=tag in ("article", "main")
        or any(map(_ARTICLE_WORD_PATTERN.fullmatch, words)),
    )
