"""Tokenize HTML into a flat sequence of tags and text nodes annotated with their page context.

Malformed markup is handled as in browsers, in linear time: unclosed elements end with their parent
or the page, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Standard HTML element names, grouped by how the tokenizer treats them.
TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption caption br hr dl dt dd".split()
)
PROSE_BLOCKS = TEXT_BLOCKS | {"ul", "ol", "li"}
CONTAINER_TAGS = frozenset(
    "html body main article section div header footer nav aside address form fieldset legend "
    "details summary dialog menu center hgroup".split()
)
BLOCK_TAGS = (
    PROSE_BLOCKS
    | CONTAINER_TAGS
    | frozenset("table thead tbody tfoot tr td th".split())
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select label svg template video audio".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_HINTS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar "
    "aside complementary widget related recommended share sharing social newsletter subscribe "
    "signup login search cookie cookies consent notice alert dialog popup modal disclaimer "
    "copyright comment comments reply replies discussion".split()
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Modifier classes such as "has-sidebar" and "tag-ads" describe the page or post, not the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*")
_HINT_ATTRIBUTE = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HEADLINE, _MAIN = 1, 2
_ROOT_TAGS = ("html", "body")
# Text in a cell or div may be a paragraph of its parent or a whole article, so it counts only
# partially towards the parent.
_CHILD_SHARE = 0.75
# An element's prose score is halved per level of distance from a headline, up to this many levels.
_MAX_ANCESTOR_DEPTH = 3
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in NON_RENDERED_TAGS
}


class Token(NamedTuple):
    """An HTML tag or text node.

    ``kind`` is ``<name`` for a tag. For text, it is the enclosing block's name, or ``a`` in a link.
    ``layout`` is ``core`` within the element with the most prose, ``near`` or ``far`` by proximity
    to it, or ``apart`` when separate from both it and its headline. ``zone`` is ``inside`` or
    ``outside`` the main content if the page marks it up semantically, and otherwise equals
    ``layout``. ``is_furniture`` flags boilerplate.
    """

    position: int
    kind: str
    text: str
    n_words: int
    layout: str
    zone: str
    is_furniture: bool


class _Element:
    __slots__ = (
        "name markup parent block in_link article main signs is_furniture n_words n_linked holds "
        "layout"
    ).split()

    def __init__(self, name: str, parent: "_Element | None", markup: str = "") -> None:
        is_article, is_main, hints = _classify_tag(
            name, markup if _HINT_ATTRIBUTE.search(markup) else ""
        )
        self.name = name
        self.markup = markup
        self.parent = parent
        self.n_words = self.n_linked = 0
        self.block = self if name in BLOCK_TAGS else parent.block
        self.in_link = name == "a" or name not in BLOCK_TAGS and parent.in_link
        self.article = parent and parent.article or (self if is_article else None)
        self.main = parent and parent.main or (self if is_main else None)
        self.holds = _HEADLINE * (name == "h1") | _MAIN * is_main
        if hints and (self.article or self.main):
            hints -= {"header"}
        self.signs = hints
        self.is_furniture = bool(hints) and name not in _ROOT_TAGS


def _classify_tag(name: str, markup: str) -> tuple[bool, bool, set[str]]:
    """Return ``(is_article, is_main, boilerplate hints)`` from a tag's name and attributes."""
    hints = {name} if name in BOILERPLATE_TAGS else set()
    if not markup:
        return name == "article", name == "main", hints
    attributes = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(markup)
    }
    identifiers = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    keywords = _NAME_PART.findall(_MODIFIER_CLASS.sub("", identifiers))
    hints |= BOILERPLATE_HINTS.intersection(map(str.lower, keywords))
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        hints.add("hidden")
    is_article = name == "article" or attributes.get("itemprop") == "articleBody"
    return is_article, name == "main" or attributes.get("role") == "main", hints


class _Outline:
    """A page's element tree, stored in document order."""

    def __init__(self) -> None:
        self.current = _Element("html", None)
        self.elements = [self.current]
        self._n_open = Counter()

    def open(self, name: str, attributes: str) -> _Element:
        if name in BLOCK_TAGS and name != "br":
            self.close("p")
        if (
            name in IMPLICITLY_CLOSED_TAGS
            and self.current.block.name == name
            or name == "a"
        ):
            self.close(name)
        element = _Element(name, self.current, attributes)
        self.elements.append(element)
        if name not in VOID_TAGS and (
            name in BLOCK_TAGS or not attributes.endswith("/")
        ):
            self.current = element
            self._n_open[name] += 1
        return element

    def close(self, name: str) -> _Element:
        element = self.current
        while self._n_open[name]:
            element, self.current = self.current, self.current.parent
            self._n_open[element.name] -= 1
            if element.name == name:
                break
        return element

    def close_inline(self, name: str) -> _Element:
        """Close an inline element, unless the current element is a block, which must stay open."""
        return self.current if self.current.name in BLOCK_TAGS else self.close(name)

    def settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, except from main content wrappers."""
        for element in reversed(self.elements[1:]):
            element.parent.n_words += element.n_words
            element.parent.n_linked += (
                element.n_words if element.in_link else element.n_linked
            )
            element.parent.holds |= element.holds
        half_page_words = self.elements[0].n_words / 2
        n_headlines = sum(element.name == "h1" for element in self.elements)
        for element in self.elements[1:]:
            wraps_content = (
                element.holds & _HEADLINE and element.n_words > half_page_words
            )
            if element.holds & _MAIN or wraps_content and element.name != "header":
                element.is_furniture = False
            elif element.holds & _HEADLINE and element.signs == {"header"}:
                # Treat it as a site header if it is top-level, has links, or the page has several h1s.
                is_top_level = element.parent.name in _ROOT_TAGS
                element.is_furniture &= (
                    is_top_level or element.n_linked > 0 or n_headlines > 1
                )
            elif element.name == "article" and element.parent.article:
                # Per the HTML standard, a nested article is a comment on the outer one.
                element.is_furniture = True
            element.is_furniture |= element.parent.is_furniture


def tokenize(html: str) -> list[Token]:
    """Return tokens for all tags and rendered text.

    Character references are decoded, and block tags have a single space as their text.
    """
    outline, raw_tokens, position, length = _Outline(), [], 0, len(html)
    while position < length:
        match = _MARKUP.search(html, position)
        start, end = match.span() if match else (length, length)
        if start > position:
            text, element = html[position:start], outline.current
            text = (
                unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            kind = "a" if element.in_link else element.block.name
            element.n_words += (n_words := len(text.split()))
            raw_tokens.append((position, kind, text, n_words, element))
        position = end
        if match and match[2]:
            name = match[2].lower()
            is_block = name in BLOCK_TAGS
            if match[1]:
                is_inline = not is_block and name not in BOILERPLATE_TAGS
                element = (
                    outline.close_inline(name) if is_inline else outline.close(name)
                )
            else:
                element = outline.open(name, match[3])
                if name in NON_RENDERED_TAGS and element is outline.current:
                    position = _END_TAG_PATTERNS[name].search(html, end).start()
            kind = f"<{name}" if is_block or name == "a" else "<inline"
            raw_tokens.append((start, kind, " " * is_block, 0, element))

    outline.settle_furniture()
    content = _find_semantic_content(raw_tokens)
    in_content = {
        e for e in outline.elements if content is None or content in (e.article, e.main)
    }
    _mark_layout(
        outline.elements, [token for token in raw_tokens if token[-1] in in_content]
    )

    def get_zone(element: _Element) -> str:
        return (
            element.layout
            if content is None
            else "inside" if element in in_content else "outside"
        )

    return [
        Token(
            position,
            kind,
            text,
            n_words,
            element.layout,
            get_zone(element),
            element.is_furniture,
        )
        for position, kind, text, n_words, element in raw_tokens
    ]


def _mark_layout(elements: list[_Element], raw_tokens: list[tuple]) -> None:
    """Set each element's ``layout`` relative to the core, the element with the best prose score.

    The content root is the smallest element containing both the core and a headline, if any.
    """
    prose_counts = _count_prose_words(raw_tokens)
    distances = _headline_distances(elements)

    def score_element(element: _Element) -> float:
        path_lengths = (
            distances[e] + n
            for n, e in enumerate(_iter_ancestors(element))
            if e in distances
        )
        return prose_counts[element] / 2 ** min([*path_lengths, _MAX_ANCESTOR_DEPTH])

    def may_continue_content(sibling: _Element) -> bool:
        same_markup = (sibling.name, sibling.markup) == (
            content_root.name,
            content_root.markup,
        )
        is_series = same_markup and (
            content_root.name == "section" or bool(content_root.markup)
        )
        return is_series or prose_counts[sibling] > prose_counts[core]

    core = content_root = max(prose_counts, key=score_element, default=elements[0])
    while content_root and content_root not in distances:
        content_root = content_root.parent
    for element in elements:
        layout = (
            element.parent.layout
            if element.parent
            else "apart" if content_root else "far"
        )
        if element is core or element is content_root:
            layout = "core" if element is core else "near"
        elif (
            layout == "apart"
            and element.parent is content_root.parent
            and may_continue_content(element)
        ):
            layout = "far"
        elif (
            layout == "core"
            and element.block is element
            and _is_outside_prose(element, core)
        ):
            layout = "far" if core.name == "body" else "near"
        element.layout = layout


def _count_prose_words(raw_tokens: list[tuple]) -> Counter:
    """Count words per paragraph container, excluding links, headlines and boilerplate."""
    prose_counts = Counter()
    for _, kind, _, n_words, element in raw_tokens:
        if n_words and kind not in ("a", "h1") and not element.is_furniture:
            block, is_paragraph = element.block, kind in PROSE_BLOCKS
            containers = (
                e.block
                for e in _iter_ancestors(block.parent)
                if e.block.name not in PROSE_BLOCKS
            )
            prose_counts[next(containers, block)] += n_words * (
                1 if is_paragraph else _CHILD_SHARE
            )
            if not is_paragraph:
                prose_counts[block] += n_words
    return prose_counts


def _headline_distances(elements: list[_Element]) -> dict[_Element, int]:
    """Map each ancestor of a headline to its capped distance from the nearest headline's parent."""
    distances = {}
    for element in reversed(elements[1:]):
        if element.name == "h1" and not element.is_furniture:
            distances[element.parent] = 0
        elif element in distances:
            distances[element.parent] = min(
                distances[element] + 1,
                distances.get(element.parent, _MAX_ANCESTOR_DEPTH),
            )
    return distances


def _iter_ancestors(element: _Element | None) -> Iterator[_Element]:
    for _ in range(_MAX_ANCESTOR_DEPTH):
        if element is None:
            return
        yield element
        element = element.parent


def _is_outside_prose(block: _Element, core: _Element) -> bool:
    """Return whether ``block`` is a menu or belongs to a container nested within ``core``.

    Lists, quotations and tables count as part of the surrounding prose.
    """
    parent_block = block.parent.block
    is_menu = block.name not in TEXT_BLOCKS and 2 * block.n_linked > block.n_words
    is_nested = block.name in CONTAINER_TAGS and (
        parent_block is not core or core.name == "body"
    )
    return (
        is_menu
        or is_nested
        or parent_block is not core
        and parent_block.name in CONTAINER_TAGS
    )


def _find_semantic_content(raw_tokens: list[tuple]) -> _Element | None:
    """Return the element marked up as the page's main content, if any.

    Prefers an article with a headline, then the longest article, then the main element.
    """
    article_counts, main_counts, total_words = Counter(), Counter(), 0
    for _, _, _, n_words, element in raw_tokens:
        if n_words and not element.is_furniture:
            article_counts[element.article] += n_words
            main_counts[element.main] += n_words
            total_words += n_words
    for counts in (article_counts, main_counts):
        # Skip short articles without a headline; they are teasers rather than the main content.
        candidates = [
            e for e in counts if e and (e.holds or 2 * counts[e] >= total_words)
        ]
        if candidates:
            return max(
                candidates,
                key=lambda element: (element.holds & _HEADLINE, counts[element]),
            )
    return None
