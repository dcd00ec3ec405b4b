"""Fault-tolerant HTML parser that builds a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Block-level tags: flow content (paragraphs, headings, lists) and layout containers.
FLOW_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary "
    "th ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "section table td tr".split()
)
# Void elements, elements whose content is not markup, and elements whose text is not rendered.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = ("script", "style", "textarea", "title")
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Tags and keywords that identify an element as boilerplate or as article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Layout keywords are unambiguous; the other boilerplate keywords could also be an article's topic.
LAYOUT_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs byline commentlist comments "
    "contentinfo disqus footer masthead nav navbar pagination popup promo sidebar signup toolbar "
    "topbar".split()
)
BOILERPLATE_KEYWORDS = LAYOUT_KEYWORDS | frozenset(
    "advertising alert banner comment complementary consent cookie cookies copyright dialog gdpr "
    "header menu modal navigation newsletter notice promoted recommended related replies reply "
    "respond search share social sponsor sponsored subscribe trending".split()
)
# Keywords that describe an element's position or structure rather than its content.
STRUCTURAL_KEYWORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form "
    "icons inline inner item items js left link links list main mobile outer page panel post posts "
    "reader right section site slot stories text this thread tools top unit user widget wrap "
    "wrapper".split()
)
ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())

# Matches the heading of a comments section, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'?|user|no|one) )?"
    r"(?:comments?|replies|kommentare?|commentaires?|coment[aá]rios?)[\W\d]*",
    re.IGNORECASE,
)

# Maps a start tag to the open elements it implicitly closes. Any block element also closes <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"<!(?=--).*?(?:--!?>|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LETTERS = re.compile(r"[a-z]+")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$")


@dataclass(slots=True)
class Element:
    """A block element, stored in pre-order: its descendants follow it up to the index ``end``.

    Attributes:
        is_furniture: Whether the markup identifies the element as boilerplate.
        is_suspect: Whether a label contains a boilerplate keyword. This alone is inconclusive,
            as in ``related-work``.
        is_header: Whether the tag or a label marks the element as a site or article header.
    """

    parent: int
    tag: str
    name: str = ""
    is_furniture: bool = False
    is_suspect: bool = False
    is_header: bool = False
    is_favoured: bool = False
    first_child: str = ""
    end: int = 0


class Block(NamedTuple):
    """Text between block boundaries, with the number of elements opened before it ends."""

    element: int
    text: str
    link_chars: int
    n_elements: int


@dataclass
class Page:
    title: str = ""
    elements: list[Element] = field(default_factory=lambda: [Element(-1, "body")])
    blocks: list[Block] = field(default_factory=list)


class _OpenTag(NamedTuple):
    tag: str
    element: int
    is_unseen: bool
    in_link: bool


def parse_page(html: str) -> Page:
    """Parse a full HTML page without recursion, implicitly closing unclosed tags."""
    builder = _PageBuilder()
    for event_type, value, attributes in _iter_parse_events(html):
        if event_type == "text":
            builder.add_text(value)
        elif event_type == "start":
            builder.start(value, attributes)
        elif event_type == "end":
            builder.end(value)
        else:
            builder.page.title = builder.page.title or " ".join(unescape(value).split())
    return builder.finish()


def count_subtree_chars(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[int], list[int]]:
    """Return the total and link character counts for each element's subtree."""
    total_chars = [0] * len(elements)
    link_chars = [0] * len(elements)
    for block in blocks:
        total_chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    for index in reversed(range(1, len(elements))):
        total_chars[elements[index].parent] += total_chars[index]
        link_chars[elements[index].parent] += link_chars[index]
    return total_chars, link_chars


def names_furniture(label: str) -> bool:
    """Return whether an entire label or caption denotes boilerplate.

    For example, ``share-bar`` matches but ``share-price`` does not.
    """
    words = set(_LETTERS.findall(label.lower())) - STRUCTURAL_KEYWORDS
    return bool(words) and words <= BOILERPLATE_KEYWORDS


def matches_page_title(
    page: Page, block: Block, tags: tuple[str, ...] = ("h1", "h2", "h3")
) -> bool:
    """Return whether a block is a heading that contains the page title or makes up most of it."""
    if page.elements[block.element].tag not in tags:
        return False
    shorter, longer = sorted((page.title, block.text), key=len)
    return shorter in longer and 2 * len(shorter) > len(page.title)


def iter_self_and_ancestors(elements: list[Element], index: int) -> Iterator[int]:
    """Yield the indices of an element and its ancestors, innermost first."""
    while index >= 0:
        yield index
        index = elements[index].parent


def _iter_parse_events(html: str) -> Iterator[tuple[str, str, str]]:
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield "text", html[position : match.start()], ""
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_END and not closing and not attributes.endswith("/"):
            start = position
            position = _RAW_END[tag].search(html, position).start()
            if tag == "title":
                yield "title", html[start:position], ""
        elif tag and tag not in ("html", "head", "body"):
            yield "end" if closing else "start", tag, attributes
    yield "text", html[position:], ""


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._open = [_OpenTag("body", 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        open_tag = self._open[-1]
        if not open_tag.is_unseen:
            text = unescape(raw_text)
            self._pieces.append(text)
            # Count separators and whitespace between links as link text.
            if open_tag.in_link or self._link_chars and not any(map(str.isalnum, text)):
                self._link_chars += len(" ".join(text.split())) + 1

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in NON_TEXT_TAGS and attributes.endswith("/"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        name, labels, is_hidden = (
            _parse_element_attributes(tag, attributes)
            if attributes
            else ("", [], False)
        )
        is_block = tag in FLOW_TAGS or tag in CONTAINER_TAGS
        if is_block:
            self._end_block()
            while (
                current_tag := self._element().tag
            ) == "p" or current_tag in _CLOSED_BY.get(tag, ()):
                self.end(current_tag)
        open_tag = self._open[-1]
        elements = self.page.elements
        is_invisible = open_tag.is_unseen or is_hidden or tag in NON_TEXT_TAGS
        element_index = open_tag.element
        if is_block:
            parent = elements[element_index]
            element_index = len(elements)
            parent.first_child = parent.first_child or tag
            parent.is_favoured |= tag == "h1"
            elements.append(_create_element(open_tag.element, tag, name, labels))
        self._depths[tag].append(len(self._open))
        in_link = open_tag.in_link or tag == "a" and "href" in attributes.lower()
        self._open.append(_OpenTag(tag, element_index, is_invisible, in_link))

    def end(self, tag: str) -> None:
        if not self._depths[tag]:
            if tag in ("p", "br"):
                self._end_block()
            return
        depth = self._depths[tag][-1]
        element_index = self._open[depth].element
        current = self._element()
        if (
            tag in FLOW_TAGS
            or tag in CONTAINER_TAGS
            or current.tag == "p"
            and current.parent == element_index
        ):
            self._end_block()
        elif element_index != self._open[-1].element:
            return
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def finish(self) -> Page:
        self._end_block()
        elements = self.page.elements
        for index in reversed(range(len(elements))):
            element = elements[index]
            element.end = max(element.end, index + 1)
            if index:
                elements[element.parent].end = max(
                    elements[element.parent].end, element.end
                )
        _mark_comments(self.page)
        _unmark_content_headers(self.page)
        _unmark_content_wrappers(self.page)
        return self.page

    def _element(self) -> Element:
        return self.page.elements[self._open[-1].element]

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            page = self.page
            page.blocks.append(
                Block(self._open[-1].element, text, link_chars, len(page.elements))
            )
        self._pieces, self._link_chars = [], 0


def _parse_element_attributes(tag: str, attributes: str) -> tuple[str, list[str], bool]:
    """Return an element's name (first class, falling back to id), labels and hidden flag."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if tag in SUBHEADING_TAGS:
        # Ignore a heading's id, which is just a slug of its text, e.g. "related-work".
        values.pop("id", None)
    labels = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    # Labels such as "has-sidebar" or "tag-cookies" do not describe the element itself.
    own_labels = [
        label
        for label in labels
        if not label.startswith(("has-", "with-", "no-", "tag-"))
    ]
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    # A section's id is a link anchor, so sections that differ only by id have the same role.
    is_named = labels and (tag != "section" or "class" in values)
    return _NUMERIC_SUFFIX.sub("", labels[0]) if is_named else "", own_labels, is_hidden


def _create_element(parent: int, tag: str, name: str, labels: list[str]) -> Element:
    words = {tag, *_LETTERS.findall(" ".join(labels))} if labels else {tag}
    has_boilerplate_keyword = not words.isdisjoint(BOILERPLATE_KEYWORDS)
    has_boilerplate_label = has_boilerplate_keyword and (
        any(map(names_furniture, labels))
        or tag == "div"
        and not words.isdisjoint(LAYOUT_KEYWORDS)
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or has_boilerplate_label
    has_article_keyword = not words.isdisjoint(ARTICLE_KEYWORDS)
    return Element(
        parent,
        tag,
        name,
        is_boilerplate,
        has_boilerplate_keyword,
        "header" in words,
        has_article_keyword,
    )


def _mark_comments(page: Page) -> None:
    """Mark reader comments that follow the article body as boilerplate.

    Comments are nested ``<article>`` elements or content under a comments heading. A comments
    section extends to the end of its container or to the next heading of equal or higher rank.
    """
    elements = page.elements
    comment_headings = set()
    prose_elements = set()
    for block in page.blocks:
        tag = elements[block.element].tag
        if tag in SUBHEADING_TAGS and _COMMENTS_HEADING.fullmatch(block.text):
            comment_headings.add(block.element)
        elif tag in FLOW_TAGS and tag != "h1" and block.link_chars < len(block.text):
            prose_elements.add(block.element)
    article_by_element = [0] * len(elements)
    started_articles = set()
    comment_heading_by_parent = {}
    for index, element in enumerate(elements[1:], 1):
        parent_article = article_by_element[element.parent]
        article_by_element[index] = (
            index if element.tag == "article" else parent_article
        )
        if element.tag == "h1":
            started_articles.discard(parent_article)
            comment_heading_by_parent.clear()
        elif index in comment_headings and parent_article in started_articles:
            comment_heading_by_parent[element.parent] = element.tag
        elif (
            element.tag in SUBHEADING_TAGS
            and element.tag <= comment_heading_by_parent.get(element.parent, "")
        ):
            del comment_heading_by_parent[element.parent]
        is_reply = (
            element.tag == "article"
            and parent_article > 0
            and parent_article in started_articles
        )
        element.is_furniture |= is_reply or element.parent in comment_heading_by_parent
        if index in prose_elements and not element.is_furniture:
            started_articles.update((0, parent_article))


def _unmark_content_headers(page: Page) -> None:
    """Clear boilerplate flags on headers that contain the page headline or a content heading."""
    elements, in_content = page.elements, [False]
    for element in elements[1:]:
        in_content.append(
            in_content[element.parent] or element.tag in ("article", "main", "section")
        )
    has_heading = [False] * len(elements)
    for block in page.blocks:
        tag = elements[block.element].tag
        is_content_heading = in_content[block.element] and (
            tag == "h1" or tag in SUBHEADING_TAGS
        )
        has_heading[block.element] |= is_content_heading or matches_page_title(
            page, block, ("h1",)
        )
    for index in reversed(range(1, len(elements))):
        element = elements[index]
        has_heading[element.parent] |= has_heading[index]
        if element.is_header and has_heading[index]:
            element.is_furniture = element.is_suspect = False


def _unmark_content_wrappers(page: Page) -> None:
    """Clear boilerplate flags on elements that wrap the headline and most of the prose.

    This applies to forms and to containers with misleading labels.
    """
    elements = page.elements
    index = next(
        (i for i, element in enumerate(elements) if element.tag in ("main", "h1")), 0
    )
    prose_chars = [
        n_chars - n_link_chars
        for n_chars, n_link_chars in zip(*count_subtree_chars(elements, page.blocks))
    ]
    while index > 0:
        element = elements[index]
        if (
            element.tag not in BOILERPLATE_TAGS - {"form"}
            and 2 * prose_chars[index] > prose_chars[0]
        ):
            element.is_furniture = element.is_suspect = False
        index = element.parent
