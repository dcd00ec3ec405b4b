"""Article text extraction from the blocks in and around a page's main content slot.

Text inside the slot is kept unless it looks like boilerplate: elements explicitly marked as such,
template text, link lists, or repeated records that follow the prose.
"""

from __future__ import annotations

from bisect import bisect_right

from stocklens.llm.html_blocks import (
    FLOW_TAGS,
    SUBHEADING_TAGS,
    Page,
    iter_self_and_ancestors,
    matches_page_title,
    names_furniture,
    count_subtree_chars,
)

_MAX_LINK_DENSITY = 0.7
_LEAD_IN_TAGS = SUBHEADING_TAGS | {"caption", "dt", "summary", "th"}
_QUESTION_MARKS = ("?", "？", "؟")


def extract_article_text(
    page: Page, slots: list[int], printed: set[int], records: set[int]
) -> str:
    """Return the article text, one block per line.

    Args:
        slots: Indices of the elements in the template's main content slot.
        printed: Indices of the blocks that are template text.
        records: Indices of the elements that repeat with the same multi-field structure.
    """
    elements, blocks = page.elements, page.blocks
    content_blocks = [index for index in range(len(blocks)) if index not in printed]
    char_counts, link_chars = count_subtree_chars(
        elements, [blocks[index] for index in content_blocks]
    )
    body = _find_record_container(
        page, max(slots, key=lambda i: char_counts[i] - link_chars[i]), records
    )
    span = _find_article_span(page, body)
    lead_ins = {i for i in printed if _is_lead_in(page, i)}
    element_counts = [block.n_elements for block in blocks]

    def find_first_block(index: int) -> int:
        return bisect_right(element_counts, index)

    def is_boilerplate(index: int) -> bool:
        """Check for boilerplate markup, a link list, or a container starting with template text."""
        element = elements[index]
        is_container = element.tag not in FLOW_TAGS and element.tag not in ("td", "tr")
        is_link_heavy = link_chars[index] > _MAX_LINK_DENSITY * char_counts[index]
        first_block = find_first_block(index)
        has_template_label = first_block in printed and (
            element.is_suspect or first_block not in lead_ins
        )
        return (
            element.is_furniture
            or (is_link_heavy and (is_container or element.first_child == "li"))
            or (
                element.tag == "div"
                and (has_template_label or element.is_suspect and not body)
            )
        )

    def filter_blocks(excluded_roots: set[int]) -> list[int]:
        """Return the blocks in the span that are outside the excluded elements' subtrees."""
        excluded = set()
        for index in span:
            contains_body = index <= body < elements[index].end
            if not contains_body and (
                index in excluded_roots or elements[index].parent in excluded
            ):
                excluded.add(index)
        if span.start:
            excluded.discard(
                next((index for index in span if elements[index].tag == "h1"), None)
            )
        return [
            i
            for i, b in enumerate(blocks)
            if b.element in span and b.element not in excluded
        ]

    boilerplate = set(filter(is_boilerplate, span)) | (
        set() if body else _find_surrounding_containers(page, char_counts)
    )
    text_records = {
        i
        for i in records
        if char_counts[i] and elements[i].tag not in ("blockquote", "figure")
    }
    if text_records:
        prose = [
            blocks[i].element
            for i in filter_blocks(boilerplate | text_records)
            if i not in printed
        ]
        questions = {
            i
            for i in text_records
            if blocks[find_first_block(i)].text.endswith(_QUESTION_MARKS)
        }
        boilerplate |= _find_appended_records(page, text_records, prose, questions)
    selected = _remove_template_text(filter_blocks(boilerplate), printed, lead_ins)
    return "\n".join(
        blocks[index].text
        for index in _find_preceding_headline(page, content_blocks, selected) + selected
    )


def _find_appended_records(
    page: Page, records: set[int], prose: list[int], questions: set[int]
) -> set[int]:
    """Find records that follow an article but are not part of it, such as comments.

    A record belongs to the article if an enclosing container has more body text after it, or if it
    is part of an interview: sibling records, some of which start with a question.
    """
    elements = page.elements
    paragraphs = (i for i in prose if elements[i].tag in FLOW_TAGS - SUBHEADING_TAGS)
    last_text_by_parent = {elements[index].parent: index for index in paragraphs}
    last_text_in_scope = {-1: 0}
    for index, element in enumerate(elements):
        last_text_in_scope[index] = max(
            last_text_in_scope[element.parent], last_text_by_parent.get(index, 0)
        )
    interviews = {(elements[index].parent, elements[index].name) for index in questions}
    return {
        index
        for index in records
        if last_text_in_scope[index] < index
        and (elements[index].parent, elements[index].name) not in interviews
    }


def _is_lead_in(page: Page, index: int) -> bool:
    """Check whether a block is a subheading or similar label that doesn't introduce boilerplate."""
    block = page.blocks[index]
    return page.elements[block.element].tag in _LEAD_IN_TAGS and not names_furniture(
        block.text
    )


def _remove_template_text(
    block_indices: list[int], printed: set[int], lead_ins: set[int]
) -> list[int]:
    """Drop template blocks, except lead-ins such as "Ingredients" that precede a retained block."""
    retained = set()
    for index in reversed(block_indices):
        if index not in printed or index in lead_ins and index + 1 in retained:
            retained.add(index)
    return sorted(retained)


def _find_record_container(page: Page, body: int, records: set[int]) -> int:
    """Expand ``body`` to the records' container if it is in one of several under a headline."""
    elements = page.elements
    record = next(
        (
            index
            for index in iter_self_and_ancestors(elements, body)
            if index in records
        ),
        None,
    )
    if record is None or any(
        e.tag == "h1" for e in elements[record : elements[record].end]
    ):
        return body
    container = elements[record].parent
    preceding_tags = {
        e.tag for e in elements[container:record] if e.parent == container
    }
    return container if {"h1", "p"} <= preceding_tags else body


def _find_article_span(page: Page, body: int) -> range:
    """Return the element range of the enclosing ``<article>``, or else headline to end of body."""
    elements = page.elements
    for ancestor in iter_self_and_ancestors(elements, body):
        if elements[ancestor].tag == "article":
            return range(ancestor, elements[ancestor].end)
    body_parent = elements[body].parent
    for index in reversed(range(body_parent + 1, body)):
        container = elements[elements[index].parent]
        is_near_body = (
            elements[index].parent == body_parent or container.parent == body_parent
        )
        is_likely_boilerplate = container.is_furniture or container.is_suspect
        if elements[index].tag == "h1" and is_near_body and not is_likely_boilerplate:
            body_has_headline = any(
                e.tag == "h1" for e in elements[body : elements[body].end]
            )
            return range(body if body_has_headline else index, elements[body].end)
    return range(body, elements[body].end)


def _find_surrounding_containers(page: Page, char_counts: list[int]) -> set[int]:
    """Find the top-level divs before and after an article that has a headline but no container."""
    tags = {
        i: e.tag
        for i, e in enumerate(page.elements)
        if e.parent == 0 and char_counts[i]
    }
    flow_elements = [index for index, tag in tags.items() if tag in FLOW_TAGS]
    if len(flow_elements) < 2 or "h1" not in tags.values():
        return set()
    return {
        i
        for i, tag in tags.items()
        if tag == "div" and not flow_elements[0] < i < flow_elements[-1]
    }


def _find_preceding_headline(
    page: Page, content_blocks: list[int], selected: list[int]
) -> list[int]:
    """If the article has no headline, find the nearest earlier heading matching the page title."""
    blocks = [page.blocks[index] for index in selected]
    if not selected or any(
        page.elements[b.element].tag == "h1" or matches_page_title(page, b)
        for b in blocks
    ):
        return []
    return [
        index
        for index in content_blocks
        if index < selected[0] and matches_page_title(page, page.blocks[index])
    ][-1:]
