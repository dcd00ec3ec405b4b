"""Main-text extraction by inferring each host's page template from equivalence classes.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
A token is an element or a text block, identified by its DOM path. Tokens generated by the same
template fragment occur equally often on every page of the host, so they share an occurrence
vector and form an equivalence class. Classes that are frequent, contain markup and nest properly
make up the template. Their text is boilerplate; the remaining content fills the template's slots,
and the slot with the most prose contains the article. A host may have several layouts, and each
gets its own template regardless of its share of the host's pages.

Occurrence vectors are never materialized. Each page has a random weight, and a token's weighted
sum over all pages serves as a fingerprint of its vector. Partial aggregation before the shuffle
keeps a large host from becoming a hot key; a task receives only the tokens that recur within a
layout.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stocklens.llm.arrays import (
    broadcast,
    apply_text_udf,
    iter_text_slices,
    to_utf8_bytes,
)
from stocklens.llm.columns import get_integer_columns, unwrap_rows, wrap_rows
from stocklens.llm.hosts import extract_host
from stocklens.llm.html_article import extract_article_text
from stocklens.llm.html_blocks import FLOW_TAGS, Page, matches_page_title, parse_page
from stocklens.operators.joins import (
    detect_skew,
    fits_broadcast,
    skew_aware_join,
    salted_join,
    union_by_name,
)
from stocklens.scratch import Workspace, materialize

# Token kinds: text block, major heading, other flow content, named container (which can repeat
# in the same role) and anonymous container.
TEXT, HEADING, RUNNING, NAMED, ANONYMOUS = range(5)

# The fraction of a container's prose credited to its parent, and the score multiplier for a
# container that contains the headline or is labelled as the article.
_NESTED_SHARE = 0.25
_FAVOURED_WEIGHT = 2
_ABOVE_HEADLINE_SHARE = 0.1
_MAX_LINK_DENSITY = 0.7
_ARTICLE_START_TAGS = FLOW_TAGS - {"h1", "h3", "h4", "h5", "h6"}


@dataclass(slots=True)
class Token:
    """A token's statistics, summed over the pages that contain it."""

    token: int
    parent: int
    kind: int
    depth: int
    position: int
    count: int = 0
    prose: int = 0
    favoured: int = 0
    pages: int = 1

    @property
    def flows(self) -> bool:
        return self.kind in (HEADING, RUNNING)

    @property
    def per_page(self) -> float:
        return self.count / self.pages


class Template(NamedTuple):
    """The inferred structure of a layout, used to extract articles.

    Attributes:
        slots: Candidate article paths, highest score first.
        classes: Equivalence classes that contain text, as (ordered tokens, text tokens) pairs.
        records: The paths of repeated classes with several fields, such as reader comments.
    """

    slots: list[int]
    classes: list[tuple[list[int], list[int]]]
    records: list[int]


_TOKEN_FIELDS = Token.__slots__
_IDENTITY = _TOKEN_FIELDS[:4]
_SUMS = _TOKEN_FIELDS[4:]
_ROW_FIELDS = (*_TOKEN_FIELDS, "box", "story", "layout")
_PAGE_TOKENS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _ROW_FIELDS)}>>"
)
_LAYOUT_KEYS = ["host", "layout"]


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    min_pages: int = 4,
) -> DataFrame:
    """Extract each page's article into a ``text`` column, replacing any existing one.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines in document order; ``<br>`` ends a block. Null pages and pages without an
    article yield an empty string. A page that has no URL or matches none of its host's templates
    is treated as a single-page host. Ties between slots go to the outermost, then the earliest.
    Duplicate rows get identical results, and duplicate articles are not mistaken for a template.
    Pages are never truncated, and empty input produces empty output.

    Args:
        min_pages: Minimum number of pages on which a layout, or a class within it, must occur,
            regardless of host size. Rarer layouts are pooled with the host's most common one.
    """
    url = F.col(url_column).cast("string")
    html = F.col(html_column).cast("string")
    salt_hash = F.xxhash64(F.lit(0), *get_integer_columns(pages))
    rows = wrap_rows(
        pages, host=extract_host(url), page=F.xxhash64(url, html), spread=salt_hash
    )
    html = F.col("row")[html_column].cast("string")
    with Workspace(pages.sparkSession) as workspace:
        templates, layouts = learn_host_templates(
            workspace, rows.withColumn("html", html), min_pages
        )
        if fits_broadcast(templates):
            return unwrap_rows(
                rows, text=_extract_with_broadcast_templates(templates, html)
            )
        page_templates = materialize(
            _join_page_templates(workspace, templates, layouts)
        )

    def extract_batch(
        htmls: pa.Array, layout_templates: pa.Array, main_templates: pa.Array
    ) -> pa.Array:
        return _extract_articles(
            htmls,
            lambda page, row: (
                layout_templates[row].as_py(),
                main_templates[row].as_py(),
            ),
        )

    skew = detect_skew(page_templates, ["page"], "spread", weight="n_copies")
    joined = salted_join(rows, page_templates, ["page"], "left", skew, "shuffle_hash")
    return unwrap_rows(
        joined, text=F.arrow_udf(extract_batch, "string")(html, "own", "main")
    )


def _extract_with_broadcast_templates(templates: DataFrame, html: Column) -> Column:
    """Extract articles using broadcast templates to avoid shuffling the pages.

    All templates must fit in each executor's memory.
    """
    rows = templates.select(*_LAYOUT_KEYS, "is_main", "template").collect()
    template_lookup = {
        (host, None if is_main else layout): template
        for host, layout, is_main, template in rows
    }
    broadcast_templates = broadcast(templates.sparkSession, template_lookup)

    def extract_batch(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        def get_templates(page: Page, row: int) -> Iterator[str | None]:
            return (
                broadcast_templates.value.get((hosts[row].as_py(), key))
                for key in (_layout_fingerprint(page), None)
            )

        return _extract_articles(htmls, get_templates)

    return F.arrow_udf(extract_batch, "string")(html, "host")


def _join_page_templates(
    workspace: Workspace, templates: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Join each ``page`` to its host's ``main`` template and, if its layout differs, its ``own``."""
    secondary_templates = templates.filter("not is_main").select(
        *_LAYOUT_KEYS, F.col("template").alias("own")
    )
    main_templates = templates.filter("is_main").select(
        "host", F.col("template").alias("main")
    )
    layout_counts = workspace.table(
        layouts.groupBy(*_LAYOUT_KEYS)
        .count()
        .join(secondary_templates, _LAYOUT_KEYS, "left")
    )
    candidates = workspace.table(
        skew_aware_join(layout_counts, main_templates, ["host"], "layout", how="inner")
    )
    skew = detect_skew(candidates, _LAYOUT_KEYS, "page", weight="count")
    page_templates = salted_join(layouts, candidates, _LAYOUT_KEYS, "inner", skew)
    return page_templates.select("page", "n_copies", "own", "main")


def _extract_articles(
    htmls: pa.Array, get_templates: Callable[[Page, int], Iterable[str | None]]
) -> pa.Array:
    """Extract each page's article. ``get_templates`` returns a row's layout and main templates."""
    load_template = lru_cache(256)(
        lambda template_json: template_json and Template(*json.loads(template_json))
    )
    pages = (
        page
        for batch_slice in iter_text_slices(htmls)
        for page in _parse_pages(htmls[batch_slice])
    )
    texts = (
        extract_page_text(
            page, _select_template(page, *map(load_template, get_templates(page, row)))
        )
        for row, page in enumerate(pages)
    )
    return pa.array(texts, pa.string())


def _select_template(
    page: Page, layout_template: Template | None, main_template: Template | None
) -> Template | None:
    """Prefer the layout's template unless the page matches a higher-ranked slot in the main one."""
    if not layout_template or not main_template:
        return layout_template or main_template
    paths = set(_hash_element_paths(page))

    def get_slot_rank(template: Template) -> float:
        return next(
            (rank for rank, slot in enumerate(template.slots) if slot in paths),
            math.inf,
        )

    return min(layout_template, main_template, key=get_slot_rank)


def learn_host_templates(
    workspace: Workspace, pages: DataFrame, min_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Infer the page templates of each host.

    Returns:
        Two DataFrames. The first has a JSON ``template`` per ``host`` and ``layout``, with
        ``is_main`` marking the host's most common layout. The second has the ``host``, ``layout``
        and ``n_copies`` of every ``page``.
    """

    def tokenize_pages(htmls: pa.Array) -> pa.Array:
        row_type = pa.struct([(name, pa.int64()) for name in _ROW_FIELDS])
        return pa.array(map(_build_token_rows, _parse_pages(htmls)), pa.list_(row_type))

    def infer_layout_template(tokens: pa.Table) -> pa.Table:
        rows = tokens.to_pylist()
        vectors = {row["token"]: int(row["vector"]) for row in rows}
        template = infer_template(
            [Token(*(row[name] for name in _TOKEN_FIELDS)) for row in rows], vectors
        )
        return tokens.select(_LAYOUT_KEYS)[:1].append_column(
            "template", [[json.dumps(template)]]
        )

    # Pages without a host are only counted. They are parsed as empty, so they share one article
    # fingerprint and produce no template.
    page_tokens = apply_text_udf(
        tokenize_pages, _PAGE_TOKENS_SCHEMA, F.when(F.col("host") != "", F.col("html"))
    )
    vector = F.col("page").cast("decimal(19)") * F.col("count")
    article_fingerprint = F.col("story")
    occurrences = pages.select("host", "page", F.inline_outer(page_tokens)).withColumns(
        {
            "vector": vector,
            "min_story": article_fingerprint,
            "max_story": article_fingerprint,
        }
    )
    # Keep each page's root token as a separate row to avoid reparsing the page for its layout.
    root_page_key = F.when(F.col("depth") == 0, F.col("page")).alias("page")
    token_stats = workspace.table(_aggregate_tokens(occurrences, root_page_key))
    page_roots = token_stats.filter(F.col("depth") == 0)
    layout_roots = workspace.table(_aggregate_tokens(page_roots))
    layouts = workspace.table(_assign_layout_pools(layout_roots, min_pages))
    layout_tokens = union_by_name(
        [layout_roots, token_stats.filter(F.col("depth") > 0).drop("page")]
    )
    pooled_tokens = skew_aware_join(
        layout_tokens, layouts.select(*_LAYOUT_KEYS, "pool"), _LAYOUT_KEYS, "token"
    )
    tokens = _aggregate_tokens(pooled_tokens.withColumn("layout", F.col("pool")))
    tokens = workspace.table(
        tokens.filter(_is_frequent(min_pages) | _is_flow_content())
    )
    templates = (
        _filter_relevant_tokens(tokens, min_pages)
        .groupBy(*_LAYOUT_KEYS)
        .applyInArrow(
            infer_layout_template, "host string, layout long, template string"
        )
        .join(layouts.select(*_LAYOUT_KEYS, "is_main"), _LAYOUT_KEYS)
    )
    return workspace.table(templates), page_roots.select(
        "page", *_LAYOUT_KEYS, F.col("pages").alias("n_copies")
    )


def _aggregate_tokens(tokens: DataFrame, *extra_keys: Column) -> DataFrame:
    return tokens.groupBy(*_LAYOUT_KEYS, *_IDENTITY, "box", *extra_keys).agg(
        *(F.sum(name).alias(name) for name in (*_SUMS, "vector")),
        F.min("min_story").alias("min_story"),
        F.max("max_story").alias("max_story"),
    )


def _spans_multiple_articles() -> Column:
    return F.col("min_story") < F.col("max_story")


def _is_frequent(min_pages: int) -> Column:
    return (F.col("pages") >= min_pages) & _spans_multiple_articles()


def _is_flow_content() -> Column:
    return F.col("kind").isin(HEADING, RUNNING)


def _assign_layout_pools(layout_roots: DataFrame, min_pages: int) -> DataFrame:
    """Assign each layout a ``pool``: itself if frequent, otherwise its host's most common layout."""
    is_frequent = _is_frequent(min_pages)
    main_layout = F.max(F.struct(is_frequent, "pages", "layout"))["layout"].alias(
        "main"
    )
    return skew_aware_join(
        layout_roots, layout_roots.groupBy("host").agg(main_layout), ["host"], "layout"
    ).select(
        *_LAYOUT_KEYS,
        F.when(is_frequent, F.col("layout")).otherwise(F.col("main")).alias("pool"),
        (F.col("layout") == F.col("main")).alias("is_main"),
    )


def _filter_relevant_tokens(tokens: DataFrame, min_pages: int) -> DataFrame:
    """Keep only the tokens needed for template inference.

    This makes a task's input scale with a layout's markup rather than its page count.
    """
    markup = tokens.filter(_is_frequent(min_pages) & (F.col("kind") != TEXT))
    # A text token can belong to a class only if it occurs on every page that contains its parent.
    page_set_keys = [*_LAYOUT_KEYS, "pages", "min_story", "max_story"]
    parents = markup.select(*page_set_keys, F.col("token").alias("parent"))
    text_tokens = tokens.filter(F.col("kind") == TEXT).join(
        parents, [*page_set_keys, "parent"], "semi"
    )
    # Flow content fills a slot, so its prose counts even if few pages use that kind of block.
    # Blocks unique to one article form no class, so aggregate them into one token per container.
    single_article_tokens = (
        tokens.filter(~_spans_multiple_articles())
        .groupBy(*_LAYOUT_KEYS, "box")
        .agg(
            F.min("token").alias("token"),
            F.col("box").alias("parent"),
            F.lit(RUNNING).alias("kind"),
            F.min("depth").alias("depth"),
            *(F.sum(name).alias(name) for name in _SUMS),
            F.lit(0).alias("vector"),
        )
    )
    shared_tokens = tokens.filter(
        _is_flow_content() & _spans_multiple_articles()
    ).select(single_article_tokens.columns)
    containers = markup.filter(~_is_flow_content())
    container_keys = containers.select(*_LAYOUT_KEYS, "box")
    flow_tokens = shared_tokens.union(single_article_tokens).join(
        container_keys, [*_LAYOUT_KEYS, "box"], "semi"
    )
    return union_by_name(
        df.select(*_LAYOUT_KEYS, *_TOKEN_FIELDS, "vector")
        for df in (containers, flow_tokens, text_tokens)
    )


def infer_template(tokens: Iterable[Token], vectors: dict[int, int]) -> Template:
    """Group tokens into nested equivalence classes by ``vectors`` and rank the resulting slots."""
    tree, classes = _build_class_tree(tokens, vectors)
    children = defaultdict(list)
    for token in tree.values():
        children[token.parent].append(token)
    text_classes, labels, records = [], [], set()
    for members in classes:
        root = members[0]
        if class_labels := [token for token in members if token.kind == TEXT]:
            text_classes.append(
                ([t.token for t in members], [t.token for t in class_labels])
            )
            labels += class_labels
        if _repeats_within_parent(root, tree) and _is_record(
            members, children[root.token], vectors
        ):
            records.add(root.token)
    return Template(
        _rank_article_slots(tree, labels, records), text_classes, sorted(records)
    )


def _build_class_tree(
    tokens: Iterable[Token], vectors: dict[int, int]
) -> tuple[dict[int, Token], list[list[Token]]]:
    """Return tokens by path (outermost first) and the classes with markup (each in document order).

    A class must be a connected part of the page tree, since it could not nest if it were
    interleaved with another class's tokens. A token therefore joins the class of its nearest
    enclosing container if their vectors match, and otherwise starts a new class in one of that
    class's slots.
    """
    tree, class_roots = {}, {}
    for token in sorted(tokens, key=lambda t: (t.depth, t.position / t.pages, t.token)):
        if token.depth and token.parent not in tree:
            continue
        tree[token.token], class_roots[token.token] = token, token.token
        ancestor = tree.get(token.parent)
        vector = vectors[token.token]
        if (
            ancestor
            and ancestor.flows
            and token.kind == TEXT
            and vectors[ancestor.token] != vector
        ):
            ancestor = tree[ancestor.parent]
        if ancestor and vectors[ancestor.token] == vector:
            class_roots[token.token] = class_roots[ancestor.token]
    members_by_root = defaultdict(list)
    for token in sorted(tree.values(), key=lambda t: (t.position, t.token)):
        members_by_root[class_roots[token.token]].append(token)
    return tree, [
        members for members in members_by_root.values() if members[0].kind != TEXT
    ]


def _rank_article_slots(
    tree: dict[int, Token], labels: list[Token], records: set[int]
) -> list[int]:
    """Rank containers by their own prose.

    Only containers with at least half the top container's per-page score are returned.
    """
    weighted_prose = {
        path: float(token.prose) for path, token in tree.items() if token.kind != TEXT
    }
    captioned_paths = set()
    for label in labels:
        weighted_prose[label.parent] -= label.prose
        ancestor = tree[label.parent]
        while (
            ancestor.depth
            and label.position - ancestor.position
            == (label.depth - ancestor.depth) * ancestor.pages
        ):
            captioned_paths.add(ancestor.token)
            ancestor = tree[ancestor.parent]

    scores = {}
    for path in reversed(weighted_prose):
        token = tree[path]
        is_boosted = 2 * token.favoured > token.count
        if (
            path in records
            or path in captioned_paths
            and not token.flows
            and not is_boosted
        ):
            weighted_prose[path] *= _NESTED_SHARE
        merge_into_parent = (
            token.flows
            or path in records
            or token.kind == NAMED
            and _repeats_within_parent(token, tree)
        )
        if not merge_into_parent:
            scores[path] = (
                weighted_prose[path]
                / token.per_page
                * (_FAVOURED_WEIGHT if is_boosted else 1)
            )
        if token.depth:
            weighted_prose[token.parent] += weighted_prose[path] * (
                1 if merge_into_parent else _NESTED_SHARE
            )
    ranked = sorted(reversed(scores), key=lambda path: -scores[path])
    mean_scores = {path: scores[path] / tree[path].pages for path in ranked}
    return [
        path for path in ranked if 0 < mean_scores[ranked[0]] <= 2 * mean_scores[path]
    ]


def extract_page_text(page: Page, template: Template | None) -> str:
    """Extract the non-boilerplate text from the page's main slot."""
    paths = _hash_element_paths(page)
    sequence = list(_iter_tokens(page, paths))
    template = template or Template([], [], [])
    labels, records = _match_template_labels(sequence, template), set(template.records)
    slot = next(filter(set(paths).__contains__, template.slots), None)
    if slot is None:
        element_tokens = [
            token for token in _extract_page_tokens(page, labels) if token.kind != TEXT
        ]
        fallback_template = infer_template(
            element_tokens, {token.token: token.count for token in element_tokens}
        )
        slot, records = next(iter(fallback_template.slots), paths[0]), records.union(
            fallback_template.records
        )

    return extract_article_text(
        page,
        slots=[index for index, path in enumerate(paths) if path == slot],
        printed={
            index for token, index, is_text in sequence if is_text and token in labels
        },
        records={index for index, path in enumerate(paths) if path in records},
    )


def _match_template_labels(
    sequence: list[tuple[int, int, bool]], template: Template
) -> set[int]:
    """Return the text tokens of each class whose tokens appear on the page in template order."""
    class_by_token = {
        token: class_index
        for class_index, (expected, _) in enumerate(template.classes)
        for token in expected
    }
    observed_by_class = defaultdict(list)
    for token, _, _ in sequence:
        if token in class_by_token:
            observed_by_class[class_by_token[token]].append(token)
    labels = set()
    for class_index, observed in observed_by_class.items():
        expected, text_tokens = template.classes[class_index]
        if observed == expected * (len(observed) // len(expected)):
            labels.update(text_tokens)
    return labels


def _is_record(
    members: list[Token], children: list[Token], vectors: dict[int, int]
) -> bool:
    """Return whether a class is a record with multiple fixed fields rather than a prose section.

    A child that occurs exactly n times per repetition counts as n fields. On a single page, a
    constant paragraph count could be a coincidence.
    """
    root, field_counts = members[0], Counter()
    for token in {token.token: token for token in members + children}.values():
        multiplicity = token.count // root.count
        is_fixed = vectors[token.token] == multiplicity * vectors[root.token]
        if is_fixed and (token.prose or token.kind == TEXT):
            field_counts[token.kind] += multiplicity
    has_non_flow_field = (
        field_counts.total() > field_counts[RUNNING] + field_counts[HEADING]
    )
    # A fixed-length list is not a record, but an item with its own text around a paragraph is.
    has_fixed_structure = (
        root.pages > 1
        and (not root.flows or root.prose > 0)
        and not field_counts[HEADING]
    )
    return field_counts.total() > 1 and (has_non_flow_field or has_fixed_structure)


def _repeats_within_parent(token: Token, tree: dict[int, Token]) -> bool:
    return token.depth > 0 and token.per_page > tree[token.parent].per_page


def _parse_pages(htmls: pa.Array) -> Iterator[Page]:
    return (parse_page(html.decode(errors="replace")) for html in to_utf8_bytes(htmls))


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _hash_element_paths(page: Page) -> list[int]:
    """Hash each element's path. A container's first child disambiguates similar siblings."""
    paths = [1]
    for element in page.elements[1:]:
        child_tag = "" if element.tag in FLOW_TAGS else element.first_child
        child_tag = "p" if child_tag in _ARTICLE_START_TAGS else child_tag
        paths.append(
            _hash(f"<{element.tag} {element.name} {child_tag}", paths[element.parent])
        )
    return paths


def _iter_tokens(page: Page, paths: list[int]) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(token, element or block index, is_text)`` tuples in document order.

    Boilerplate (except a headline inside it) and elements without text cannot be slots or slot
    content. Skipping them keeps menus and similar markup from inflating a host's template.
    """
    elements = page.elements
    in_boilerplate = [False]
    visited = {0}
    for element in elements[1:]:
        in_boilerplate.append(element.is_furniture or in_boilerplate[element.parent])
    yield paths[0], 0, False
    for index, block in enumerate(page.blocks):
        if in_boilerplate[block.element] and not matches_page_title(page, block):
            continue
        ancestor, ancestor_tokens = block.element, []
        while ancestor not in visited:
            visited.add(ancestor)
            ancestor_tokens.append((paths[ancestor], ancestor, False))
            ancestor = elements[ancestor].parent
        yield from reversed(ancestor_tokens)
        yield _hash(f">{block.text}", paths[block.element]), index, True


def _extract_page_tokens(page: Page, ignored: set[int] = frozenset()) -> list[Token]:
    """Compute token statistics for one page.

    Prose counts exclude boilerplate text and down-weight text above the headline.
    """
    paths = _hash_element_paths(page)
    tokens = {}
    in_boilerplate = {-1: False}
    headline_index = next(
        (i for i, b in enumerate(page.blocks) if matches_page_title(page, b, ("h1",))),
        0,
    )
    for position, (key, index, is_text) in enumerate(_iter_tokens(page, paths)):
        if key in ignored:
            continue
        if is_text:
            block = page.blocks[index]
            parent_token = tokens[paths[block.element]]
            new_token = Token(
                key, parent_token.token, TEXT, parent_token.depth + 1, position
            )
            token = tokens.setdefault(key, new_token)
            prose_chars = (
                0
                if in_boilerplate[block.element]
                else len(block.text) - block.link_chars
            )
            if index < headline_index:
                prose_chars = math.ceil(prose_chars * _ABOVE_HEADLINE_SHARE)
            parent_token.prose += prose_chars
            token.prose += prose_chars
        else:
            element = page.elements[index]
            is_likely_boilerplate = (
                element.is_furniture or element.is_suspect and element.tag == "div"
            )
            in_boilerplate[index] = (
                is_likely_boilerplate or in_boilerplate[element.parent]
            )
            if key not in tokens:
                parent_path = paths[element.parent] if index else 0
                depth = tokens[parent_path].depth + 1 if index else 0
                tokens[key] = Token(
                    key, parent_path, _classify_element(page, index), depth, position
                )
            token = tokens[key]
            token.favoured += element.is_favoured
        token.count += 1
    return list(tokens.values())


def _classify_element(page: Page, index: int) -> int:
    element = page.elements[index]
    if element.tag in ("h1", "h2", "h3"):
        return HEADING
    is_table_text = (
        element.tag == "tr" or element.tag == "td" and not element.first_child
    )
    if element.tag in FLOW_TAGS or is_table_text or element.tag == "header":
        return RUNNING
    is_named = element.name or element.tag == "section" or not element.first_child
    return NAMED if is_named and index else ANONYMOUS


def _layout_fingerprint(page: Page) -> int:
    """Hash the headline's ancestor containers, or the top-level containers if there is no headline.

    Optional parts such as notices and comments do not enclose the headline, so they do not affect
    the fingerprint.
    """
    elements = page.elements
    title_indices = [
        block.element for block in page.blocks if matches_page_title(page, block)
    ]
    h1_indices = [
        index for index, element in enumerate(elements) if element.tag == "h1"
    ]
    index = min(
        title_indices or h1_indices[-1:], key=lambda i: elements[i].tag, default=0
    )
    ancestors = []
    while index:
        ancestors.append(elements[index])
        index = elements[index].parent
    layout_elements = ancestors or [
        element for element in elements if element.parent == 0
    ]
    names = [
        f"<{element.tag} {element.name}"
        for element in layout_elements
        if element.tag not in FLOW_TAGS
    ]
    return _hash("".join(names if ancestors else sorted(set(names))), 0)


def _build_token_rows(page: Page) -> list[tuple[int, ...]]:
    """Return the page's tokens as tuples in ``_ROW_FIELDS`` order.

    ``box`` is the nearest container, and ``story`` is a fingerprint shared by duplicate articles.
    """
    tokens = _extract_page_tokens(page)
    layout = _layout_fingerprint(page)
    longest_text = max(
        tokens, key=lambda token: token.prose if token.kind == TEXT else -1
    )
    article_fingerprint = _hash(page.title, longest_text.token) >> 32
    get_fields = attrgetter(*_TOKEN_FIELDS)
    container_by_token = {}
    for token in tokens:
        container_by_token[token.token] = (
            token.token
            if token.kind in (NAMED, ANONYMOUS)
            else container_by_token[token.parent]
        )
    return [
        (
            *get_fields(token),
            container_by_token[token.token],
            article_fingerprint,
            layout,
        )
        for token in tokens
    ]
