"""All sites, articles and reader comments in these tests are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklens.llm import html_templates
from stocklens.llm.html_blocks import parse_page
from stocklens.llm.html_templates import (
    Template,
    extract_main_text,
    learn_host_templates,
    extract_page_text,
)
from stocklens.operators import joins
from stocklens.scratch import Workspace
from tests.llm.corpus import prose
from tests.support import create_df
from tests.task_log import logged_tasks

SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = (
    "We use small files to remember you, and by staying here you agree to all of it. "
    * 4
)

# Layout name -> (page markup, reader comment markup). Only the first two layouts identify their
# sections with semantic tags or descriptive class names.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>"
        "</header>{body}<aside>{advert}</aside></article><section id=comments>{comments}</section>"
        "</main><form><p>{notice}</p></form><footer>{footer}</footer>",
        "<article><h4>{name}</h4><p>{said}</p></article>",
    ),
    "named": (
        "<form><div class='page sidebar-left'><div class=cookie-bar>{notice}</div><div id=topMenu>"
        "{menu}</div><div class=post><h1>{title}</h1>{body}<div class=ad-slot>{advert}</div></div>"
        "<div class=comments>{comments}</div><div class=site-footer>{footer}</div></div></form>",
        "<div class=comment><p>{name}: {said}</p></div>",
    ),
    "opaque": (
        "<div class=k1>{menu}</div><div class=k2><p>{notice}</p></div><div class=k3><div class=k4>"
        "<h1>{title}</h1>{body}<p>Pass this on.</p></div><div class=k5><h3>Readers say</h3>"
        "{comments}</div></div><div class=k6>{advert}</div><div class=k7>{footer}</div>",
        "<div class=k8><b>{name}</b><p>{said}</p></div>",
    ),
    "bare": (
        "<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1><div>{body}</div>"
        "<div>{comments}</div></div><div><p>{advert}</p></div><div>{footer}</div>",
        "<div><div>{name}</div><div>{said}</div><a href=#>Answer</a></div>",
    ),
    "inside": (
        "<ul><li>{menu}</ul><article><h1>{title}</h1>{body}<div class=q1><span>Paid for</span>"
        "<p>{advert}</p></div><ul><li>{menu}<li>{menu}</ul><div class=q2>{comments}</div></article>"
        "<p>{footer}",
        "<div class=q3><div class=q4>{name}</div><p>{said}</p></div>",
    ),
    "table": (
        "<TABLE><TR><TD>{menu}<TD><H1>{title}</H1>{body}<TD><P>{advert}<TR><TD>{footer}</TABLE>"
        "<div><p>{notice}</div>",
        "",
    ),
    "listed": (
        "<div>{menu}</div><article><h1>{title}</h1>{body}<h3>Readers say</h3><ol>{comments}</ol>"
        "</article><div>{footer}</div>",
        "<li><b>{name}</b><p>{said}</p></li>",
    ),
    "flat": (
        "<div>{menu}</div><div><p>{notice}</p></div><h1>{title}</h1>{body}<div class=u1>"
        "<p>{advert}</p></div><div class=u2>{comments}</div><div class=u3>{footer}</div>",
        "<div class=u4><b>{name}</b><p>{said}</p></div>",
    ),
    "nested": (
        "<nav>{menu}</nav><article><h1>{title}</h1><div class=w>{body}</div><section>{comments}"
        "</section></article><footer>{footer}</footer>",
        "<article><p>{name}: {said}</p></article>",
    ),
    "counted": (
        "<div class=a>{menu}</div><div class=c><h1>{title}</h1>{body}<h3>{n_comments} comments</h3>"
        "{comments}</div><div class=e>{footer}</div>",
        "<p>{name}: {said}</p>",
    ),
    "distant": (
        "<div class=a><h1>Site</h1>{menu}</div><div class=t><div><h2>{title}</h2></div></div>"
        "<div class=r><div class=c>{body}</div><div class=s>{advert}</div></div><div>{footer}</div>",
        "",
    ),
}


def make_page(rng, layout):
    """Generate a random page and return its HTML and expected article text."""
    markup, comment_markup = LAYOUTS[layout]
    title = prose(rng, 5)
    comments = [prose(rng, rng.randint(5, 70)) for _ in range(rng.randint(0, 8))]
    blocks = [prose(rng, rng.choice([1, 20, 60])) for _ in range(rng.randint(1, 7))]
    blocks += ["A line that many articles end with."] * rng.randint(0, 1)
    block_formats = ["<p>{}</p>"] * 6 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    html = markup.format(
        title=title,
        body="".join(rng.choice(block_formats).format(block) for block in blocks),
        menu=" | ".join(
            f"<a href='/{word}'>{word}</a>" for word in prose(rng, 5).split()
        ),
        comments="".join(
            comment_markup.format(name=prose(rng, 2), said=text) for text in comments
        ),
        n_comments=len(comments),
        advert=prose(rng, 14),
        footer=prose(rng, 8),
        notice=COOKIE_NOTICE,
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *blocks]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_templates_separate_articles_from_boilerplate(
    huge, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(12)
    pages = [(layout, *make_page(rng, layout)) for layout in LAYOUTS for _ in range(60)]
    rows = [
        (i, f"https://{host}.example/{i}", html)
        for i, (host, html, _) in enumerate(pages)
    ]
    actual = dict(
        extract_main_text(create_df(huge, SCHEMA, rows))
        .select("page_id", "text")
        .collect()
    )
    assert [
        host for i, (host, _, article) in enumerate(pages) if actual[i] != article
    ] == []
    correct_without_template = [
        extract_page_text(parse_page(html), None) == article
        for _, html, article in pages
    ]
    assert all(correct_without_template[:120]) and not any(
        correct_without_template[120:180]
    )


def find_extraction_mismatches(spark, pages):
    """Return the indices of ``(html, article)`` pairs extracted incorrectly on a shared host."""
    rows = [
        (i, f"https://large.example/{i}", html) for i, (html, _) in enumerate(pages)
    ]
    actual = (
        extract_main_text(create_df(spark, SCHEMA, rows))
        .select("page_id", "text")
        .collect()
    )
    assert len(actual) == len(pages)
    return sorted(i for i, text in actual if text != pages[i][1])


def test_rare_layouts_keep_their_templates_on_large_host(spark):
    rng = random.Random(15)
    layouts = ["semantic"] * 3000 + [layout for layout in LAYOUTS for _ in range(60)]
    assert (
        find_extraction_mismatches(
            spark, [make_page(rng, layout) for layout in layouts]
        )
        == []
    )


def test_rare_notice_on_large_host_is_boilerplate(spark):
    rng = random.Random(16)
    pages = [make_page(rng, "opaque") for _ in range(2000)]
    notice_html = f"</h1><div class=k9><p>{COOKIE_NOTICE}</p></div>"
    pages[:4] = [
        (html.replace("</h1>", notice_html), article) for html, article in pages[:4]
    ]
    assert find_extraction_mismatches(spark, pages) == []


def test_mixed_layouts_and_outlier_pages_match_templates_without_broadcast(
    huge, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(17)
    pages = [make_page(rng, layout) for layout in ["opaque"] * 60 + ["bare"] * 30]
    html, article = pages[0]
    pages[0] = (
        html.replace("<title>", "<title>" + "x" * 200) + "<div><h1></h1></div>",
        article,
    )
    assert find_extraction_mismatches(huge, pages) == []


# Article fragments that resemble boilerplate, as (markup, expected text). Each {} is filled with
# new random text on every page.
BOILERPLATE_LIKE_CONTENT = {
    "inline": (
        "<p>{} <span class=share-price>{}</span> <a class=related-term href=x>a term</a> "
        "<mark class=search-highlight>{}</mark> <em class=notice>{}</em></p>",
        "{} {} a term {} {}",
    ),
    "sections": (
        "<section id=related-work><h2>Related work</h2><p>{}</p></section>"
        "<section id=social-impact><h2>{}</h2><p>{}</p></section>",
        "Related work\n{}\n{}\n{}",
    ),
    "box": ("<div class=search-results-analysis><p>{}</p></div>", "{}"),
    "interview": (
        "<div class=qa><div class=q>{}</div><div class=a><p>{} {} {} {} {} {}</p></div></div>"
        * 4,
        "\n".join(["{}\n{} {} {} {} {} {}"] * 4),
    ),
    "dialogue": ("<div><p><b>{}</b></p><p>{}</p></div>" * 3, "\n".join(["{}"] * 6)),
    "recipe": (
        "<h2>Ingredients</h2><ul><li>{}<li>{}</ul><div><h2>Method</h2><p>{}</p></div>",
        "Ingredients\n{}\n{}\nMethod\n{}",
    ),
    "table": (
        "<table><tr><th>Name<th>Use<tr><td>{}<td>{}</table>",
        "Name\nUse\n{}\n{}",
    ),
}
PAGE_TEMPLATES = {
    "article": "<nav>{menu}</nav><article><h1>{title}</h1><p>{lead}</p>{rest}</article>"
    "<footer>x</footer>",
    "header": "<nav>{menu}</nav><article><header><h1>{title}</h1><p>{lead}</p></header>"
    "{rest}</article>",
    "plain": "<div>{menu}</div><div class=m><h1>{title}</h1><p>{lead}</p>{rest}</div>"
    "<div>{menu}</div>",
}


def make_page_with_fragment(rng, markup, fragment_html, fragment_text):
    """Return the HTML and expected text of a page whose article ends with the given fragment."""
    title = prose(rng, 5)
    lead = prose(rng, 30)
    fill_values = [prose(rng, 25) for _ in range(30)]
    body = markup.format(
        menu="<a href=/>Home</a>",
        title=title,
        lead=lead,
        rest=fragment_html.format(*fill_values),
    )
    return (
        f"<title>{title}</title>{body}",
        f"{title}\n{lead}\n{fragment_text.format(*fill_values)}",
    )


def test_preserves_boilerplate_like_content_on_hosts_of_any_size(spark):
    rng = random.Random(18)
    fragments = {
        name: (f"{markup}<p>{{}}</p>", f"{text}\n{{}}")
        for name, (markup, text) in BOILERPLATE_LIKE_CONTENT.items()
    }
    qa_markup = "<div class=qa><div>{}?</div><p>{}</p></div>"
    fragments["questions"] = qa_markup * 3, "\n".join(["{}?\n{}"] * 3)
    pages = [
        (
            f"{name}.{layout}.{n_pages}.example",
            *make_page_with_fragment(rng, PAGE_TEMPLATES[layout], *fragments[name]),
        )
        for name in fragments
        for layout in PAGE_TEMPLATES
        for n_pages in (1, 4, 30)
        for _ in range(n_pages)
    ]
    rows = [(i, f"https://{host}/{i}", html) for i, (host, html, _) in enumerate(pages)]
    actual = dict(
        extract_main_text(create_df(spark, SCHEMA, rows))
        .select("page_id", "text")
        .collect()
    )
    assert {
        host for i, (host, _, article) in enumerate(pages) if actual[i] != article
    } == set()


def test_equivalence_classes_are_connected_tokens_with_equal_occurrence_vectors(spark):
    rng = random.Random(19)
    widgets = [
        "<div class=x><p>Offer</p><p>{}</p></div>",
        "<div class=y><h4>Also</h4><div>{}</div>End</div>",
    ]
    htmls = [
        make_page(rng, "opaque")[0]
        + "".join(
            widget.format(prose(rng, 4))
            for widget in widgets
            for _ in range(rng.randrange(3))
        )
        for _ in range(40)
    ]
    tokens, counts = {}, []
    for page in map(parse_page, htmls):
        page_tokens = html_templates._extract_page_tokens(page)
        tokens.update({token.token: token for token in page_tokens})
        counts.append(Counter({token.token: token.count for token in page_tokens}))
    vectors = {key: [count[key] for count in counts] for key in tokens}

    def find_root(key):
        """Return the class's root token. A text token may skip a paragraph shared with others."""
        token = tokens[key]
        parent = tokens.get(tokens[key].parent)
        can_skip_parent = token.kind == html_templates.TEXT and parent.flows
        ancestors = [token.parent, parent.parent] if can_skip_parent else [token.parent]
        return next(
            (
                find_root(ancestor)
                for ancestor in ancestors
                if vectors.get(ancestor) == vectors[key]
            ),
            key,
        )

    frequent_keys = [key for key in tokens if len(htmls) - vectors[key].count(0) >= 4]
    roots = {
        find_root(key)
        for key in frequent_keys
        if tokens[key].kind == html_templates.TEXT and find_root(key) != key
    }
    expected = {
        frozenset(key for key in frequent_keys if find_root(key) == root)
        for root in roots
    }
    pages_df = create_df(spark, "html string", [(html,) for html in htmls])
    with Workspace(spark) as workspace:
        pages_df = pages_df.selectExpr("*", "'h' host", "xxhash64(html) page")
        (template_row,) = learn_host_templates(workspace, pages_df, 4)[0].collect()
    assert len(expected) >= 3
    assert {
        frozenset(members)
        for members, _ in Template(*json.loads(template_row.template)).classes
    } == expected


def test_mixed_layout_pages_are_shuffled_once_without_broadcast(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(20)
    pages = [
        make_page(rng, layout)
        for layout in ("opaque", "bare", "semantic")
        for _ in range(30)
    ]
    pages = [
        (f"{html}<!-- {rng.randbytes(50_000).hex()} -->", article)
        for html, article in pages
    ]
    with logged_tasks(spark, tmp_path) as tasks:
        assert find_extraction_mismatches(spark, pages) == []
    n_bytes = sum(len(html) for html, _ in pages)
    assert 0.9 * n_bytes < sum(task.bytes_shuffled for task in tasks) < 1.2 * n_bytes


def test_extracts_articles_with_different_block_tags_on_small_host(spark):
    rng = random.Random(14)
    markup = "<title>{}</title><div class=c>{}</div><div class=s>{}</div>"
    block_formats = [
        "<p>{}</p>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
        "<pre>{}</pre>",
    ]
    articles = [prose(rng, 60) for _ in block_formats]
    rows = [
        (
            i,
            f"https://small.example/{i}",
            markup.format(i, block_format.format(text), prose(rng, 10)),
        )
        for i, (block_format, text) in enumerate(zip(block_formats, articles))
    ]
    result_df = extract_main_text(create_df(spark, SCHEMA, rows))
    assert [row.text for row in sorted(result_df.collect())] == articles


def test_long_notice_above_headline_does_not_replace_short_article():
    html = f"<title>News</title><div><p>{COOKIE_NOTICE}</div><div><h1>News</h1><p>It rained all day long."
    assert extract_page_text(parse_page(html), None) == "News\nIt rained all day long."


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#xE9;\n\t c</p>", "a &lt; b éé c"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a><br>line<p>1 < 2",
            "unbroken link\nline\n1 < 2",
        ),
        (
            "<script>'<p>x</p>'</SCRIPT><style>p{}</style><!-- <p>y --><p title='a>b'>z",
            "z",
        ),
        (
            "<p>a<span hidden>b</span><button>c</button><svg/>d<script>never closed",
            "ad",
        ),
        (
            "<article><p>a</p><table><tr><th>b<td>c</table><p>a</p></article>",
            "a\nb\nc\na",
        ),
        (
            "<div><section><h2>a</h2><p>bbb</section><section><h2>c</h2><p>d</section>",
            "a\nbbb\nc\nd",
        ),
        ("<nav>a</nav><article></article><div class=ad>b</div><footer>c</footer>", ""),
        ("<h1>a</h1><p>b<h2 id=related-work>c</h2><p>d", "a\nb\nc\nd"),
        (
            "<h1>a</h1><p>b<h2>Comments (2)</h2><p>x<h3>y</h3><h2>c</h2><p>d",
            "a\nb\nc\nd",
        ),
        ("<h1>a</h1><h4>3 comments</h4><p>b", "a\n3 comments\nb"),
        ("<article><h1>a</h1><article><p>b</article></article>", "a\nb"),
        (
            "<title>A &amp; b c | S</title><header><h1>S</h1><h2>A &amp; b c</header><p>d",
            "A & b c\nd",
        ),
        ("just text", "just text"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_without_template(html, text):
    assert extract_page_text(parse_page(html), None) == text


HTML_FRAGMENTS = '<p> </p> <div> </div> <a href> </a> <li> <td> <tr> <h1> <article> <b> </b> <!-- < =" x & <svg>'


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " ", "\n"]), max_size=25))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text(parse_page("".join(fragments)), None)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_duplicates_nulls_long_pages_and_column_name_collisions(spark):
    blocks = [f"Block {n} of many." for n in range(60_000)]
    duplicate_markup = "<title>t</title><div><h1>Same</h1><p>The same story again.</p></div><div>{}</div>"
    cases = [
        *[
            (
                "http://a.example/",
                duplicate_markup.format(n // 2),
                "Same\nThe same story again.",
            )
            for n in range(8)
        ],
        ("http://a.example/", None, ""),
        ("http://b.example/", "", ""),
        (None, "<p>" + "<p>".join(blocks), "\n".join(blocks)),
    ]
    rows = [(None, url, html, i, 0, 0) for i, (url, html, _) in enumerate(cases)]
    result_df = extract_main_text(
        create_df(spark, f"{SCHEMA}, host long, template long, text long", rows)
    )
    assert sorted(result_df.select("host", "text").collect()) == [
        (i, c[2]) for i, c in enumerate(cases)
    ]


def test_empty_table(spark):
    assert extract_main_text(create_df(spark, SCHEMA, [])).collect() == []
