"""Check marginals against exhaustive enumeration, and test text extraction on unseen synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from slotwise.llm.html_specimens import specimen_page
from slotwise.llm.html_tree import blocks, parse
from slotwise.llm.main_text import extract_main_text, fit_content_model, main_text
from slotwise.llm.queries import page_texts
from slotwise.llm.tree_model import Forest, TreeModel, group_nodes_by_depth
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_text, stored_rows, with_conflicting_columns
from tests.tables import make_df

PAGES_SCHEMA = "page_id bigint, html string"
LINES = [
    "A short title",
    random_text(1, 60),
    "Yes.",
    random_text(2, 35),
    random_text(3, 80),
]
ARTICLE_HTML = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
LINKS_HTML = "".join(
    f'<a href="/{word}">{word}</a> ' for word in random_text(4, 6).split()
)
ASIDE = random_text(5, 20)
COMMENT = random_text(6, 150)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}<aside>{ASIDE}</aside>
        <section id="comments"><h2>Comments</h2><article><p>{COMMENT}</p></article></section></article></main>
        <footer><p>{ASIDE}</p></footer>""",
    "named": f"""<div id="top-nav">{LINKS_HTML}</div><div class="cookieBanner"><p>{ASIDE}</p><button>OK</button></div>
        <div class="wrap has-sidebar"><div class="post-content">{ARTICLE_HTML}<div class="ad">{ASIDE}</div></div>
        <div class="sidebar"><p>{ASIDE}</p></div></div><div class="comment"><p>{COMMENT}</p></div>""",
    "unnamed": f"""<div class="x1">{LINKS_HTML}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>More</h3><ul><li>{LINKS_HTML}<li>{LINKS_HTML}</ul></div></div><div class="x5">&copy; {ASIDE}</div>""",
    "table": f"<TABLE><TR><TD>{LINKS_HTML}<TD>{ARTICLE_HTML}<TR><TD>&copy; {ASIDE} {LINKS_HTML}</TABLE>",
    "form": f"<form><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></form><form><p>{ASIDE}</p><input name=q></form>",
    "sections": f"""<nav>{LINKS_HTML}</nav><main><h1>{LINES[0]}</h1><section><p>{LINES[1]}<p>{LINES[2]}</section>
        <div class="advert">{ASIDE}</div><section><p>{LINES[3]}<p>{LINES[4]}</section></main>""",
    "bare": ARTICLE_HTML,
    "misnamed wrapper": f"""<nav>{LINKS_HTML}</nav><main><div class="layout sidebar-right"><article>{ARTICLE_HTML}</article>
        <div class="sidebar"><p>{ASIDE}</p></div></div></main><div class="comments"><p>{COMMENT * 5}</p></div>""",
    "misnamed article": f'<nav>{LINKS_HTML}</nav><article class="post comments-open">{ARTICLE_HTML}</article>',
    "teaser": f'<article>{ARTICLE_HTML}</article><div class="sidebar"><article><h1>Next</h1><p>{ASIDE}</p></article></div>',
    "anchored heading": f"<article>{ARTICLE_HTML.replace('<p>Yes.</p>', '<h2 id=related-work>Yes.</h2>')}</article>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(make_df(spark, PAGES_SCHEMA, []))


def test_message_passing_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    forest = Forest(
        parent, np.arange(7) % 2, np.arange(7)[:, None], group_nodes_by_depth(depth)
    )
    model = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(2, 3, 3)))
    nodes = np.arange(7)
    children = np.flatnonzero(parent >= 0)
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parent[children]], states[children]
        weight = np.exp(
            model.feature_weights[nodes, states].sum()
            + model.edge_weights[children % 2, *edges].sum()
        )
        node_totals[nodes, states] += weight
        edge_totals[children, *edges] += weight
    node_marginals, edge_marginals = model.marginals(forest)
    assert np.allclose(node_marginals, node_totals / node_totals[0].sum())
    assert np.allclose(edge_marginals, edge_totals / node_totals[0].sum())


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c\n\t d<p><b>e<br>f</i></div>", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;x &no-such;",
            ["<p> &amp; ééé x &no-such;"],
        ),
        (
            '<script>"</p><p>x"</script><STYLE>p{}</STYLE ><!-- <p>y --><title>z</title>a',
            ["a"],
        ),
        ('<p title="a > b">1 < 2</p><svg/>3<div class="', ["1 < 2", "3"]),
        ("a<script>never closed <p>b", ["a"]),
        ("a&#" + "9" * 5_000 + ";", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["unclosed", "references", "never text", "brackets", "cut off", "huge number"],
)
def test_parser_tolerates_malformed_html(page, expected):
    assert blocks(node for node in parse(page) if node.text) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(model, layout):
    assert extract_main_text([LAYOUTS[layout]], model) == ["\n".join(LINES)]


def test_exact_match_rate_on_unseen_synthetic_pages(model):
    pages, texts = zip(*map(specimen_page, range(10_000, 10_300)))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(extract_main_text(pages, model), texts)
            ]
        )
        >= 0.9
    )


def test_learns_custom_extraction_from_labelled_pages(spark):
    def make_labelled_page(seed):
        return (
            f"<article><p>{random_text(seed, 30)}</p></article><aside>{random_text(-seed, 9)}</aside>",
            random_text(-seed, 9),
        )

    labelled_df = make_df(
        spark,
        "html string, wanted string",
        [*map(make_labelled_page, range(1, 20)), ("<p>x", None), (None, "x")],
    )
    assert extract_main_text(
        [make_labelled_page(99)[0]],
        fit_content_model(labelled_df, "wanted", specimens=0),
    ) == [make_labelled_page(99)[1]]


def test_edge_case_rows(spark, model):
    nested_html = "<div>" * 5_000 + ARTICLE_HTML
    long_html = f"<article>{f'<p>{LINES[1]}' * 5_000}</article>"
    cases = [
        (1, None, ""),
        (2, "", ""),
        (2, "", ""),
        (None, f"<nav>{LINKS_HTML}</nav>", ""),
        (3, nested_html, "\n".join(LINES)),
    ]
    cases.append((4, long_html, "\n".join([LINES[1]] * 5_000)))
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [case[:2] for case in cases]), "text"
    )
    assert_same_rows(
        pages_df.select("page_id", main_text("html", model)),
        [case[::2] for case in cases],
    )
    assert (
        make_df(spark, PAGES_SCHEMA, []).select(main_text("html", model)).collect()
        == []
    )


def test_query_extracts_articles_from_sample_data(spark, sample_folder):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = stored_rows(sample_folder, "pages", "page_id", "url", "html")
    expected = [
        (*key, extract_article(page), len(extract_article(page)))
        for *key, page in pages
    ]
    assert_same_rows(page_texts(spark, sample_folder), expected)
