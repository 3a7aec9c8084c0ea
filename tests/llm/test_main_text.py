"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barrelwise.llm.dom import LABEL_ATTRIBUTE, PageTree
from barrelwise.llm.labelled_pages import generate_synthetic_pages, build_training_pages
from barrelwise.llm.main_text import extract_main_text, fit_extractor
from barrelwise.llm.queries import page_main_texts
from barrelwise.llm.tables import read_corpus
from barrelwise.llm.tree_model import Forest, edge_marginals
from tests.compare import assert_rows
from tests.llm.corpus import collect_by_id, prose, with_clashing_columns
from tests.support import create_df, load_rows

ONE = prose(1, 40)
TWO = prose(2, 60)
OTHER = prose(3, 70)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>No.</p><p>{TWO}</p>"
ARTICLE = f"Title {ONE} No. {TWO}"
LINKS = "<ul>" + "<li><a href='/x'>Some page</a></li>" * 4 + "</ul>"
COOKIE_NOTICE = "We use cookies to improve this site and to show adverts."
COMMENTS = "<h3>Comments</h3>" + f"<div><a href='/u'>reader</a><p>{OTHER}</p></div>" * 3
HTML_FRAGMENTS = [
    *"< > </ <! <![ ]> <!-- <? <p> </p> <li> <td> </div> <script> </body> <h2> & \0".split(),
    *(
        "Comments",
        "<a href>",
        "<div hidden>",
        "<i class=ad>",
        "</i>",
        "<svg/>",
        "&#" + "9" * 5000,
    ),
]
LAYOUTS = {
    "tags": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id=comments>{COMMENTS}</section></main><aside><p>{OTHER}</p></aside>
        <footer>{COOKIE_NOTICE}</footer>""",
    "names": f"""<div class=cookieBar>{COOKIE_NOTICE}</div><div id=menu>{LINKS}</div>
        <div class='wrap has-sidebar'><div class=post>{BODY}</div><div class=sidebar><p>{OTHER}</p>
        </div></div><div class=comments>{COMMENTS}</div><div id=footer><p>{COOKIE_NOTICE}</p></div>""",
    "no names": f"""<div class=a1>{LINKS}</div><div class=a2>{COOKIE_NOTICE}</div><div class=a3>{BODY}</div>
        <div class=a4>{COMMENTS}</div><div class=a5>{LINKS}{COOKIE_NOTICE}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td colspan=2>{COOKIE_NOTICE}</table>",
    "only main": f"<nav>{LINKS}</nav><main>{BODY}</main><div>{COOKIE_NOTICE}</div>",
    "bare body": f"<nav>{LINKS}</nav>{BODY}<footer>{COOKIE_NOTICE}</footer>",
    "page in a form": f"<form><div class=menu>{LINKS}</div><div id=content>{BODY}</div></form>",
    "clutter within": f"""<article><h1>Title</h1><p>{ONE}</p><div class=ad>{COOKIE_NOTICE}</div><p>No.</p>
        <aside>{OTHER}</aside><script>let p = '<p>x</p>'</script><p hidden>x</p><p>{TWO}</p>
        <form><label>{COOKIE_NOTICE}</label><input><button>Go</button></form><div>{LINKS}</div>
        <section class=comments><article><p>{OTHER}</p></article></section>
        <footer>{COOKIE_NOTICE}</footer></article>""",
    "unnamed comments": f"<article>{BODY}</article><section>{COMMENTS}</section>",
    "nested comments": f"""<article>{BODY}<section><h2>2 comments</h2>
        <article><p>{OTHER}</p></article><article><p>{OTHER}</p></article></section></article>""",
    "run-on names": f"<div id=maincontent>{BODY}<div class=usercomments><p>{OTHER}</p></div></div>",
    "split body": f"""<nav>{LINKS}</nav><div><h1>Title</h1><div><p>{ONE}</p><p>No.</p></div>
        <div class=promo>{COOKIE_NOTICE}</div><div><p>{TWO}</p></div></div><footer>{COOKIE_NOTICE}</footer>""",
    "line breaks": f"<div>{LINKS}</div><div><h1>Title</h1>{ONE}<br><br>No.<br>{TWO}</div><p>{COOKIE_NOTICE}",
    "cut off": f"<nav>{LINKS}</nav><article><h1>Title</h1><p><b>{ONE}<p>No.<p>{TWO}<a hre",
}


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_extractor(build_training_pages(read_corpus(spark, sample_dir, "pages")))


def extract_texts(spark, weights, pages) -> list[str]:
    pages_df = with_clashing_columns(
        create_df(spark, "page_id long, html string", enumerate(pages))
    )
    results = collect_by_id(extract_main_text(pages_df, weights), "page_id")
    return [results[page_id].text for page_id in sorted(results)]


def test_edge_marginals_match_brute_force_enumeration():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(size=(7, 3, 3))
    nodes = np.arange(7)
    expected = np.zeros_like(potentials)
    for states in product(range(3), repeat=7):
        edges = nodes, np.array([*states, 0])[parents], states
        expected[edges] += np.exp(potentials[edges].sum())
    expected /= expected[0].sum()
    assert edge_marginals(Forest(parents, depths), potentials) == pytest.approx(
        expected
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (p.page_id, p.url, extract_article(p.html))
        for p in load_rows(sample_dir, "pages")
    ]
    assert_rows(
        page_main_texts(spark, sample_dir), [(*row, len(row[2])) for row in expected]
    )


def test_removes_boilerplate_from_handwritten_layouts(spark, weights):
    pages = [
        f"<html><head><title>x</title></head><body>{body}" for body in LAYOUTS.values()
    ]
    assert dict(zip(LAYOUTS, extract_texts(spark, weights, pages))) == dict.fromkeys(
        LAYOUTS, ARTICLE
    )


def test_exact_match_rate_on_held_out_layouts(spark, weights):
    unlabelled_html = F.regexp_replace("html", rf' {LABEL_ATTRIBUTE}="\w+"', "")
    pages_df = generate_synthetic_pages(spark, range(5000, 5500)).select(
        F.col("html").alias("labelled"), unlabelled_html.alias("html")
    )
    exact_matches = 0
    for row in extract_main_text(pages_df, weights).collect():
        tree = PageTree(row.labelled)
        leaves = [node for node in tree.nodes if node.chars]
        exact_matches += row.text == " ".join(
            t for t, leaf in zip(tree.texts, leaves) if leaf.is_labelled
        )
    assert exact_matches >= 450


def test_decodes_entities_and_normalizes_whitespace_without_losing_content(
    spark, weights
):
    inner_html = f"""<h1>A &amp;amp; B</h1>
        <p> {ONE}\n\t un<b>bro</b>k<!-- x -->en&nbsp;&#x1D4B3;&lt;p&gt; </p>
        <ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote>q</blockquote>
        <pre>a   b</pre><p>see <a href=/>this</a>.</p><h2>End</h2>"""
    expected = f"A &amp; B {ONE} unbroken 𝒳<p> one two 3 4 q a b see this. End"
    assert extract_texts(
        spark, weights, [f"<body><article>{inner_html}</article>"]
    ) == [expected]


def test_handles_empty_deeply_nested_and_very_long_pages(spark, weights):
    long_page = f"<article>{f'<p>{ONE}</p>' * 20_000}</article>"
    pages = [
        None,
        "",
        "<",
        "<![x",
        f"<nav>{LINKS}</nav>",
        "<div>" * 3000 + f"<article>{BODY}",
        long_page,
    ]
    actual = extract_texts(spark, weights, pages)
    assert actual[:2] + actual[3:] == [
        "",
        "",
        "",
        "",
        ARTICLE,
        " ".join([ONE] * 20_000),
    ]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_arbitrary_markup_parses_to_valid_tree(markup):
    nodes = PageTree(markup).nodes
    assert all(nodes[node.parent].depth == node.depth - 1 for node in nodes[1:])


def test_training_labels_determine_extracted_content(spark):
    training_page = f"<article>{BODY}</article><footer {LABEL_ATTRIBUTE}=content>{COOKIE_NOTICE}</footer>"
    footer_weights = fit_extractor(
        create_df(spark, "html string", [(training_page,)] * 5)
    )
    unseen_page = f"<article>{BODY}</article><footer>Imprint</footer>"
    assert extract_texts(spark, footer_weights, [unseen_page]) == ["Imprint"]
