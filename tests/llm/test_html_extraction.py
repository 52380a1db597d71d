import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from bateia.llm.html_extraction import fit_extractor, label_by_markup
from bateia.llm.html_tree import parse
from bateia.llm.tree_crf import Forest, TreeModel
from tests.llm.corpus import generate_text
from tests.support import make_df, collect_rows

TITLE = generate_text(1, 6)
FIRST = generate_text(2, 66)
SECOND = generate_text(3, 44)
OTHER = generate_text(4, 77)
MENU = "<a href=/>Home</a> <a href=/n>News</a> <a href=/c>Contact us</a>"
BODY = f"<p>{FIRST}<p>Yes.</p><p>{SECOND}</p>"
FRAGMENTS = "<p> </p> <li> </div> <div <h1> </h2> <svg> <script> <!-- <![ < > / = ' &# 1 word. <td> <button>".split()
FRAGMENTS += ["<span>", "</span>", "<a href=x>", "</a>"]
# Handwritten synthetic pages whose layouts differ from those of the training pages.
PAGES = {
    "semantic": f"""
        <header><h1>Site</h1><nav>{MENU}</nav></header>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}<aside>{OTHER}</aside></article>
        <section id=comments><article><p>{OTHER}</article></section></main><footer>{OTHER}""",
    "named": f"""
        <div id=cookieBar><p>{OTHER}</div><div class='page has-sidebar'>
        <div class=post><h1>{TITLE}</h1><p>{FIRST}<div class=ad-slot>{OTHER}</div><p>Yes.<p>{SECOND}</div>
        <div class=sidebar><p>{OTHER}</div></div>""",
    "long comments": f"<div class=entry><h1>{TITLE}</h1>{BODY}</div><div class=comments>"
    + f"<div class=comment-content><p>{OTHER}<p>{OTHER}</div>" * 9,
    "bare": f"""
        <div>{MENU}</div><div><div><h1>{TITLE}</h1>{BODY}</div><div><div>Ana</div><p>{OTHER}</div></div>
        <div>© Site</div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{BODY}<tr><td>{MENU}</table>",
    "in a form": f"<form id=page><div class=menu>{MENU}</div><div id=content><h1>{TITLE}</h1>{BODY}</div></form>",
    "only the article": f"<h1>{TITLE}</h1>{BODY}",
}


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    forest = Forest(
        parent, depth, rng.integers(2, size=7), rng.standard_normal((7, 3)), 2
    )
    model = TreeModel(rng.standard_normal(3), rng.standard_normal((2, 2, 2)))
    states = np.array(list(product([0, 1], repeat=7)))
    edge_scores = sum(
        model.edge_weights[forest.kind[n], states[:, parent[n]], states[:, n]]
        for n in np.flatnonzero(parent >= 0)
    )
    weights = np.exp(states @ forest.features @ model.node_weights + edge_scores)
    marginals, _, log_partition = model.infer(forest)
    assert marginals == pytest.approx(
        weights @ states / weights.sum()
    ) and log_partition == pytest.approx(np.log(weights.sum()))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&#33;\n\t d<br>e&nbsp;f<p>g",
            ["a &amp; bc! d e f", "g"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "</div><div>a<div>b</div>c</span></p><ul><li>d<li>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<div><button>go</div><p>1 < 2<svg><title>x</title></svg><![x]>", ["1 < 2"]),
        ("<P title='a>b'>c<svg/>d<?php e ?>f<a href='", ["cdf"]),
        ("&#0065;&#x42;&#" + "9" * 5000 + ";", ["AB\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert parse(markup).blocks == blocks


def test_label_by_markup_skips_ambiguous_pages(spark):
    pages = [
        "<nav>x</nav><article>a</article>",
        "<article>b<p class=ad>c</article>",
        "<article>d<article>e",
    ]
    assert collect_rows(
        label_by_markup(make_df(spark, "html string", zip(pages))), "text"
    ) == [("a",), (None,), (None,)]


def test_extractor_without_training_data_keeps_all_blocks(spark):
    extractor = fit_extractor(
        make_df(spark, "html string, text string", [(None, "a")]), layouts=0
    )
    assert extractor.main_texts(["<nav>a</nav><p>b", ""]) == ["a\n\nb", ""]
