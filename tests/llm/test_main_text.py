"""Tests for message passing against brute-force enumeration, and for text extraction on synthetic page layouts."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import queries
from tallylake.llm.main_text import (
    extract_main_text,
    fit_content_model,
    extract_main_texts,
)
from tallylake.llm.page_features import build_prior_model
from tallylake.llm.tree_model import Forest, TreeModel
from tests.llm.support import (
    LONG_TEXT,
    prose,
    make_df,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_input

FIRST, SECOND, ASIDE = (f"{prose(seed, 50)}." for seed in range(3))
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
STORY_TEXT = ["Title", FIRST, "Yes.", SECOND]
LINKS = "<ul>" + "<li><a href='/x'>Another page</a>" * 4 + "</ul>"
PAGES = {
    "semantic tags": (
        f"""<header><h1>Site</h1><p>{ASIDE}</p></header><nav>{LINKS}</nav><main><article>{STORY}</article>
        <aside><h2>More</h2><article><p>{ASIDE}</p></article></aside></main><footer><p>{ASIDE}</p></footer>""",
        STORY_TEXT,
    ),
    "class names": (
        f"""<div id="topNav">{LINKS}</div><div class="cookie-banner"><p>{ASIDE}</p></div><div class="post">{STORY}</div>
        <div class="side_bar">{ASIDE}</div><div id="comments">{f"<div><b>Sam</b><p>{ASIDE}</p></div>" * 40}</div>""",
        STORY_TEXT,
    ),
    "no hints": (
        f"<div>{LINKS}</div><div>Sign in</div><div><div>{STORY}</div><div>Weather</div></div><div>&copy; Us</div>",
        STORY_TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>All rights reserved.</table>",
        STORY_TEXT,
    ),
    "furniture inside the article": (
        f"""<article><header><h1>Title</h1><nav>{LINKS}</nav></header><p>{FIRST}</p><div class="ad">{ASIDE}</div>
        <span class="sponsored">Buy</span><p>Yes.</p><form><label>Mail</label><input><button>Go</button></form>
        <p>{SECOND}</p><section class="comments"><article><p>{ASIDE}</p></article></section></article>""",
        STORY_TEXT,
    ),
    "wrappers with misleading names": (
        f"<form><div class='has-sidebar'><article class='tag-ads'>{STORY}</article><aside>{ASIDE}</aside></div></form>",
        STORY_TEXT,
    ),
    "an unclosed menu": (f"<nav>{LINKS}<article>{STORY}", STORY_TEXT),
    "lists, quotes and tables": (
        "<article><h2>A</h2><ul><li>b<li>c<ol><li>d</ol></ul><blockquote>e</blockquote>f<table><td>g<td>h</table>",
        list("Abcdefgh"),
    ),
    "references and white space": (
        "<ARTICLE><P>\n a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;\tun<b>br</B>oken<br>next "
        "<a href=x>link</a> &amp;lt; 1 < 2",
        ["a&b <p> é😀 unbroken next link &lt; 1 < 2"],
    ),
    "what is never shown": (
        """<title>a<p>b</title><article><script>x="</p><p>"</script><p>one<!-- <p> --><style>p{}</style><![odd]>
        <span hidden>x<span>y</span>z</span> two</p><div style="display: none"><p>x</div>
        <noscript>x</noscript><p a='""",
        ["one two"],
    ),
    "furniture only": (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", []),
    "no markup": ("just  text", ["just text"]),
    "deep nesting": ("<div>" * 3_000 + FIRST, [FIRST]),
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return queries.content_model(spark, small_dir)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    nodes = np.arange(8)
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    tree_model = TreeModel(rng.normal(size=8), rng.normal(size=(2, 2, 2)))
    states = np.array(list(itertools.product([0, 1], repeat=8)))
    edge_scores = tree_model.couplings[nodes % 2, states[:, parents], states][
        :, depths > 0
    ]
    potentials = np.exp(states @ tree_model.weights + edge_scores.sum(axis=1))
    forest = Forest(parents, depths, nodes % 2, nodes, nodes)
    assert tree_model.marginals(forest) == pytest.approx(
        potentials @ states / potentials.sum()
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_unseen_layouts(model, name):
    page, blocks = PAGES[name]
    assert extract_main_texts([page], model) == ["\n\n".join(blocks)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <h1> <div> </div> <svg> <a> </a> <!-- <![ <? < &# x <script>".split()
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    assert len(extract_main_texts(["".join(parts)], build_prior_model())) == 1


def test_training_learns_site_specific_class_names(spark):
    def make_page(seed):
        paragraphs = [prose(10 * seed + n, 45) for n in range(3)]
        comment = prose(-seed, 45)
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        return (
            f"<main><div class='beitrag'>{body}</div><div class='meinung'><p>{comment}</div>",
            "\n\n".join(paragraphs),
        )

    rows = [
        *map(make_page, range(1, 30)),
        (None, "x"),
        ("<p>x", None),
        (make_page(1)[0], "not what this page shows"),
    ]
    trained_model = fit_content_model(
        with_extra_columns(make_df(spark, "html string, main_text string", rows))
    )
    unseen_pages, expected = zip(*map(make_page, range(30, 40)))
    assert (
        extract_main_texts(unseen_pages, trained_model)
        == list(expected)
        != extract_main_texts(unseen_pages, build_prior_model())
    )


def test_handles_edge_cases_duplicates_and_column_collisions(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (" \n", ""),
        (f"<p>{LONG_TEXT}", LONG_TEXT),
        ("<main><p>a<p>a", "a\n\na"),
    ] * 2
    pages_df = with_extra_columns(
        make_df(
            spark, "page_id long, html string", [(None, page) for page, _ in cases]
        ),
        "Text",
    )
    extracted_df = extract_main_text(pages_df, model)
    assert_same_rows(
        extracted_df.select("html", "text", "row"),
        [(*case, "clutter") for case in cases],
    )


def test_extracts_exact_article_text_from_input_pages(spark, medium_dir):
    expected = []
    for row in read_input(medium_dir, "pages"):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, cleaned))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.page_texts(spark, write_corpus(tmp_path)).isEmpty()
