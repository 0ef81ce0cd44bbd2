"""Test HTML parsing, boosting, decoding and main text extraction. All pages are synthetic."""

from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import collect_in_order, generate_text, with_clashing_columns
from tests.support import create_df
from walkshed.llm.boosting import fit_boosted_trees
from walkshed.llm.dom import Forest
from walkshed.llm.dom_features import Tree, node_features
from walkshed.llm.html_extraction import (
    default_extractor,
    extract_main_text,
    main_texts,
    path_probabilities,
)
from walkshed.llm.page_layouts import MAIN_TEXT_ATTRIBUTE, generate_training_pages

A, B, C, OTHER, MORE = (
    generate_text(n, 25 + 9 * (n % 3)).replace("\n", " ") for n in range(5)
)
MENU = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
LAYOUTS = {
    "semantic": f"""
        <header><p>A site for all</p><nav>{MENU}</nav></header><main>
        <article><h1>Title</h1><p>{A}<aside><p>{OTHER}</aside><p>{B}<p>{C}</article>
        <section id=comments><h2>2 comments</h2><article><p>{OTHER} {MORE}</article>
        <article><p>{MORE}</article></section></main><footer>{OTHER}""",
    "named": f"""
        <div class="cookieBanner">{OTHER}</div><div id=nav>{MENU}</div>
        <div class="page has-sidebar"><div class="post-body"><h1>Title</h1><p>{A}</p>
        <div class="ad-slot">{MORE}</div><p>{B}</p><p>{C}</p></div>
        <div class=sidebar><p>{OTHER}</p></div></div><div class=site-footer><p>{MORE}</p></div>""",
    "nameless": f"""
        <div class=x1>{MENU}</div><div class=x2>
        <div class=x3><h1>Title</h1><div>{A}</div><div>{B}</div><div>{C}</div></div>
        <div class=x4><h3>More</h3><ul><li><a href=1>One more story</a><li><a href=2>And another</a>
        </ul></div></div><div class=x5>© 2025 Example. {MENU}</div>""",
    "table": f"""
        <table><tr><td>{MENU}<td><h1>Title</h1><p>{A}<p>{B}<p>{C}<td><form><p>Join our list.
        <input name=mail><button>Go</button></form></table><p>Copyright Example""",
    "list": f"""
        <nav>{MENU}</nav><article><header><h1>Title</h1></header>
        <p>{A}</p><ul><li>{B}</li></ul><blockquote>{C}</blockquote>
        <div class="comments"><p>{OTHER}</p><p>{MORE}</p></div></article>""",
}


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("a<b>b</b>\n c<br>d<p>e<p>f</p>g<hr>h", ["ab c d", "e", "f", "g", "h"]),
        ("&amp;lt; &eacute;&#x41;&#66 &nosuch; 1 < 2", ["&lt; éAB &nosuch; 1 < 2"]),
        (
            '<script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no --><title>no</title>yes',
            ["yes"],
        ),
        (
            '<p title="a>b" hidden>no<p style="display: none">no</p><svg><text>no</svg>yes',
            ["yes"],
        ),
        (
            "<ul><li>a<li><p>b</ul></div></b>c<h1>d</h2>e<a href",
            ["a", "b", "c", "d", "e"],
        ),
        ("﻿<!DOCTYPE html>&#" + "9" * 5000 + ";<!-- open", ["�"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [text for text in Forest([markup]).texts if text] == blocks


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 6000))
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    model = fit_boosted_trees(features[:, :4000], labels[:4000], trees=20, depth=3)
    assert ((model.log_odds(features[:, 4000:]) > 0) == labels[4000:]).mean() > 0.96


def test_node_probability_never_exceeds_ancestor_probability():
    rng = np.random.default_rng(0)
    parents = np.maximum(np.arange(300) - rng.integers(1, 9, 300), -1)
    conditional_probs = rng.random(300)

    def compute_path_prob(node):
        return (
            conditional_probs[node] * compute_path_prob(parents[node])
            if node >= 0
            else 1
        )

    actual = path_probabilities(parents, conditional_probs)
    assert actual == pytest.approx(
        [compute_path_prob(node) for node in range(300)], rel=1e-9, abs=0
    )
    assert (actual <= np.append(actual, 1)[parents]).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(layout):
    assert main_texts(pa.array([LAYOUTS[layout]]), default_extractor()) == [
        [f"Title\n\n{A}\n\n{B}\n\n{C}"]
    ]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            f"""<article><h1>Title</h1><p>{A}</p><section id="legal-background"><h2>The law</h2>
            <p>{B}</p><p>{C}</p></section></article><div id="legal-notes"><p>{OTHER}</p></div>""",
            ["Title", A, "The law", B, C],
        ),
        (
            f"<article><p>{A}</p><script src=/js/>var secret = '{B}';</script><p>{C}",
            [A, C],
        ),
        (
            f"""<article><p>{A} <span class="ad">Buy now!</span></p>
            <p>{B}<b class="sponsored"> Try <i>this</i></b> {C}</p></article>""",
            [A, f"{B} {C}"],
        ),
        (
            f'<article><p>{A}</p><pre>x = 1 <span class="comment"># one</span>;</pre><p>{B}',
            [A, "x = 1 # one;", B],
        ),
        (
            f"""<nav>{MENU}</nav><div class="comments"><p>{OTHER}</p><p>{MORE}</p></div>
            <footer>© Example</footer>""",
            [],
        ),
        (
            f"<article><p>{A} {B} Privacy matters. {C}</article>",
            [f"{A} {B} Privacy matters. {C}"],
        ),
        (
            f'<p class="ad">{A}</p><article><h1>Hi</h1><p>Hi</article><footer>{B}',
            ["Hi", "Hi"],
        ),
    ],
    ids=[
        "topical id",
        "script",
        "inline adverts",
        "code",
        "no article",
        "phrase",
        "one word",
    ],
)
def test_extracts_main_text_from_edge_case_pages(markup, blocks):
    assert main_texts(pa.array([markup]), default_extractor()) == [
        ["\n\n".join(blocks)]
    ]


def test_boilerplate_phrase_affects_features_in_long_blocks():
    forest = Forest([f"<p>{A * 9} {word}</p>" for word in ("cookies", "muffins")])
    with_phrase, without_phrase = np.split(
        node_features(forest, Tree(forest)), 2, axis=1
    )
    assert (with_phrase != without_phrase).any()


def test_batch_extraction_matches_recursive_reference():
    model = default_extractor()
    pages = [*LAYOUTS.values(), *generate_training_pages(12, seed=2)]

    def predict_tree(tree, values, index=1):
        if index >= model.leaves.shape[1]:
            return model.leaves[tree, index - model.leaves.shape[1]]
        goes_right = values[model.features[tree, index]] > model.thresholds[tree, index]
        return predict_tree(tree, values, 2 * index + goes_right)

    def iter_content_nodes(forest, features, node=0, prob=1.0):
        log_odds = sum(
            predict_tree(tree, features[:, node]) for tree in range(len(model.leaves))
        )
        if (prob := prob / (1 + np.exp(-log_odds))) > 0.5:
            yield from [node] * bool(forest.texts[node])
            for child in np.flatnonzero(np.array(forest.parents) == node):
                yield from iter_content_nodes(forest, features, child, prob)

    for page, actual in zip(pages, main_texts(pa.array(pages), model)[0]):
        forest = Forest([page])
        lines = groupby(
            iter_content_nodes(forest, node_features(forest, Tree(forest))),
            forest.lines.__getitem__,
        )
        blocks = (
            "".join(forest.texts[node] for node in nodes).split() for _, nodes in lines
        )
        assert actual == "\n\n".join(map(" ".join, blocks))


def test_accuracy_on_held_out_layouts():
    pages = generate_training_pages(200, seed=1)
    overlap = 0
    total = 0
    for page, text in zip(pages, main_texts(pa.array(pages), default_extractor())[0]):
        forest = Forest([page])
        actual = set(text.split("\n\n"))
        lines = defaultdict(str)
        for line, node_text, parent in zip(forest.lines, forest.texts, forest.parents):
            lines[line] += node_text * (MAIN_TEXT_ATTRIBUTE in forest.openings[parent])
        expected = {" ".join(line.split()) for line in lines.values()}
        overlap += 2 * len("".join(actual & expected))
        total += len("".join(actual)) + len("".join(expected))
    assert overlap / total > 0.98


def test_spark_extraction_handles_edge_case_pages(spark):
    paragraphs = [generate_text(n, 25) for n in range(2000)]
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        f"{'<div>' * 3000}<article><p>{A}",
        f"<article><p>{'<p>'.join(paragraphs)}",
    ]
    pages_df = with_clashing_columns(
        create_df(spark, enumerate(pages * 2), "row int, html string"), "text"
    )

    assert [row.text for row in collect_in_order(extract_main_text(pages_df))] == [
        "",
        "",
        "",
        A,
        "\n\n".join(paragraphs),
    ] * 2
