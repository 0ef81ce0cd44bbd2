"""Test text statistics against a reference implementation, and the aggregation of rule votes."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_order,
    generate_text,
    with_clashing_columns,
)
from walkshed.llm.quality import fit_label_model, score_quality
from walkshed.llm.text_statistics import text_statistics


def test_basic_counts_match_brute_force():
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b ",
        " ",
        "\n",
        "\n",
        "\r",
        "é#",
        "<🙂>",
        "a b a ",
        " ",
        "longer-than-eight",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(2000)),
    ]

    for batch in (texts, [None], [" "], ["a"], ["a a a a"]):
        actual = zip(*text_statistics(pa.array(batch, pa.string()))[:5])
        assert list(actual) == list(map(brute_force.basic_counts, batch))


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    specificity = np.array([0.7, 0.9, 0.95, 0.8, 0.6])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    pattern_counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(*pattern_counts)

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.right_on_good, *model.right_on_junk] == pytest.approx(
        [*sensitivity, *specificity], abs=0.03
    )
    with pytest.raises(ArithmeticError):
        fit_label_model(*pattern_counts, max_steps=2)


def test_rejects_low_quality_documents_but_tolerates_one_negative_vote(spark):
    good_texts = [
        *(generate_text(n) for n in range(60)),
        generate_text("long", 30_000),
        generate_text("bare").replace(".", ""),
    ]
    uppercase_texts = [
        generate_text(n).upper().replace(" ", "!! ").replace(".", "")
        for n in range(100, 106)
    ]
    keyword_lists = [
        " | ".join(w for w in generate_text(n).split() if len(w) > 4) + " |"
        for n in range(200, 206)
    ]
    boundary_texts = [
        generate_text("fifty", 50),
        generate_text("fifty", 49),
        generate_text("half", 30) + " " + generate_text("half", 30),
    ]
    texts = (
        good_texts
        + uppercase_texts
        + keyword_lists
        + boundary_texts
        + EDGE_CASE_TEXTS * 2
    )
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [None, 1] * len(texts)), "kept", "n_words"
    )
    rows = collect_in_order(score_quality(docs))

    assert [row.kept for row in rows] == [True] * 62 + [False] * 12 + [True] + [
        False
    ] * 20
    assert [row.base_failed for row in rows] == [False] * 75 + [True] * 20
    assert -1 in rows[61].votes


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents_df(spark, [generate_text(n) for n in range(30)])
    assert score_quality(docs).filter("NOT kept").isEmpty()
