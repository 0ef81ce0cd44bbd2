"""Tests for the block-max index against dense dot products and the classifier on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_in_order,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df
from walkshed.llm import arrays
from walkshed.llm.block_max import BlockMaxIndex, SparseVectors
from walkshed.llm.toxicity import fit_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words stand in for toxic terms.
INSULTS = "grobnik snarf wuzzock blatch quirm".split()


def to_sparse(dense):
    rows, terms = np.nonzero(dense)
    return SparseVectors(
        terms, dense[rows, terms], arrays.offsets_of((dense > 0).sum(axis=1))
    )


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_search_finds_exact_neighbours_and_breaks_ties_by_row_order(block_size):
    rng = np.random.default_rng(0)
    term_probs = 0.4 / np.arange(1, 41)
    examples, queries = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < term_probs) / 4
        for n in (300, 90)
    )
    rows, products = BlockMaxIndex(to_sparse(examples), 40, block_size).search(
        to_sparse(queries), 20
    )

    all_products = queries @ examples.T
    top_k = np.argsort(-all_products, axis=1, kind="stable")[:, :20]
    expected = np.take_along_axis(all_products, top_k, axis=1)
    assert (products == expected).all() and (
        rows == np.where(expected > 0, top_k, -1)
    ).all()


def test_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(to_sparse(np.linspace(1, 0.1, 640)[:, None]), 1)
    calls = []
    original_read = index._from_long_lists
    monkeypatch.setattr(
        index, "_from_long_lists", lambda *args: calls.append(1) or original_read(*args)
    )

    assert (
        index.search(to_sparse(np.ones((1, 1))), 3)[0].tolist() == [[0, 1, 2]]
        and len(calls) == 1
    )


def make_toxic_text(seed):
    return " ".join(
        [
            generate_text(seed, 60),
            *random.Random(seed).choices(INSULTS, k=3),
            generate_text(-seed, 60),
        ]
    )


def test_classifies_held_out_texts_with_evidence(spark):
    texts = [
        make_toxic_text(n) if n % 5 == 0 else generate_text(n) for n in range(1, 401)
    ]
    # Benign words in a heavily duplicated toxic text must not be learned as toxic.
    texts += [replace_random_words(make_toxic_text(0), n, 1) for n in range(60)]
    labels = [(n, int(n >= 400 or n % 5 == 4)) for n in range(100, 460)]
    labels += [(None, 1), (0, None), (104, 0), (9999, 1)]
    unseen_texts = [
        generate_text(0, 60),
        f"{generate_text('long', 20_000)} {' '.join(INSULTS * 100)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts + unseen_texts), "score"
    )
    model = fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    rows = collect_in_order(model.score(docs))

    assert [row.score >= 0.5 for row in rows[:100]] == [n % 5 == 4 for n in range(100)]
    assert [row.score >= 0.5 for row in rows[460:]] == [False, True] + [False] * len(
        EDGE_CASE_TEXTS
    )
    assert all(0 <= row.score <= 1 for row in rows) and rows[-1].evidence == []
    assert len(rows[4].evidence) == 15
    assert all(
        e.toxic and e.doc_id >= 100 and 0 < e.cosine < 1.001 for e in rows[4].evidence
    )
    assert {row.score for row in collect_in_order(model.without_toxic(docs))} == {
        "mine"
    }


def dense_cosines(texts, example_indices, is_toxic):
    """Return text-by-example cosine similarities over all words and their four-byte stems."""
    words = [
        [word.encode() for word in brute_force.plain_words(text)] for text in texts
    ]
    bags = [
        Counter([*tokens, *(w[:4] + b"*" for w in tokens if len(w) > 4)])
        for tokens in words
    ]
    counts = np.array([[bag[term] for bag in bags] for term in set().union(*bags)]).T
    has_term = counts > 0
    example_freq = has_term[example_indices].sum(axis=0)
    toxic_freq = has_term[example_indices][is_toxic].sum(axis=0)
    idf = 1 + np.log(
        (2 + len(texts)) / (1 + np.where(example_freq, has_term.sum(axis=0), 1))
    )
    base_rate = (toxic_freq.sum() + 1) / (example_freq.sum() + 2)
    odds = 0.001 * 100.0**toxic_freq / (1 + 99 * base_rate) ** example_freq
    vectors = (
        has_term * (1 + np.log(np.maximum(counts, 1))) * idf * 30 ** (odds / (1 + odds))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors @ vectors[example_indices].T


def test_scores_and_evidence_match_dense_tf_idf(spark):
    texts = [
        make_toxic_text(n) if n % 4 == 0 else generate_text(f"clean {n}", 20 + n)
        for n in range(1, 91)
    ]
    texts += texts[-2:]
    ids = [f"doc {n:02d}" for n in [*range(90), 88, 89]]
    docs = create_df(
        spark, zip(ids, texts, range(92)), "doc_id string, text string, row long"
    )
    is_toxic = np.arange(60) % 4 == 3
    labels = create_df(
        spark, zip(ids, is_toxic.tolist()), "doc_id string, toxic boolean"
    )
    model = fit_toxicity(docs, labels, neighbours=7)
    rows = collect_in_order(model.score(docs))

    for row, cosines in zip(
        rows, dense_cosines(texts, np.arange(60), is_toxic), strict=True
    ):
        nearest = np.argsort(-cosines)[:7]
        assert [neighbour[:2] for neighbour in row.evidence] == [
            (ids[n], is_toxic[n]) for n in nearest
        ]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            cosines[nearest], abs=1e-5
        )
        weights = cosines[nearest] / (1.5 - cosines[nearest])
        log_odds = math.log(
            (weights @ is_toxic[nearest] + 0.1) / (weights @ ~is_toxic[nearest] + 0.1)
        )
        expected = 1 / (1 + math.exp(-model.intercept - model.slope * log_odds))
        assert row.score == pytest.approx(expected, abs=1e-4)
    assert [row[3:] for row in rows[-2:]] == [row[3:] for row in rows[-4:-2]]


def test_sampling_respects_row_and_byte_limits_and_keeps_minority_class(spark):
    docs = make_documents_df(
        spark, [make_toxic_text(n) if n < 20 else generate_text(n) for n in range(300)]
    )
    labels = create_df(spark, [(n, int(n < 20)) for n in range(300)], LABELS_SCHEMA)

    model = fit_toxicity(docs, labels, max_examples=50)
    assert (len(model.doc_ids), model.voters.toxic.sum()) == (50, 20)
    assert model.toxic_share == pytest.approx(21 / 302)
    assert 8 < len(fit_toxicity(docs, labels, max_example_bytes=8000).doc_ids) < 13


def test_keeps_all_documents_without_training_examples(spark):
    docs = make_documents_df(spark, [make_toxic_text(1), None])
    assert (
        fit_toxicity(docs, create_df(spark, [], LABELS_SCHEMA))
        .without_toxic(docs)
        .count()
        == 2
    )
