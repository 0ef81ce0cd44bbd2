"""Test the log-frequency filter and language model scores against exact counts."""

import math
from collections import Counter
from types import SimpleNamespace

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
from walkshed.llm.arrays import mix64, value_counts
from walkshed.llm.corpus import SharedArray
from walkshed.llm.language_model import train_language_model
from walkshed.llm.ngram_counts import (
    FALSE_MASS,
    FALSE_POSITIVE_RATE,
    PRIOR_STRENGTHS,
    NGramCounts,
    NGrams,
    build_log_frequency_filter,
)

PHRASE = "red fox runs home"
TRAINING = [
    *(f"{generate_text(n, 40)} {PHRASE}" for n in range(60)),
    *EDGE_CASE_TEXTS,
    generate_text("long", 20_000),
]
TEXTS = [
    f"{PHRASE} {PHRASE}",
    "home runs fox red home runs fox red",
    "unheard",
    *TRAINING[50:],
]


def test_filter_never_underestimates_levels_and_has_few_false_positives():
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(1.8, 20_000)
    cells = build_log_frequency_filter(keys[:20_000], counts)
    present_levels, absent_levels = np.split(
        NGramCounts(keys[:0], counts[:0], cells, np.array([0, len(cells)])).of_ngrams(
            keys
        ),
        2,
    )

    true_levels = np.floor(np.log2(counts)) + 1
    assert (present_levels >= true_levels).all() and (
        present_levels > true_levels
    ).mean() < 0.03
    assert (absent_levels > 0).mean() == pytest.approx(FALSE_POSITIVE_RATE, rel=0.2)


def test_conditional_probabilities_sum_to_approximately_one():
    rng = np.random.default_rng(0)
    word_ids = np.minimum(rng.zipf(1.15, 200_000), rng.integers(10**5, 10**9, 200_000))
    training = NGrams(pa.array([" ".join(map(str, word_ids))]), 2)
    cells = build_log_frequency_filter(*value_counts(training.all_longer()))
    model = NGramCounts(
        *value_counts(training.tokens), cells, np.array([0, len(cells)])
    )
    vocabulary, totals = np.unique(word_ids), []

    for history in rng.choice(word_ids, 60):
        ngrams = NGrams(pa.array([f"{history} {word}" for word in vocabulary]), 2)
        counts = model.of_words(ngrams.tokens).astype(float)
        unigram_probs = (counts + 0.1) / (
            len(training.tokens) + 0.1 * (len(model.words) + 1)
        )
        totals.append(
            [
                p[1::3].sum()
                for p in ngrams.chances(counts, unigram_probs, model.of_ngrams)
            ]
        )

    assert len(vocabulary) * FALSE_POSITIVE_RATE > 1000
    assert np.max(totals) < 1 + FALSE_MASS and np.mean(totals, axis=0).min() > 0.7


def test_shared_array_falls_back_to_broadcast_value_without_worker_file():
    values = np.arange(5, dtype=np.uint64)
    fake_context = SimpleNamespace(broadcast=lambda data: SimpleNamespace(value=data))
    assert (
        SharedArray(SimpleNamespace(sparkContext=fake_context), values).in_task()
        == values
    ).all()


def exact_scores(order):
    """Yield reference scores from the model's formula, using exact counts instead of the filter."""
    counts = Counter()
    for text in TRAINING:
        tokens = [None, *brute_force.words(text), None]
        ends = range(2, len(tokens) + 1)
        counts.update(
            tuple(tokens[e - n : e]) for e in ends for n in range(1, min(order, e) + 1)
        )
    total = sum(count + 0.1 for ngram, count in counts.items() if len(ngram) == 1) + 0.1

    def compute_log_prob(tokens, end, prior_strength):
        prob = (counts[tokens[end - 1],] + 0.1) / total
        for ngram in (
            tuple(tokens[end - n : end]) for n in range(2, min(order, end) + 1)
        ):
            max_ratio = (
                0.1 * 25 ** counts[ngram].bit_length() * 50 ** (counts[ngram] > 1)
            )
            count = min(counts[ngram], max_ratio * counts[ngram[:-1]] * prob)
            prob = (count + prior_strength * prob) / (
                counts[ngram[:-1]] + prior_strength
            )
        return math.log(prob)

    for text in TEXTS:
        tokens = [None, *brute_force.words(text), None]
        log_probs = [
            sum(compute_log_prob(tokens, e, s) for e in range(2, len(tokens) + 1))
            for s in PRIOR_STRENGTHS
        ]
        yield (np.logaddexp.reduce(log_probs) - math.log(len(log_probs))) / math.log(10)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    model = train_language_model(
        make_documents_df(spark, TRAINING), order, slice_bytes=9000
    )
    docs = with_clashing_columns(
        make_documents_df(spark, TEXTS, [None, 1] * len(TEXTS)), "score"
    )
    rows, shuffle_rows = (
        collect_in_order(model.score(docs, limit)) for limit in (1 << 30, 0)
    )

    unigram_scores = brute_force.unigram_scores(TRAINING, TEXTS)
    for row, shuffle_row, expected_unigram, exact_score in zip(
        rows, shuffle_rows, unigram_scores, exact_scores(order), strict=True
    ):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected_unigram
        )
        assert row.score == pytest.approx(exact_score, abs=0.15 + 0.1 * row.n_tokens)
        assert (shuffle_row.base_score, shuffle_row.score) == pytest.approx(
            (row.base_score, row.score)
        )
    assert rows[0].score > rows[0].base_score + 5 and rows[0].score > rows[1].score + 5


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, -1])
def test_model_trained_on_empty_corpus_scores_zero(spark, broadcast_bytes):
    model = train_language_model(make_documents_df(spark, []))
    scored_row = model.score(make_documents_df(spark, ["a b"]), broadcast_bytes).first()
    assert scored_row[3:] == pytest.approx((3, 0, 0, 0))
