"""Score document quality by weak supervision, learning the accuracy of each rule without labels.

Each rule votes "good", votes "junk" or abstains. Expectation-maximisation (Dawid and Skene, 1979)
estimates each rule's accuracy on both classes from the agreement between votes. Documents are then
scored by posterior probability, so that a single unusual statistic does not cause a rejection. The
model is fitted on all documents, aggregated into counts per vote pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from walkshed.llm import corpus
from walkshed.llm.arrays import logistic
from walkshed.llm.text_statistics import STATISTICS, text_statistics
from walkshed.sources.scratch import materialize

# Twelve rules give at most 531,441 vote patterns, which bounds the rows collected to the driver.
MAX_RULES = 12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Prior pseudocounts of correct and incorrect votes, per rule and class.
_PRIOR_RIGHT, _PRIOR_WRONG = 4.0, 1.0


@dataclass(frozen=True)
class QualityRule:
    """A SQL ``measure`` over the text statistics, with conditions for voting good or junk."""

    name: str
    measure: str
    good: str
    junk: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for junk, or 0 if neither applies or the measure is null."""
        measure_sql = f"({self.measure})"
        return expr(
            f"CASE WHEN {measure_sql} {self.junk} THEN -1 WHEN {measure_sql} {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", "<= 0.02", "> 0.1"),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", "<= 0.1", "> 0.3"),
    QualityRule("digits", "try_divide(n_digits, word_chars)", "<= 0.05", "> 0.25"),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", "<= 0.05", "> 0.2"
    ),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        "<= 0.05",
        "> 0.2",
    ),
    QualityRule("stop_words", "try_divide(n_stop_words, n_words)", ">= 0.1", "< 0.04"),
    QualityRule(
        "length",
        "try_divide(word_chars, n_words)",
        "BETWEEN 3.5 AND 7",
        "NOT BETWEEN 3 AND 8",
    ),
    QualityRule(
        "closed_lines", "try_divide(n_closed_lines, n_lines)", ">= 0.7", "< 0.2"
    ),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", "<= 0.1", "> 0.3"
    ),
    QualityRule("repeats", "try_divide(n_repeat_words, n_words)", "<= 0.15", "> 0.35"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on both classes."""

    good_share: float
    right_on_good: np.ndarray
    right_on_junk: np.ndarray

    def weights(self) -> np.ndarray:
        """Return each rule's contribution to the log-odds of "good" for votes of -1, 0 and 1."""
        junk_weights = np.log((1 - self.right_on_good) / self.right_on_junk)
        good_weights = np.log(self.right_on_good / (1 - self.right_on_junk))
        return np.c_[
            np.minimum(junk_weights, 0),
            np.zeros(len(junk_weights)),
            np.maximum(good_weights, 0),
        ]

    def prior_log_odds(self) -> float:
        """Return the log-odds of "good" when all rules abstain."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def probability(self, votes_col: str) -> Column:
        """Return the posterior probability of "good", given a column with one vote per rule."""
        log_odds = lit(self.prior_log_odds())
        for rule_idx, weights in enumerate(self.weights().tolist()):
            log_odds += lit(weights)[col(votes_col)[rule_idx] + 1]
        return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Add the text statistics, the rules' ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``base_failed`` is true for texts with fewer than 50 words (including null and empty texts) or
    with over half of their words in repeats. Any other text is kept if its ``quality``, the
    posterior probability, is at least ``threshold``. Duplicate rows get the same result, and texts
    are deduplicated before fitting so that duplicates cannot bias the model. Long texts are not
    truncated, empty input gives empty output, and existing columns with an output name are
    overwritten.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    stats_df = corpus.annotate(
        corpus.ensure_min_partitions(docs.select("text")), text_statistics, stats_schema
    )
    stats_df = stats_df.select(
        corpus.text_digest().alias("digest"), *STATISTICS
    ).distinct()
    votes_df = materialize(
        stats_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    )

    pattern_counts = votes_df.groupBy("votes").count().toArrow()
    votes = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
    )
    order = np.lexsort(votes.T)
    model = fit_label_model(votes[order], pattern_counts["count"].to_numpy()[order])
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scored_df = votes_df.withColumns(
        {"quality": model.probability("votes"), "base_failed": expr(base_failed_sql)}
    )
    passes_filter = ~col("base_failed") & (col("quality") >= threshold)
    return corpus.join_on_text_digest(docs, scored_df.withColumn("kept", passes_filter))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 100_000
) -> LabelModel:
    """Fit the label model to vote patterns and their counts by expectation-maximisation.

    Posteriors are initialised from a strict filter, where each junk vote multiplies the probability
    of "good" by 0.25. Raises ``ArithmeticError`` if the fit does not converge within ``max_steps``.
    """
    good_votes = (votes > 0).astype(float)
    junk_votes = (votes < 0).astype(float)

    def estimate_rate(successes: np.ndarray, failures: np.ndarray) -> np.ndarray:
        return (successes + _PRIOR_RIGHT) / (
            successes + failures + _PRIOR_RIGHT + _PRIOR_WRONG
        )

    posterior = 0.25 ** junk_votes.sum(axis=1)
    for _ in range(max_steps):
        good_counts = counts * posterior
        junk_counts = counts * (1 - posterior)
        model = LabelModel(
            estimate_rate(good_counts.sum(), junk_counts.sum()),
            estimate_rate(good_counts @ good_votes, good_counts @ junk_votes),
            estimate_rate(junk_counts @ junk_votes, junk_counts @ good_votes),
        )
        junk_weights, _, good_weights = model.weights().T
        prev_posterior = posterior
        posterior = logistic(
            model.prior_log_odds()
            + junk_votes @ junk_weights
            + good_votes @ good_weights
        )
        if np.abs(posterior - prev_posterior).max(initial=0) < 1e-7:
            return model
    raise ArithmeticError(f"The rules' accuracies did not settle in {max_steps} steps.")
