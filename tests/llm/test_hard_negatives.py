"""Test hard negative mining against all-pairs scoring, and the score bounds used for pruning."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import create_df, recorded_plans
from walkshed.llm import angles, hard_negatives, window_search
from walkshed.llm.hard_negatives import (
    DEFAULT_MINING_CONFIG,
    MiningConfig,
    mine_hard_negatives,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_triples(rows, anchors, mining=DEFAULT_MINING_CONFIG):
    quantized = {
        n: [math.floor(mining.scale * x) for x in vector] for n, vector, _ in rows
    }
    labels = {n: label for n, _, label in rows}
    triples = []
    for anchor in anchors:
        scores = {
            n: sum(a * b for a, b in zip(quantized[anchor], quantized[n]))
            for n in quantized
        }
        ranking = sorted(scores.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranking if labels[n] == labels[anchor]][
            : mining.positives
        ]:
            low, high = (
                p * scores[positive] for p in (mining.low_percent, mining.high_percent)
            )
            candidates = [n for n in ranking if low <= 100 * scores[n] <= high]
            negatives = [n for n in candidates if labels[n] != labels[anchor]][
                : mining.negatives
            ]
            triples += [
                (anchor, positive, rank, n, scores[positive], scores[n])
                for rank, n in enumerate(negatives, 1)
            ]
    return sorted(triples)


def collect_mined_triples(
    spark, rows, anchor_predicate="true", mining=DEFAULT_MINING_CONFIG
):
    clashing_columns = dict.fromkeys(
        ["id", "rank", "score", "tile", "is_anchor", "a.b"], lit("mine")
    )
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        clashing_columns
    )
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                embeddings_df, expr(anchor_predicate), mining
            ).collect(),
        )
    )


def round_trip_angles(vectors, directions):
    vectors = vectors.astype(float)
    encoded = angles.encode_angles(vectors, directions)
    return angles.decode_angles(encoded, np.linalg.norm(vectors, axis=1))


@pytest.mark.parametrize(
    "width, size", [(1, 9), (2, 3), (3, 10**8), (64, 200), (700, 10**6)]
)
@pytest.mark.parametrize("coverage", [0, 0.9, 1])
def test_score_bounds_hold_despite_rounding(width, size, coverage):
    vectors = np.random.default_rng(width).integers(-size, size, (300, width))
    vectors = np.r_[vectors, -vectors, vectors + 1, 0 * vectors[:1]]
    decoded = round_trip_angles(
        vectors, angles.reference_directions(vectors[: 2 * width], coverage)
    )

    lower, upper = angles.score_bounds(decoded, decoded)
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()


def test_single_direction_bounds_match_triangle_inequality():
    a, b = 0.4, 1.1
    vectors = np.array(
        [[math.cos(a), math.sin(a), 0], [3 * math.cos(b), 0, 3 * math.sin(b)]]
    )
    decoded = round_trip_angles(vectors, np.eye(3)[:1])

    bounds = [bound.item() for bound in angles.score_bounds(decoded[:1], decoded[1:])]
    assert bounds == pytest.approx([3 * math.cos(a + b), 3 * math.cos(a - b)], abs=1e-3)


def test_top_k_search_prunes_most_pairs(monkeypatch):
    vectors = (
        np.random.default_rng(0).normal(size=(20_000, 96)) * 200 / range(1, 97)
    ).astype(int)
    directions = angles.reference_directions(vectors[:500], 0.9)
    block = window_search.VectorBlock(
        np.arange(20_000),
        np.zeros(20_000),
        vectors,
        round_trip_angles(vectors, directions),
    )
    pair_counts = []
    score_fn = window_search.integer_scores
    monkeypatch.setattr(
        window_search,
        "integer_scores",
        lambda *args: pair_counts.append(len(args[2])) or score_fn(*args),
    )
    score_limit = np.full((50, 1), 2**62)

    _, actual, _ = window_search.top_k_in_windows(
        block[:50], -score_limit, score_limit, block[50:], True, 5
    )

    expected = np.argsort(-vectors[:50] @ vectors[50:].T, axis=1, kind="stable")[:, :5]
    assert actual.tolist() == expected.ravel().tolist()
    assert len(directions) < 20 and sum(pair_counts) < 0.04 * 50 * 20_000


def test_handles_skewed_vectors_and_labels_without_broadcast_or_cross_join(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 40_000)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)) / 4
    vectors[::3] = vectors[0]
    rows = [
        (n, v.tolist(), str(rng.choice([*"aaabcd"]))) for n, v in enumerate(vectors)
    ]

    with recorded_plans() as plans:
        assert collect_mined_triples(
            spark, rows, "vec_id % 25 = 0"
        ) == brute_force_triples(rows, range(0, 1500, 25))
    assert not any("Broadcast" in plan or "Cartesian" in plan for plan in plans)


def test_handles_ties_window_boundaries_and_invalid_rows(spark):
    rng = np.random.default_rng(2)
    mining = MiningConfig(positives=40, negatives=3, scale=1)
    rows = [(n - 5, rng.integers(-3, 4, 2).tolist(), "xy"[n % 2]) for n in range(60)]
    rows += [
        (70, [], "x"),
        (71, [2.5], "y"),
        (72, [1, 1, -0.5], ""),
        (73, [9] * 3000, "x"),
    ]
    ignored_rows = [
        *[
            (None, [1, 1], "x"),
            (80, None, "x"),
            (81, [1, 1], None),
            (82, [1, None], "y"),
        ],
        *[
            (83, [math.nan, 1], "y"),
            (84, [1, math.inf], "y"),
            (85, [-math.inf, 1], "x"),
        ],
        *[rows[0], (71, [3, 3], "z")],
    ]

    expected = brute_force_triples(rows, [row[0] for row in rows], mining)
    assert collect_mined_triples(spark, rows + ignored_rows, mining=mining) == expected
    assert {(10, 9), (0, 0)} <= {row[4:] for row in expected}


def test_large_scores_are_exact_and_overflow_raises(spark):
    rows = [(n, [8e6 - n * 7e5, 1 / 256 * n], "xy"[n % 2]) for n in range(10)]
    assert (
        collect_mined_triples(spark, rows) == brute_force_triples(rows, range(10)) != []
    )
    with pytest.raises(ValueError, match="smaller scale"):
        collect_mined_triples(spark, [(1, [1e30], "x")])


def test_returns_no_triples_without_anchors_or_positives(spark):
    rows = [(1, [1.0], "x"), (2, [0.5], "y")]
    assert (
        collect_mined_triples(spark, rows)
        == collect_mined_triples(spark, rows, "boolean(NULL)")
        == []
    )
