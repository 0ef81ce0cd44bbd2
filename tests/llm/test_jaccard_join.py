"""Test near-duplicate clustering against a brute-force comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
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
from walkshed.llm.jaccard_join import near_duplicates, deduplicate_near_duplicates
from walkshed.llm.shingle_sets import Resemblance


def number_sequence_text(first, last):
    return " ".join(map(str, range(first, last + 1)))


def assert_matches_brute_force(spark, texts, rule, ids=None, **options):
    ids = ids or random.Random(0).sample(range(len(texts)), len(texts))
    docs = with_clashing_columns(make_documents_df(spark, texts, ids), "component_id")
    actual = [
        (r.n_shingles, r.component_id)
        for r in collect_in_order(near_duplicates(docs, rule, **options))
    ]
    assert actual == brute_force.components(
        list(zip(ids, texts)), rule.width, rule.percent
    )
    return actual


def test_handles_thresholds_transitive_matches_duplicates_and_edge_cases(spark):
    long_text = generate_text("long", 20_000)
    texts = [
        # The first pair shares exactly 85 of 100 shingles; the second is just below the threshold.
        number_sequence_text(1, 103),
        number_sequence_text(1, 88),
        number_sequence_text(201, 303),
        number_sequence_text(201, 287),
        *(number_sequence_text(1000 + 6 * n, 1100 + 6 * n) for n in range(25)),
        *(
            replace_random_words(generate_text("original", 200), n, n % 7)
            for n in range(70)
        ),
        *(f"{generate_text('banner', 40)} {generate_text(n, n)}" for n in range(1, 20)),
        long_text,
        replace_random_words(long_text, 0, 200).upper(),
        replace_random_words(long_text, 0, 200),
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = [*range(len(texts) - 6), None, None, 0, 0, 500, 500]
    actual = assert_matches_brute_force(spark, texts, Resemblance(4, 85), ids)

    assert actual[:4] == [(100, 0), (85, 0), (100, 2), (84, 3)]


def test_clusters_small_overlapping_sets_across_multiple_pivots_and_blocks(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 9)))
        for _ in range(300)
    ]
    texts += [
        replace_random_words(generate_text(n % 2, 30), n, n % 9) for n in range(300)
    ]
    assert_matches_brute_force(
        spark, texts, Resemblance(width=1, percent=66, orders=4), block=3
    )


def test_counts_links_when_enabled(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        *(" ".join(rng.sample("abcdefg", rng.randint(1, 6))) for _ in range(120)),
    ]
    result_df = near_duplicates(
        make_documents_df(spark, texts), Resemblance(1, 60), count_links=True, block=5
    )

    word_sets = [set(brute_force.words(text)) for text in texts]
    expected = [
        sum(5 * len(a & b) >= 3 * len(a | b) > 0 for b in word_sets if b is not a)
        for a in word_sets
    ]
    assert [row.n_links for row in collect_in_order(result_df)] == expected


def test_extra_prefix_orderings_prune_pairs_without_false_negatives():
    rule = Resemblance(2, 60)
    original = generate_text("original", 40)
    texts = pa.array(
        [original, *(replace_random_words(original, n, n % 36) for n in range(300))]
    )
    sizes, _, _, prefixes, parities = rule.signatures(texts, np.zeros(1, np.uint8))
    links = rule.links(texts)

    for parity_values in (parities, [bytes(8)] * len(texts)):
        signatures = [
            dict(size=n, other_prefixes=p, parities=k)
            for n, p, k in zip(sizes, prefixes, parity_values)
        ]
        is_candidate = rule.candidates(signatures, signatures)
        assert is_candidate[links].all() and not is_candidate.all()


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text("original", 200)
    texts = [
        original,
        replace_random_words(original, 0, 1),
        original,
        original,
        generate_text("other"),
        None,
        "",
        "alone",
    ]
    docs = make_documents_df(spark, texts, [9, 4, 3, 3, 5, 6, 7, None])
    deduped_df = deduplicate_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in collect_in_order(deduped_df)] == [3, 5, 6, 7, None]


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        Resemblance(percent=0)
