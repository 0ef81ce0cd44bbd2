"""Tests for suffix arrays and substring deduplication against brute-force references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import current_timestamp

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_in_order,
    generate_text,
    with_clashing_columns,
)
from walkshed.llm.substring_dedup import WINDOWS_PER_ARRAY, remove_duplicate_substrings
from walkshed.llm.suffix_array import build_lcp_array, argsort_runs, build_suffix_array

REPETITIVE = st.lists(
    st.sampled_from([b"\0", b"a", b"ab" * 20, b"\xff"]), max_size=40
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.binary() | REPETITIVE, st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    suffixes = [data[start : start + depth] for start in suffix_array]

    assert sorted(suffix_array) == list(range(len(data))) and suffixes == sorted(
        suffixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.binary(min_size=3, max_size=3)).map(sorted)))
def test_merges_sorted_runs(runs):
    strings = np.array([string for run in runs for string in run], "S3")
    assert strings[argsort_runs(strings)].tolist() == sorted(strings.tolist())


def collect_dedup_results(df):
    return [
        ([tuple(span) for span in row.spans], bytes(row.kept))
        for row in collect_in_order(df)
    ]


@pytest.mark.parametrize(
    "division", [{}, {"shard_bytes": 1}, {"shard_bytes": 3000, "crowd": 3}]
)
def test_dedup_matches_brute_force_across_sharding_options(spark, division):
    passage = generate_text("passage", 70)
    at_threshold = generate_text("exact").encode()[:200]
    below_threshold = "q" * 99 + "r" * 100
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 20)} {passage} {generate_text(-n, 30)}"
            for n in range(1, 12)
        ),
        *(replace_random_words(generate_text("original", 400), n, n) for n in range(6)),
        *(f"{n}{at_threshold.hex()[:200]}{n}" for n in range(2)),
        *(f"{n}{below_threshold}{n}" for n in range(2)),
        generate_text("twice", 50) * 2,
        # These two would form a duplicate substring if matches crossed document boundaries.
        passage[:150],
        passage[150:300],
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [None, 7] * len(texts)), "kept", "SPANS"
    )

    assert collect_dedup_results(
        remove_duplicate_substrings(docs, **division)
    ) == brute_force.remove_repeated_spans(texts, 200)


@pytest.mark.parametrize("length, crowd", [(2, 1000), (9, 2), (14, 1000)])
def test_dedup_matches_brute_force_on_small_alphabet(spark, length, crowd):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab\0", [5, 5, 1], k=rng.randrange(60))) for _ in range(80)
    ]
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(spark, texts), length, shard_bytes=400, crowd=crowd
    )

    assert collect_dedup_results(deduplicated_df) == brute_force.remove_repeated_spans(
        texts, length
    )


def test_deduplicates_text_spanning_multiple_suffix_arrays(spark):
    filler = generate_text("long", 50_000).encode("ascii", "replace").decode()
    text = filler + filler[WINDOWS_PER_ARRAY - 150 : WINDOWS_PER_ARRAY + 150]
    docs = make_documents_df(spark, [text]).withColumn("seen_at", current_timestamp())

    assert collect_dedup_results(
        remove_duplicate_substrings(docs)
    ) == brute_force.remove_repeated_spans([text], 200)


def test_whole_characters_extends_spans_to_utf8_boundaries(spark):
    # In UTF-8, "é" and "©" share their last byte, and "ö" and "ü" share their first byte.
    docs = make_documents_df(spark, ["1éabcö2", "3©abcü4"])

    assert collect_dedup_results(remove_duplicate_substrings(docs, 3))[0] == (
        [(2, 7)],
        b"1\xc3\xb62",
    )
    assert collect_dedup_results(
        remove_duplicate_substrings(docs, 3, whole_characters=True)
    )[0] == ([(1, 8)], b"12")
