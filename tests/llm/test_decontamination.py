"""Test benchmark contamination detection against a brute-force n-gram search."""

import random

from pyspark.sql.functions import size

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_order,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df
from walkshed.llm import decontamination
from walkshed.llm.decontamination import find_contamination, without_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(spark, texts, items, window_size):
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [None, 1] * len(texts)), "items"
    )
    rows = collect_in_order(
        find_contamination(docs, create_df(spark, items, BENCHMARK_SCHEMA), window_size)
    )
    actual = [(row.n_words, row.hit_words, row["items"]) for row in rows]
    assert actual == brute_force.contamination(texts, items, window_size)
    return actual


def test_matches_brute_force_on_ngrams_short_items_and_edge_cases(spark):
    question = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "Two, three!"),
        (3, "é"),
        (4, "?!"),
    ]
    items += [(5, None), (None, "nameless item"), (6, generate_text("item", 60))]
    texts = [
        "so W2-w3_w4\nw5 w6 w7 w8 w9 (w10) w11 and",
        "w2 w3 w4 w5 w6 w7 w8 w9 w10 w12",
        "w1 w2 w3 w4 w5",
        "w6 w7 w8 w9 w10 w11 w12",
        "a nameless item",
        f"{generate_text('before', 30_000)} {generate_text('item', 60)}",
        *EDGE_CASE_TEXTS * 2,
    ]
    actual = assert_matches_brute_force(spark, texts, items, 10)

    assert actual[:2] == [(12, list(range(1, 11)), [9, 10]), (10, [], [])]


def test_matches_brute_force_with_small_vocabulary_and_saturated_filter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    rng = random.Random(2)
    items = [(n, " ".join(rng.choices("abcd", k=rng.randint(2, 9)))) for n in range(25)]
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(25))) for _ in range(120)]
    assert_matches_brute_force(spark, texts, items, 5)


def test_shared_preamble_does_not_cause_join_explosion(spark):
    # Joining the matches to each item separately would produce 192 million rows.
    preamble = " ".join(f"p{n}" for n in range(21))
    benchmark_df = create_df(
        spark, [(n, f"{preamble} question{n}") for n in range(2000)], BENCHMARK_SCHEMA
    )
    texts = [
        f"text{n} {preamble} question{n if n < 5 else 'less'}" for n in range(8000)
    ]

    result_df = find_contamination(make_documents_df(spark, texts), benchmark_df)
    counts_df = result_df.groupBy(size("hit_words"), size("items")).count()
    assert sorted(counts_df.collect()) == [(21, 2000, 7995), (22, 2000, 5)]


def test_filtering_preserves_uncontaminated_rows(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, ["a b", "b c", None]), "n_words"
    )
    for items, expected_rows in ([(1, "A")], [1, 2]), ([], [0, 1, 2]):
        clean_rows = collect_in_order(
            without_contamination(docs, create_df(spark, items, BENCHMARK_SCHEMA))
        )
        assert [(row.row, row.n_words) for row in clean_rows] == [
            (row, "mine") for row in expected_rows
        ]
