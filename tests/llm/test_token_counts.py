"""Tests for token counts against the tokenizers library. All texts are synthetic."""

import json
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_order,
    generate_text,
    with_clashing_columns,
)
from walkshed.llm.pre_tokens import pre_tokenize
from walkshed.llm.rank_merging import RankedMerges
from walkshed.llm.reports import document_lengths
from walkshed.llm.token_counts import DEFAULT_VOCABULARY, TokenCounter, count_tokens

EDGE_CASE_FRAGMENTS = [
    *[
        "'",
        "'s",
        "'S",
        "'re",
        "'ll",
        "'l",
        "'d",
        "t",
        "ve",
        "a",
        "aaa",
        "the",
        "Ünï",
        "日本",
        "🙂",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u3000",
        "\u200b",
        "\0",
        "\u0301",
    ],
    *["1", "٣", "½", "Ⅷ", "!", "...", "-", "<|endoftext|>", "<|endoftext", "ÿþ"],
]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tokenizers.Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter()


def lengths(tokenizer, texts):
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def apply_merges_sequentially(symbols, merges):
    ranks, symbols = {merge[:2]: rank for rank, merge in enumerate(merges)}, list(
        symbols
    )
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
    ]:
        rank, i = min(candidates)
        symbols[i : i + 2] = [merges[rank][2]]
    return symbols


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
def test_edge_case_counts_match_reference(library, counter, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == lengths(
        library, texts
    )


def test_pre_tokenize_matches_reference_for_all_code_points(library):
    text = "".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000
    )
    expected = [
        text[slice(*span)] for _, span in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert (
        pre_tokenize(pa.array([text]))[0].cast(pa.large_string()).to_pylist()
        == expected
    )


@pytest.mark.parametrize("seed", range(40))
def test_long_sequence_counts_match_sequential_merging(seed):
    rng, pairs = random.Random(seed), []
    while len(pairs) < 12:
        pair = tuple(rng.randrange(2 + rng.choice([0, len(pairs)])) for _ in range(2))
        pairs += [pair] * (pair not in pairs)
    merges = [(*pair, merged_id) for merged_id, pair in enumerate(pairs, 2)]
    words = [
        rng.choices([0, 1], [1, rng.choice([1, 9, 99])], k=n) for n in range(1, 200, 7)
    ]

    counts = RankedMerges(merges).count(
        np.concatenate(words), np.array([*map(len, words)])
    )
    assert counts.tolist() == [
        len(apply_merges_sequentially(word, merges)) for word in words
    ]


def test_handles_edge_case_rows_and_very_long_words(spark, library):
    long_word = "".join(random.Random(0).choices("etaoinshrdlu", k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "twin",
        "twin",
        generate_text(1, 300_000),
        long_word,
        " " * 99_999,
        "-=" * 70_001,
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "n_tokens"
    )
    assert [row.n_tokens for row in collect_in_order(count_tokens(docs))] == lengths(
        library, texts
    )


def test_invalid_utf8_counts_as_replacement_character(spark, library):
    docs = spark.sql("SELECT string(X'61FF20FE62') AS text")
    token_count = count_tokens(docs).select("n_tokens").first()[0]
    assert [token_count] == lengths(library, ["a\ufffd \ufffdb"])


def test_document_lengths_match_reference_on_sample(spark, library, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    counts = lengths(library, [text for _, text in docs])
    assert sorted(document_lengths(spark, sample_dir).collect()) == sorted(
        (doc_id, len((text or "").encode()), n, n > 1024)
        for (doc_id, text), n in zip(docs, counts)
    )


def test_rejects_unsupported_vocabularies(vocabulary, tmp_path):
    spec = json.loads(vocabulary.read_text()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenCounter(tmp_path / "lower.json")
    with pytest.raises(ValueError, match="earlier ones"):
        RankedMerges([(0, 3, 2), (0, 1, 3)])
