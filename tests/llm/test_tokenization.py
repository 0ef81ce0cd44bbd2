"""Tests for byte-pair encoding against sequential merging and the tokenizers library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_order,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df
from walkshed.llm.bpe import LOCKSTEP_SYMBOLS, Merges
from walkshed.llm.tokenization import DEFAULT_VOCABULARY, Tokenizer, decode, encode

# Edge cases for normalisation, pre-tokenization and merging.
TEXT_FRAGMENTS = [
    *"aaeinrst  '.-!09\n\t\0\x1c\x85\xa0᠎​ 　﻿Σσİẞßǅ²½٣ẹ̸́́語한ᅡ🙂",
    *"'s 'LL 're the ing <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |> ΟΔΟΣ".split(),
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def apply_merges(word, merges):
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(word, word[1:])) if p in ranks
    ]:
        (_, merged_id), i = min(candidates)
        word = [*word[:i], merged_id, *word[i + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(8))
def test_bpe_matches_sequential_merging_on_random_vocabularies(seed):
    rng = random.Random(seed)
    vocab = [[0], [1], [2]]
    merges = []
    while len(merges) < 25:
        left, right = (int(rng.random() ** 2 * len(vocab)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    model = Merges(merges, len(vocab))
    lengths = [
        *(rng.randint(1, 14) for _ in range(300)),
        LOCKSTEP_SYMBOLS,
        LOCKSTEP_SYMBOLS + 90,
    ]
    words = [rng.choices(range(3), [4, 2, 1], k=length) for length in lengths]
    tokens, counts = model.encode(
        np.concatenate(words).astype(np.int32), np.array(lengths)
    )

    assert [w.tolist() for w in np.split(tokens, counts.cumsum()[:-1])] == [
        apply_merges(w, merges) for w in words
    ]
    reachable_tokens = [
        token
        for token, word in enumerate(vocab)
        if apply_merges(word, merges) == [token]
    ]
    pairs = [[left, right] for left in reachable_tokens for right in reachable_tokens]
    expected_compatible = [
        apply_merges(vocab[left] + vocab[right], merges) == [left, right]
        for left, right in pairs
    ]
    assert model.compatible(*np.array(pairs).T).tolist() == expected_compatible


def test_encode_and_decode_match_reference_on_edge_cases(library):
    rng, tokenizer = random.Random(0), Tokenizer()
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)
    ]
    texts += [
        " ".join(library.get_vocab()).replace("</w>", ""),
        generate_text(1, 3000).replace(" ", ""),
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts))

    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encodes_edge_case_rows_on_spark(spark, library):
    texts = [*EDGE_CASE_TEXTS * 2, generate_text("long", 30_000)]
    rows = collect_in_order(
        encode(
            with_clashing_columns(make_documents_df(spark, texts), "ids"),
            round_trip=True,
        )
    )

    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_decode_skips_invalid_ids(spark):
    df = create_df(
        spark,
        [(0, None), (1, []), (2, [320, None, -1, 10**6, 49407])],
        "row int, ids array<int>",
    )
    assert [row.decoded for row in collect_in_order(decode(df))] == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="supported"):
        Tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
