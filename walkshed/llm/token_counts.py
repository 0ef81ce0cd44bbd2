"""Count byte-level BPE tokens in a corpus without materializing the token ids.

The vocabulary is a ``tokenizers`` JSON file, and the counts match the lengths of that library's
encodings. Texts are counted within their partition, so counting needs no shuffle. Each batch is
pre-tokenized, and ``rank_merging`` applies the BPE merges to its distinct pre-tokens.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from walkshed.llm import arrays
from walkshed.llm.corpus import annotate, ensure_min_partitions
from walkshed.llm.pre_tokens import pre_tokenize
from walkshed.llm.rank_merging import RankedMerges
from walkshed.llm.tokenization import bytes_to_unicode
from walkshed.llm.words import flatten_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens in each text.

    ``vocabulary`` is a file path on the driver and defaults to ``DEFAULT_VOCABULARY`` under
    ``TOKENIZER_DIR``. A special token in the text counts as one token, and none are added. Null
    and empty texts have 0 tokens, and invalid UTF-8 is treated as U+FFFD. Texts and words are
    never truncated. When overlapping pairs have equal rank, the leftmost is merged. Duplicate
    rows get the same count, and empty input gives empty output. Other columns pass through
    unchanged, including nulls, and an existing ``n_tokens`` column is overwritten.
    """
    counter = TokenCounter(vocabulary)
    text = make_valid_utf8("text").alias("text")
    return annotate(
        ensure_min_partitions(docs),
        lambda t: [counter.count(t)],
        "n_tokens long",
        [text],
    )


class TokenCounter:
    """Token counter for Arrow columns, loaded from a vocabulary file."""

    def __init__(self, path: str | None = None) -> None:
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = RankedMerges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._symbol_of_byte = np.array(
            [vocab[char] for char in bytes_to_unicode()], np.int32
        )
        self._special = [token["content"] for token in spec["added_tokens"]]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, pre_tokens_per_text = pre_tokenize(texts, self._special)
        dict_encoded = pre_tokens.dictionary_encode()
        data, offsets = flatten_texts(dict_encoded.dictionary)
        symbols = self._symbol_of_byte[np.frombuffer(data, np.uint8)]
        counts = self._merges.count(symbols, np.diff(offsets))
        return arrays.sums(
            counts[dict_encoded.indices.to_numpy()],
            arrays.offsets_of(pre_tokens_per_text),
        )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, _MODEL_OPTIONS))
        or any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported.")
