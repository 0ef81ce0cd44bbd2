"""Encode and decode a corpus using byte-level BPE with an end-of-word suffix.

The vocabulary is a ``tokenizers`` JSON file, and the token ids match that library's output. The
words in each batch are deduplicated before ``bpe`` encodes them.
"""

from __future__ import annotations

import json
import os
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from walkshed.llm import arrays
from walkshed.llm.bpe import Merges
from walkshed.llm.corpus import Columns, annotate, to_list_array, ensure_min_partitions
from walkshed.llm.words import flatten_texts

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Normalizers the vocabulary file must declare: NFC, collapse whitespace, lowercase.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def encode(
    docs: DataFrame, vocabulary: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Add a column of token ``ids`` and, if ``round_trip`` is set, a ``decoded`` text column.

    ``vocabulary`` is a file path on the driver and defaults to ``DEFAULT_VOCABULARY`` under
    ``TOKENIZER_DIR``. Special tokens in the text are recognised, but none are added. Null, empty
    and blank texts produce no ids. Texts and words are never truncated. Duplicate rows get the
    same ids, and empty input gives empty output. Existing columns with the same name as an output
    column are overwritten.
    """
    tokenizer = Tokenizer(vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)] if round_trip else [ids]

    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return annotate(ensure_min_partitions(docs), encode_batch, output_schema)


def decode(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, skipping null and unknown ids.

    Rows without ids decode to an empty string. Lists are never truncated, and duplicate rows decode
    identically. Empty input gives empty output, and an existing ``decoded`` column is overwritten.
    """
    tokenizer = Tokenizer(vocabulary)
    return annotate(df, lambda ids: [tokenizer.decode(ids)], "decoded string", ["ids"])


class Tokenizer:
    """BPE encoder and decoder for Arrow columns, loaded from a vocabulary file."""

    def __init__(self, path: str | None = None) -> None:
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special).items()
        }
        self.names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in spec["model"]["merges"]
        ]
        self.merges = Merges(merge_rules, len(self.names))
        self.inner_symbol = np.array(
            [vocab[char] for char in bytes_to_unicode()], np.int32
        )
        self.final_symbol = np.array(
            [vocab[char + suffix] for char in bytes_to_unicode()], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        No tokenization step crosses whitespace, so each distinct chunk is encoded only once.
        """
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_encoded = chunks.flatten().dictionary_encode()
        ids, lengths = self._encode_runs(dict_encoded.dictionary)
        ids, lengths = _gather_sequences(dict_encoded.indices.to_numpy(), ids, lengths)
        return to_list_array(
            ids,
            arrays.sums(lengths, arrays.offsets_of(chunks.value_lengths().to_numpy())),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Join the token strings with spaces, as ``tokenizers`` does when no decoder is set."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.names))
        offsets = arrays.offsets_of(ids.value_lengths().fill_null(0).to_numpy())
        tokens = to_list_array(
            self.names.take(flat_ids[in_vocab]), arrays.sums(in_vocab, offsets)
        )
        return pc.binary_join(tokens, " ")

    def _encode_runs(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks that contain no ASCII whitespace as one newline-delimited string."""
        words = pa.array(
            self._split(flatten_texts(chunks, b"\n")[0].decode(errors="replace")),
            pa.string(),
        )
        is_newline = pc.equal(words, "\n").to_numpy(zero_copy_only=False)
        dict_encoded = words.filter(~is_newline).dictionary_encode()
        ids, lengths = self.merges.encode(*self._symbols(dict_encoded.dictionary))
        ids, lengths = _gather_sequences(dict_encoded.indices.to_numpy(), ids, lengths)
        offsets = np.append(0, np.flatnonzero(is_newline) - np.arange(len(chunks)))
        return ids, arrays.sums(lengths, offsets)

    def _split(self, text: str) -> list[str]:
        """Split text into normalized words and newlines. A leading space marks special tokens."""
        special_pattern = "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))
        )
        words = []
        for part in (
            regex.split(f"({special_pattern})", text) if special_pattern else [text]
        ):
            if part in self.special:
                words.append(f" {part}")
            else:
                # str.lower() applies the final-sigma rule, but the vocabulary's normalizer does not.
                normalized = (
                    unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                )
                words += regex.findall(rf"\n|{_WORD_PATTERN}", normalized)
        return words

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial BPE symbols and the number of symbols per word.

        Each byte maps to one symbol, using the end-of-word variant for the last byte of a word.
        A special token maps to a single symbol.
        """
        data, offsets = flatten_texts(words)
        byte_values = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        symbols = self.inner_symbol[byte_values]
        symbols[offsets[1:] - 1] = self.final_symbol[byte_values[offsets[1:] - 1]]
        for i in np.flatnonzero(byte_values[offsets[:-1]] == ord(" ")):
            symbols[offsets[i] : offsets[i + 1]] = -1
            symbols[offsets[i]], lengths[i] = self.special[words[i].as_py()[1:]], 1
        return symbols[symbols >= 0], lengths


def _gather_sequences(indices: np.ndarray, values: np.ndarray, lengths: np.ndarray):
    """Return the concatenated sequences at ``indices`` and their lengths."""
    return (
        to_list_array(values, lengths).take(indices).flatten().to_numpy(),
        lengths[indices],
    )


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: visible bytes to themselves, the rest to U+0100 and up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    flags = "single_word", "lstrip", "rstrip", "normalized"
    if (
        (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (spec["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or spec["decoder"]
        or not model.get("end_of_word_suffix")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(token[flag] for token in spec["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "Only lower-case byte-level BPE with word ends and no decoder is supported."
        )
