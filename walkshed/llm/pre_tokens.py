r"""Vectorised pre-tokenization of a batch of texts for byte-level BPE.

Token boundaries match those of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends on only a few neighbouring characters, so all are found by comparing shifted
arrays, without creating a Python object per word.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walkshed.llm import arrays
from walkshed.llm.words import flatten_texts

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points that have Unicode's White_Space property.
WHITE_SPACE = (
    *(0x9, 0xA, 0xB, 0xC, 0xD, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_OTHER, _LETTER, _NUMBER, _BLANK, _BREAK = np.arange(5, dtype=np.uint8)
# Sentinels for the end of a text and for a special token. Neither byte occurs in valid UTF-8.
_TEXT_END, _SPECIAL = b"\xff", b"\xfe"


def pre_tokenize(
    texts: pa.Array, special_tokens: Collection[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts into pre-tokens, returning their bytes and the count per text.

    Each special token ends the preceding segment and becomes a single-byte pre-token. A null text
    has no pre-tokens.
    """
    data = flatten_texts(texts, _TEXT_END)[0]
    if special_tokens:
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        data = re.sub(b"|".join(map(re.escape, longest_first)), _SPECIAL, data)
    raw_bytes = np.frombuffer(data, np.uint8)
    char_offsets = np.flatnonzero(raw_bytes & 0xC0 != 0x80)
    lead_bytes = raw_bytes[char_offsets]
    starts = char_offsets[
        _token_start_mask(
            lead_bytes, _classify_characters(data, char_offsets, lead_bytes)
        )
    ]
    is_text_end = raw_bytes[starts] == _TEXT_END[0]
    return (
        _split_at_offsets(data, starts).filter(~is_text_end),
        np.diff(np.flatnonzero(is_text_end), prepend=-1) - 1,
    )


def _split_at_offsets(data: bytes, starts: np.ndarray) -> pa.Array:
    """Split ``data`` at the given start offsets without copying it."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def _classify_characters(
    data: bytes, char_offsets: np.ndarray, lead_bytes: np.ndarray
) -> np.ndarray:
    """Return each character's class, looking up each distinct non-ASCII character only once."""
    class_by_byte = np.full(256, _BREAK)
    class_by_byte[:128] = _lookup_character_classes(pa.array(map(chr, range(128))))
    char_classes = class_by_byte[lead_bytes]
    multibyte_idx = np.flatnonzero((lead_bytes >= 128) & (lead_bytes < _SPECIAL[0]))
    encoded = (
        _split_at_offsets(data, char_offsets).take(multibyte_idx).dictionary_encode()
    )
    char_classes[multibyte_idx] = _lookup_character_classes(
        encoded.dictionary.cast(pa.string())
    )[encoded.indices.to_numpy()]
    return char_classes


def _lookup_character_classes(characters: pa.Array) -> np.ndarray:
    conditions = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.is_in(characters, pa.array(map(chr, WHITE_SPACE))),
    )
    masks = [condition.to_numpy(zero_copy_only=False) for condition in conditions]
    return np.select(masks, [_LETTER, _NUMBER, _BLANK], _OTHER)


def _token_start_mask(lead_bytes: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return a mask of characters that start a pre-token, given their lead bytes and classes."""
    is_start = arrays.run_start_mask(char_classes) | (char_classes == _BREAK)
    # Split off the last whitespace character before a word; a plain space is attached to the word.
    before_word = (char_classes[:-1] == _BLANK) & (char_classes[1:] < _BLANK)
    is_start[:-1] |= before_word
    is_start[1:] &= ~(before_word & (lead_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (lead_bytes == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix.encode(), 1):
            positions = positions[lead_bytes[positions + offset] == letter]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start
