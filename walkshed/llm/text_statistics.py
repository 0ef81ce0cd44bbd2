"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walkshed.llm import arrays
from walkshed.llm.corpus import Columns
from walkshed.llm.words import WHITE_SPACE, Words, byte_class

# The most common function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = """
    the be to of and that have with a in is it for on as was
    der die das und zu den von mit ist nicht ein eine
    le la les de des du et un une est en que pour dans
    el los las y no se del por con para
    il di che e per o os da do em het een van
"""
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_closed_lines",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_letterless_words",
    "n_stop_words",
)

_SPACE_AND_CONTINUATION_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_CHARACTER_STARTS = byte_class(
    bytes(range(256)).translate(None, _SPACE_AND_CONTINUATION_BYTES)
)
_LETTERS = byte_class(string.ascii_letters.encode() + bytes(range(0x80, 0x100)))


def text_statistics(texts: pa.Array) -> Columns:
    """Compute ``STATISTICS`` for each text. Words are split on ASCII whitespace, preserving case.

    Only lines that contain a word are counted. ``n_closed_lines`` counts lines ending in terminal
    punctuation, and ``n_dup_lines`` counts lines identical to an earlier line. ``n_repeat_words``
    counts words covered by a word trigram that occurs more than once in the text.
    """
    words = Words(texts, lower=False)
    text_ids = words.texts()
    salts = arrays.mix64(np.arange(len(texts), dtype=np.uint64))

    def count_per_text(
        mask: np.ndarray, offsets: np.ndarray = words.offsets
    ) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def count_bytes(charset: bytes) -> np.ndarray:
        return count_per_text(words.bytes_in(byte_class(charset)), words.byte_offsets)

    is_repeat_start = arrays.duplicate_mask(words.shingles(3) + salts[text_ids]) & (
        words.remaining() >= 3
    )
    in_repeat = (
        is_repeat_start | np.roll(is_repeat_start, 1) | np.roll(is_repeat_start, 2)
    )

    line_ends = np.flatnonzero(words.bytes_in(byte_class(b"\n")))
    line_starts = np.append(0, line_ends[:-1] + 1)
    cumulative_words = np.searchsorted(words.starts, line_ends)
    has_words = np.diff(cumulative_words, prepend=0) > 0
    last_words = cumulative_words[has_words] - 1
    line_hashes = (
        words.hash_spans(line_starts[has_words], line_ends[has_words])
        + salts[text_ids[last_words]]
    )
    _, unique_lines = np.unique(line_hashes, return_index=True)
    n_lines = np.bincount(text_ids[last_words], minlength=len(texts))
    has_terminal_punct = words.bytes_in(byte_class(b'.!?"'))[words.ends[last_words] - 1]

    stop_word_hashes = Words(
        pa.array([STOP_WORDS + STOP_WORDS.title()]), lower=False
    ).hashes
    has_letter = np.logical_or.reduceat(words.bytes_in(_LETTERS), words.starts)
    counts = {
        "n_words": words.counts,
        "word_chars": arrays.sums(
            words.bytes_in(_CHARACTER_STARTS), words.byte_offsets
        ),
        "n_symbols": count_bytes(b"#*$%&|<>"),
        "n_dup_lines": n_lines
        - np.bincount(text_ids[last_words[unique_lines]], minlength=len(texts)),
        "n_repeat_words": count_per_text(in_repeat),
        "n_lines": n_lines,
        "n_closed_lines": np.bincount(
            text_ids[last_words[has_terminal_punct]], minlength=len(texts)
        ),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_digits": count_bytes(string.digits.encode()),
        "n_exclamations": count_bytes(b"!?"),
        "n_letterless_words": count_per_text(~has_letter),
        "n_stop_words": count_per_text(
            pc.is_in(words.hashes, pa.array(stop_word_hashes))
        ),
    }
    return [counts[name] for name in STATISTICS]
