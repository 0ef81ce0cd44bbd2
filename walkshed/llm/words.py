"""Tokenize a batch of texts and hash the words without creating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walkshed.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    offsets_of,
    segment_ids,
    concat_ranges,
    mix64,
    find_true_runs,
)

WHITE_SPACE = b" \t\n\v\f\r"
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(value in members for value in range(256))


# Byte classes that define word characters. Both include all non-ASCII characters.
NON_SPACE = byte_class(bytes(range(256)).translate(None, WHITE_SPACE))
ALPHANUMERIC = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)


def flatten_texts(
    texts: pa.Array | pa.ChunkedArray, ending: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Append ``ending`` to each text and return the concatenated bytes and their offsets.

    Nulls are treated as empty strings.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    joined = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), ending, b""
    )
    offsets = offsets_of(pc.binary_length(joined).to_numpy())
    return (
        joined.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Words are compared by 64-bit hashes. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        alphabet: bytes = NON_SPACE,
        lower: bool = True,
    ) -> None:
        data, self.byte_offsets = flatten_texts(texts, ending=b"\n")
        self.data = data.lower() if lower else data
        self._eights = sliding_uint64(self.data)
        self.starts, self.ends = find_true_runs(self.bytes_in(alphabet))
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = self.hash_spans(self.starts, self.ends)

    def bytes_in(self, class_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return segment_ids(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at its text's end."""
        combined = self.hashes.copy()
        remaining = self.remaining()
        multipliers = mix64(np.arange(width, dtype=np.uint64)) | 1
        for offset in range(1, width):
            combined[:-offset] += (
                self.hashes[offset:]
                * multipliers[offset]
                * (remaining[:-offset] > offset)
            )
        return mix64(combined)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each span."""
        lengths = ends - starts
        hashes = mix64(
            self._piece(starts, lengths) ^ lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = mix64(
            self._piece(starts[span_idx] + offsets, lengths[span_idx] - offsets)
        )
        np.add.at(hashes, span_idx, mix64(chunk_hashes + offsets.view(np.uint64)))
        return hashes

    def _piece(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
