"""A corpus-wide n-gram language model stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted. Hashes are partitioned into slices, whose number
scales with corpus size, and one task builds each slice's filter. If the model's measured size is
small enough, it is broadcast so that scoring avoids a shuffle. Otherwise it stays distributed, and
the texts' distinct n-grams are shuffled to it in packed arrays. Both paths give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walkshed.llm import arrays, corpus, packing
from walkshed.llm.corpus import Columns, split_batches
from walkshed.llm.ngram_counts import (
    SCORE_SCHEMA,
    NGramCounts,
    NGrams,
    build_log_frequency_filter,
)
from walkshed.sources.scratch import materialize

TEXT_BYTES_PER_SLICE = 8 << 20
BROADCAST_BYTES = 256 << 20
# Number of entries a task buffers before flushing its output or merging its input.
_MAX_BUFFERED_ENTRIES = 1 << 20
_SLICE_SCHEMA = "slice long, tokens long, words binary, counts binary, cells binary"
# Shared by shard-to-slice lookup requests (hashes) and responses (word counts and n-gram levels).
_LOOKUP_SCHEMA = "shard long, slice long, words binary, ngrams binary"

KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Materialized model slices, with the training token count (``tokens``) and vocabulary size (``kinds``)."""

    slices: DataFrame
    n_slices: int
    order: int
    tokens: int
    kinds: int
    n_cells: int

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and two log10 probability scores for each text.

        ``base_score`` uses only exact unigram counts, and ``score`` uses the full model. A null or
        empty text is scored as just the end token. If the model was trained on no texts, both scores
        are 0. Duplicate rows get the same scores. Long texts are not truncated, empty input produces
        empty output, and existing output columns are overwritten.
        """
        if (
            self.kinds * (8 + self._count_type.itemsize) + self.n_cells * 8
            > broadcast_bytes
        ):
            return self._score_by_shuffle(docs)
        shared_arrays = [
            corpus.SharedArray(docs.sparkSession, values) for values in self._gathered()
        ]
        order = self.order
        totals = (self.tokens, self.kinds)

        def score_batch(texts: pa.Array) -> Columns:
            counts = NGramCounts(*(array.in_task() for array in shared_arrays))
            return NGrams(texts, order).scores(
                counts.of_words, counts.of_ngrams, *totals
            )

        return corpus.annotate(
            corpus.ensure_min_partitions(docs), score_batch, SCORE_SCHEMA
        )

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.tokens)

    def _gathered(self) -> tuple[np.ndarray, ...]:
        """Collect all slices into the fields of one ``NGramCounts``. An empty slice gets one zero cell."""
        sizes = np.tile([0, 1], (self.n_slices, 1))
        sizes_df = self.slices.selectExpr(
            "slice", "length(words) DIV 8", "length(cells) DIV 8"
        )
        for slice_id, *size in sizes_df.collect():
            sizes[slice_id] = size
        word_offsets, cell_offsets = map(arrays.offsets_of, sizes.T)
        words = np.empty(self.kinds, np.uint64)
        counts = np.empty(self.kinds, self._count_type)
        cells = np.zeros(cell_offsets[-1], np.uint64)
        for row in self.slices.toLocalIterator():
            slice_counts = _deserialize_slice_counts(row)
            idx = row.slice
            words[word_offsets[idx] : word_offsets[idx + 1]] = slice_counts.words
            counts[word_offsets[idx] : word_offsets[idx + 1]] = slice_counts.counts
            cells[cell_offsets[idx] : cell_offsets[idx + 1]] = slice_counts.cells
        return words, counts, cells, cell_offsets

    def _score_by_shuffle(self, docs: DataFrame) -> DataFrame:
        shards = packing.pack_shards(
            docs, lambda texts: [[len(texts)]], "size int", packing.SHARD_BYTES
        )
        build_requests = partial(
            _build_lookup_requests, order=self.order, n_slices=self.n_slices
        )
        # A slice row has a null shard, so it sorts just before its requests, which can then be streamed.
        colocated_df = (
            corpus.map_batches(shards, build_requests, _LOOKUP_SCHEMA)
            .unionByName(self.slices, allowMissingColumns=True)
            .repartition("slice")
            .sortWithinPartitions("slice", "shard")
        )
        with corpus.freeing_shuffles(docs.sparkSession):
            responses = materialize(
                corpus.map_batches(
                    colocated_df, _resolve_lookup_requests, _LOOKUP_SCHEMA
                )
            )
        score_shard = partial(
            _score_shard, order=self.order, totals=(self.tokens, self.kinds)
        )
        return packing.unpack_with_columns(
            shards, responses, score_shard, SCORE_SCHEMA, docs.schema
        )


def train_language_model(
    docs: DataFrame, order: int = 2, slice_bytes: int = TEXT_BYTES_PER_SLICE
) -> LanguageModel:
    """Train a model by counting the n-grams of up to ``order`` tokens in all texts.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. A null
    text is treated as empty, and duplicate rows are counted once per occurrence.
    """
    if order < 2:
        raise ValueError("The order must be 2 or more.")
    texts = docs.select("text")
    total_bytes = (
        texts.selectExpr("sum(coalesce(octet_length(text), 0) + 1L)").first()[0] or 0
    )
    n_slices = total_bytes * (order - 1) // slice_bytes + 1
    partial_counts = corpus.map_batches(
        corpus.ensure_min_partitions(texts),
        partial(_compute_partial_counts, order=order, n_slices=n_slices),
        "slice long, is_word boolean, keys binary, counts binary",
    )
    with corpus.freeing_shuffles(docs.sparkSession):
        slices = materialize(
            partial_counts.groupBy("slice").applyInArrow(_build_slice, _SLICE_SCHEMA)
        )
    totals = slices.selectExpr(
        "sum(tokens)", "sum(length(words) DIV 8)", "sum(length(cells) DIV 8)"
    )
    return LanguageModel(
        slices, n_slices, order, *(total or 0 for total in totals.first())
    )


def _merge_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    keys, counts = zip((np.empty(0, np.uint64), np.empty(0, np.uint8)), *partial_counts)
    return arrays.value_counts(np.concatenate(keys), np.concatenate(counts))


def _entries(partial_counts: Iterable[KeyCounts]) -> int:
    return sum(len(keys) for keys, _ in partial_counts)


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], order: int, n_slices: int
) -> Iterator[Columns]:
    """Pre-aggregate a task's word and n-gram counts, yielding one packed row per slice per flush."""

    def pack_counts(is_word: bool, partial_counts: list[KeyCounts]) -> Columns:
        keys, counts = _merge_counts(partial_counts)
        slice_ids, sizes = arrays.value_counts(arrays.hash_to_bucket(keys, n_slices))
        offsets = arrays.offsets_of(sizes)
        keys, counts = (np.split(values, offsets)[1:-1] for values in (keys, counts))
        downcast_counts = [
            chunk.astype(np.min_scalar_type(chunk.max())).tobytes() for chunk in counts
        ]
        return (
            slice_ids,
            [is_word] * len(slice_ids),
            [chunk.tobytes() for chunk in keys],
            downcast_counts,
        )

    buffers: dict[bool, list[KeyCounts]] = {True: [], False: []}
    for batch in split_batches(batches):
        ngrams = NGrams(batch["text"], order)
        for is_word, keys in (True, ngrams.tokens), (False, ngrams.all_longer()):
            buffers[is_word].append(arrays.value_counts(keys))
            if _entries(buffers[is_word]) > _MAX_BUFFERED_ENTRIES:
                yield pack_counts(is_word, buffers[is_word])
                buffers[is_word] = []
    for is_word, partial_counts in buffers.items():
        yield pack_counts(is_word, partial_counts)


def _build_slice(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a slice's partial counts incrementally, so frequent n-grams use no extra memory."""
    buffers: dict[bool, list[KeyCounts]] = {True: [], False: []}
    for batch in batches:
        for row in batch.to_pylist():
            keys = np.frombuffer(row["keys"], np.uint64)
            partial_counts = buffers[row["is_word"]]
            partial_counts.append(
                (
                    keys,
                    np.frombuffer(row["counts"], f"u{len(row['counts']) // len(keys)}"),
                )
            )
            if _entries(partial_counts[1:]) > _MAX_BUFFERED_ENTRIES:
                partial_counts[:] = [_merge_counts(partial_counts)]
    words, counts = _merge_counts(buffers[True])
    cells = build_log_frequency_filter(*_merge_counts(buffers[False]))
    serialized = {
        "words": words.tobytes(),
        "counts": counts.tobytes(),
        "cells": cells.tobytes(),
    }
    yield pa.RecordBatch.from_pylist(
        [{"slice": key[0].as_py(), "tokens": counts.sum(), **serialized}]
    )


def _deserialize_slice_counts(row) -> NGramCounts:
    words, cells = (
        np.frombuffer(row[column], np.uint64) for column in ("words", "cells")
    )
    return NGramCounts(
        words, np.frombuffer(row["counts"], np.int64), cells, np.array([0, len(cells)])
    )


def _distinct_hashes(ngrams: NGrams) -> list[np.ndarray]:
    """Return the distinct word and n-gram hashes, sorted by hash and therefore by slice."""
    return [arrays.distinct(ngrams.tokens), arrays.distinct(ngrams.all_longer())]


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], order: int, n_slices: int
) -> Iterator[Columns]:
    for shard in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        hash_arrays = _distinct_hashes(
            NGrams(packing.unpack_shard(shard)["text"], order)
        )
        bucket_arrays = [arrays.hash_to_bucket(keys, n_slices) for keys in hash_arrays]
        slice_ids = arrays.distinct(np.concatenate(bucket_arrays))
        packed_keys = (
            [
                chunk.tobytes()
                for chunk in np.split(keys, np.searchsorted(buckets, slice_ids[1:]))
            ]
            for keys, buckets in zip(hash_arrays, bucket_arrays)
        )
        yield shard["shard"].to_pylist() * len(slice_ids), slice_ids, *packed_keys


def _resolve_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    empty_slice = {"slice": None, "words": b"", "counts": b"", "cells": bytes(8)}
    current_slice = empty_slice
    for batch in split_batches(batches):
        responses = []
        for row in batch.to_pylist():
            if row["shard"] is None:
                current_slice = row
                continue
            counts = _deserialize_slice_counts(
                current_slice if current_slice["slice"] == row["slice"] else empty_slice
            )
            words, ngrams = (
                np.frombuffer(row[column], np.uint64) for column in ("words", "ngrams")
            )
            packed_counts = (
                counts.of_words(words).tobytes(),
                counts.of_ngrams(ngrams).tobytes(),
            )
            responses.append((row["shard"], row["slice"], *packed_counts))
        if responses:
            yield list(zip(*responses))


def _score_shard(
    texts: pa.Array, answers: pa.Table, order: int, totals: tuple[int, int]
) -> Columns:
    ngrams, answers = NGrams(texts, order), answers.sort_by("slice")
    lookups = (
        partial(
            arrays.looked_up,
            keys,
            np.frombuffer(b"".join(answers[column].to_pylist()), dtype),
        )
        for keys, column, dtype in zip(
            _distinct_hashes(ngrams), ("words", "ngrams"), (np.int64, np.uint8)
        )
    )
    return ngrams.scores(*lookups, *totals)
