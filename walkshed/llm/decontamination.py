"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is treated as a set of three-word shingles. A document containing
the window must contain all of them, so with shingles ordered by frequency, the prefix filter needs
only the rarest one. That shingle is the join key between documents and windows. Each candidate is
checked to ensure the window fits within the document, then verified word for word.

The benchmark can be arbitrarily large. Only a Bloom filter of its shingles is broadcast, to drop
non-matching document shingles before the shuffle. Many items may share a window, such as a common
preamble, so each match stores only a digest of the set of items containing its window. Item ids are
resolved once per distinct combination of these sets rather than once per text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    sort_array,
)

from walkshed.llm import arrays, bloom, corpus
from walkshed.llm.corpus import (
    Columns,
    annotate,
    to_list_array,
    to_unsigned_hashes,
    split_batches,
)
from walkshed.llm.words import ALPHANUMERIC, Words
from walkshed.operators.frames import join_lookup, broadcast_if_small
from walkshed.sources.scratch import materialize_with_cleanup, materialize

SHINGLE_WORDS = 3
MAX_FILTER_CELLS = 1 << 22
_EXTRACT_WORDS_SQL = (
    r"regexp_extract_all({}, '[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+', 0)"
)
_PROBES_SCHEMA = (
    "n_words long, probes array<struct<token:long,at:long,lead:int,context:string>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (matched word positions) and ``items`` (matched item ids).

    Words are runs of letters, digits and non-ASCII characters, with only A-Z lowercased. A word
    matches if it falls within an occurrence of ``window`` consecutive words from a benchmark item
    (``item_id``, ``text``), or of the entire item if it is shorter. Both arrays are sorted, and are
    empty for uncontaminated documents. Long texts are not truncated, empty input yields empty
    output, and existing columns with the same name as an output column are overwritten.

    Null texts and texts without words never match, on either side. Duplicate items count once.
    Items with a null id contribute to ``hit_words`` but not to ``items``. Document ids are not used.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window))
    matches = _materialise_matches(docs, windows, window)
    item_lists = materialize(_resolve_item_sets(matches, windows))
    estimated_bytes = (
        item_lists.selectExpr(
            "sum(64L + 16 * size(items) + length(string(items)))"
        ).first()[0]
        or 0
    )

    join_key = corpus.unique_column_name(docs, "_sets")
    items_col = corpus.unique_column_name(docs, "_items")
    text_matches = matches.select(
        "digest", "n_words", "hit_words", _list_digest("sets").alias(join_key)
    )
    return (
        corpus.join_on_text_digest(docs, text_matches)
        .join(
            broadcast_if_small(item_lists.toDF(join_key, items_col), estimated_bytes),
            join_key,
            "left",
        )
        .withColumn("items", coalesce(items_col, array()))
        .drop(join_key, items_col)
    )


def without_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    matches = _materialise_matches(
        docs, materialize(_build_benchmark_windows(benchmark, window)), window
    )
    join_key = corpus.unique_column_name(docs, "_digest")
    contaminated = matches.filter("size(hit_words) > 0").select(
        col("digest").alias(join_key)
    )
    contaminated = broadcast_if_small(contaminated, 64 * contaminated.count())
    return docs.join(contaminated, corpus.text_digest() == col(join_key), "left_anti")


def _materialise_matches(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    with corpus.freeing_shuffles(docs.sparkSession):
        return materialize_with_cleanup(
            lambda: _find_matches(docs.select("text"), windows, window)
        )


def _find_matches(texts: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Return each distinct text's word count, matched word positions and matched item ``sets``."""
    texts = corpus.ensure_min_partitions(texts)
    passages = annotate(
        windows.drop("items"),
        _shingle_passages,
        "length int, tokens array<long>",
        ["passage"],
    )
    shingles = materialize(
        passages.selectExpr(
            "passage", "item_set", "length", "posexplode(tokens) AS (skip, token)"
        )
    )
    widths = shingles.selectExpr(
        f"collect_set(least(length, {SHINGLE_WORDS}))"
    ).first()[0]

    rarest_shingle = expr("min(struct(coalesce(count, 0), skip, token)) AS rarest")
    prefixes = materialize(
        join_lookup(
            shingles,
            _count_occurrences(texts, _build_bloom_filter(shingles), widths),
            ["token"],
        )
        .groupBy("passage", "item_set", "length")
        .agg(rarest_shingle)
        .select("passage", "item_set", "length", "rarest.skip", "rarest.token")
    )
    bloom_filter = _build_bloom_filter(prefixes)
    text_probes = annotate(
        texts,
        lambda batch: _probes(batch, bloom_filter.value, widths, window),
        _PROBES_SCHEMA,
    )
    text_probes = text_probes.select(
        corpus.text_digest().alias("digest"), "n_words", "probes"
    )
    text_probes = materialize(text_probes.dropDuplicates(["digest"]))

    candidate_sql = f"concat_ws(' ', slice({_EXTRACT_WORDS_SQL.format('context')}, lead - skip + 1, length))"
    matches = (
        text_probes.selectExpr("digest", "n_words", "inline(probes)")
        .join(prefixes, "token")
        .filter(
            f"IF(at >= skip AND at - skip + length <= n_words, {candidate_sql} = passage, false)"
        )
        .groupBy("digest")
        .agg(
            expr(
                "flatten(collect_set(sequence(at - skip, at - skip + length - 1))) AS words"
            ),
            expr("collect_set(item_set) AS sets"),
        )
    )
    return text_probes.join(matches, "digest", "left").selectExpr(
        "digest",
        "n_words",
        "sort_array(array_distinct(coalesce(words, array()))) AS hit_words",
        "sort_array(sets) AS sets",
    )


def _resolve_item_sets(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the digest and sorted ``items`` of each distinct combination of matched item sets."""
    combinations = matches.select("sets").filter("sets IS NOT NULL").distinct()
    keyed_combinations = combinations.withColumn("name", _list_digest("sets"))
    members = keyed_combinations.selectExpr("name", "explode(sets) AS item_set")
    item_sets = windows.select("item_set", "items").dropDuplicates(["item_set"])
    return (
        join_lookup(members, item_sets, ["item_set"], "inner")
        .groupBy("name")
        .agg(expr("sort_array(array_distinct(flatten(collect_list(items)))) AS items"))
    )


def _list_digest(sorted_array_col: str) -> Column:
    return corpus.text_digest(f"to_json({sorted_array_col})")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``passage``, the ``items`` containing it and a digest of that set."""
    lowercase_sql = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    starts_sql = f"sequence(1, greatest(size(words) - {window} + 1, 1))"
    passages_sql = f"transform({starts_sql}, start -> concat_ws(' ', slice(words, start, {window})))"
    return (
        benchmark.selectExpr(
            "item_id", f"{_EXTRACT_WORDS_SQL.format(lowercase_sql)} AS words"
        )
        .filter("size(words) > 0")
        .selectExpr("item_id", f"explode({passages_sql}) AS passage")
        .groupBy("passage")
        .agg(sort_array(collect_set("item_id")).alias("items"))
        .withColumn("item_set", _list_digest("items"))
    )


def _shingle_passages(passages: pa.Array) -> Columns:
    """Return each passage's word count and shingle hashes.

    A passage shorter than ``SHINGLE_WORDS`` yields a single shorter shingle.
    """
    words = Words(passages, ALPHANUMERIC)
    shingle_counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 1)
    hashes = words.shingles(SHINGLE_WORDS)[
        arrays.concat_ranges(words.offsets[:-1], shingle_counts)
    ]
    return words.counts, to_list_array(hashes, shingle_counts)


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the shingle hashes.

    The filter is capped at 32 MB; overfilling it only raises the false positive rate.
    """
    n_cells = min(shingles.count() + 1, MAX_FILTER_CELLS)

    def compute_cell_masks(tokens: pa.Array) -> Columns:
        hashes = to_unsigned_hashes(tokens)
        return arrays.hash_to_bucket(hashes, n_cells), bloom.bit_masks(hashes)

    shingle_masks = annotate(
        shingles, compute_cell_masks, "cell long, mask long", ["token"]
    )
    cell_masks = (
        shingle_masks.groupBy("cell").agg(bit_or("mask").alias("mask")).toArrow()
    )
    cells = np.zeros(n_cells, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = to_unsigned_hashes(cell_masks["mask"])
    return shingles.sparkSession.sparkContext.broadcast(cells)


def _probe_bloom_filter(
    words: Words, cells: np.ndarray, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of shingles that pass the filter, in text order."""
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for width in widths:
        shingles = words.shingles(width)
        starts.append(
            np.flatnonzero(
                bloom.might_contain(cells, shingles) & (words.remaining() >= width)
            )
        )
        hashes.append(shingles[starts[-1]])
    order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[order], np.concatenate(hashes)[order]


def _count_occurrences(
    texts: DataFrame, bloom_filter: Broadcast, widths: list[int]
) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            _, hashes = _probe_bloom_filter(
                Words(batch["text"], ALPHANUMERIC), bloom_filter.value, widths
            )
            yield arrays.value_counts(hashes)

    partial_counts = corpus.map_batches(texts, count_shingles, "token long, count long")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _probes(
    texts: pa.Array, cells: np.ndarray, widths: list[int], window: int
) -> Columns:
    """Return word counts and candidate prefix shingles, with enough context to verify a window."""
    words = Words(texts, ALPHANUMERIC)
    positions, hashes = _probe_bloom_filter(words, cells, widths)
    row_ids = words.texts()[positions]
    first_word = np.maximum(positions - window + 1, words.offsets[row_ids])
    last_word = np.minimum(positions + window, words.offsets[row_ids + 1]) - 1
    spans = zip(words.starts[first_word], words.ends[last_word])
    contexts = pa.array([words.data[start:end] for start, end in spans], pa.binary())
    probes = pa.StructArray.from_arrays(
        [
            hashes.view(np.int64),
            positions - words.offsets[row_ids],
            positions - first_word,
            contexts.view(pa.string()),
        ],
        ["token", "at", "lead", "context"],
    )
    return words.counts, to_list_array(
        probes, np.bincount(row_ids, minlength=len(texts))
    )
