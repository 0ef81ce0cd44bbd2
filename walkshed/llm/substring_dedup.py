"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a substring of the given length within one document.

1. Each shard builds suffix arrays over its text. Adjacent suffixes with a long common prefix
   identify duplicate windows within the shard; only one representative of each is passed on.
2. Each window selects an *anchor* (minimizer), its short substring with the lowest hash. Identical
   windows select identical anchors, and about 85 consecutive windows share one, so the suffixes at
   the anchors can represent the whole array. Anchors that occur once in the corpus are dropped.
3. The remaining suffixes, still sorted and with their preceding bytes, are shuffled into buckets by
   anchor. Each bucket merges its sorted runs by binary search and compares the windows byte by
   byte. This avoids an all-pairs comparison of shards.
4. A hot anchor would skew its bucket, so its windows are instead counted individually by SHA-256,
   which benefits from Spark's partial aggregation.
5. The duplicate spans are sent back to the shards, which remove them from their documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from walkshed.llm import arrays
from walkshed.llm.corpus import Columns, to_list_array, freeing_shuffles, map_groups
from walkshed.llm.packing import (
    SHARD_BYTES,
    pack_shards,
    unpack_with_columns,
    unpack_shard,
)
from walkshed.llm.suffix_array import (
    build_lcp_array,
    match_lengths,
    argsort_runs,
    build_suffix_array,
)
from walkshed.llm.words import flatten_texts
from walkshed.operators.frames import join_lookup, core_count, union_all
from walkshed.sources.scratch import materialize_with_cleanup, materialize

ANCHOR_BYTES = 32
# Limit the windows per suffix array to keep its working set in the CPU cache.
WINDOWS_PER_ARRAY = 120_000
ANCHORS_PER_BUCKET = 10_000
_OFFSET_BITS = 12
_SPANS_TYPE = "array<struct<start:long,end:long>>"
# Ranges of window starts. A window is a duplicate if its ranges have a positive total weight.
_REPEAT_SPAN_SCHEMA = "shard long, start long, end long, weight int"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Adds ``n_bytes`` (the text's UTF-8 length), ``spans`` (maximal removed byte ranges, ``start``
    inclusive and ``end`` exclusive) and ``kept`` (the remaining bytes). All occurrences are removed,
    including overlapping ones and those in the same document; matches never cross documents. With
    ``whole_characters``, spans expand to character boundaries so that ``kept`` is valid UTF-8. Long
    texts are processed in full, and empty input returns an empty result.

    Nothing is removed from null, empty or short texts. Duplicate rows count as occurrences, so all
    their text is removed if it is long enough. Ids are not read, and other columns pass through
    unless they share a name with an output. ``shard_bytes`` and ``crowd``, the occurrence count
    above which an anchor is treated as a hot key, only affect how the work is partitioned.
    """
    if not 2 <= length <= 2**_OFFSET_BITS:
        raise ValueError(f"The length must lie between 2 and {2**_OFFSET_BITS}.")
    index_schema = (
        f"fingerprints array<long>, places array<long>, repeats {_SPANS_TYPE}"
    )
    with freeing_shuffles(docs.sparkSession):
        shards = pack_shards(
            docs, partial(_index_shard, length=length), index_schema, shard_bytes
        )
        global_repeats = materialize_with_cleanup(
            lambda: _find_repeats_across_arrays(shards, length, crowd)
        )
    local_repeats = shards.selectExpr("shard", "inline(repeats)", "1 AS weight")
    return unpack_with_columns(
        shards,
        global_repeats.unionByName(local_repeats),
        partial(_remove_repeat_spans, length=length, whole_characters=whole_characters),
        f"n_bytes long, spans {_SPANS_TYPE}, kept binary",
        docs.schema,
    )


def _find_repeats_across_arrays(
    shards: DataFrame, length: int, crowd: int
) -> DataFrame:
    anchors = shards.selectExpr(
        "shard", "places", "posexplode(fingerprints) AS (rank, mark)"
    )
    anchors = anchors.selectExpr("shard", "rank", "mark", "places[rank] AS place")
    repeated_hashes = anchors.groupBy("mark").count().filter("count > 1")
    shared = materialize(
        join_lookup(anchors, repeated_hashes.hint("merge"), ["mark"], "inner")
    )
    regular_anchors = shared.filter(f"count <= {crowd}")
    hot_anchors = shared.filter(f"count > {crowd}")
    n_total, n_regular = shared.selectExpr(
        "count(*)", f"count_if(count <= {crowd})"
    ).first()

    texts = shards.select("shard", "rows")
    n_buckets = max(
        n_regular // ANCHORS_PER_BUCKET,
        min(n_regular // 500 + 1, 64 * core_count(shards)),
    )
    bucketed = regular_anchors.selectExpr(
        "shard", "rank", "place", f"pmod(mark, {n_buckets}) AS bucket"
    )
    runs = map_groups(
        "shard",
        partial(_build_sorted_runs, length=length),
        "bucket long, run binary",
        texts,
        bucketed,
    )
    span_dfs = [
        map_groups(
            "bucket",
            partial(_merge_bucket_runs, length=length),
            _REPEAT_SPAN_SCHEMA,
            runs,
        )
    ]
    if n_total > n_regular:
        span_dfs += _find_hot_anchor_repeats(texts, hot_anchors, length)
    return union_all(span_dfs)


def _find_hot_anchor_repeats(
    texts: DataFrame, hot_anchors: DataFrame, length: int
) -> list[DataFrame]:
    """Mark all hot-anchor windows as duplicates, then cancel the unique ones with weight -1."""
    mask = 2**_OFFSET_BITS - 1
    anchor = f"shiftright(place, {2 * _OFFSET_BITS})"
    candidates = hot_anchors.selectExpr(
        "shard",
        f"{anchor} - (place & {mask}) AS start",
        f"{anchor} - (shiftright(place, {_OFFSET_BITS}) & {mask}) + 1 AS end",
    )
    schema = "shard long, start long, end long, passage binary"
    passages = map_groups(
        "shard", partial(_extract_passages, length=length), schema, texts, candidates
    )
    unique_windows = (
        passages.selectExpr("*", "explode(sequence(start, end - 1)) AS at")
        .groupBy(
            expr(f"unhex(sha2(substring(passage, int(at - start + 1), {length}), 256))")
        )
        .agg(
            count("*").alias("n"),
            F.min("shard").alias("shard"),
            F.min("at").alias("start"),
        )
        .filter("n = 1")
    )
    return [
        candidates.selectExpr("*", "1 AS weight"),
        unique_windows.selectExpr("shard", "start", "start + 1 AS end", "-1 AS weight"),
    ]


def _index_shard(texts: pa.Array, length: int) -> Columns:
    """Return a shard's anchors in suffix array order, and the duplicate spans within each array."""
    data, offsets = flatten_texts(texts)
    text = np.frombuffer(data, np.uint8)
    sizes = np.diff(offsets)
    n_windows = np.maximum(sizes - length + 1, 0)
    is_window_start = np.repeat(
        np.tile([True, False], len(sizes)), np.c_[n_windows, sizes - n_windows].ravel()
    )
    is_repeat = np.zeros(len(text), bool)
    fingerprints = [np.empty(0, np.uint64)]
    packed_positions = [np.empty(0, np.int64)]

    for base in range(0, len(text) - length + 1, WINDOWS_PER_ARRAY):
        block = text[base : base + WINDOWS_PER_ARRAY + length - 1]
        suffix_array = build_suffix_array(block, length)
        group_ids = np.cumsum(build_lcp_array(block, suffix_array, length) < length)
        valid_ranks = np.flatnonzero(
            is_window_start[base:][suffix_array] & (suffix_array < WINDOWS_PER_ARRAY)
        )
        starts = suffix_array[valid_ranks]
        is_group_start = arrays.run_start_mask(group_ids[valid_ranks])
        is_repeat[base + starts[arrays.repeated_run_mask(is_group_start)]] = True

        is_representative = np.zeros(len(block) - length + 1, bool)
        is_representative[starts] = is_group_start
        hashes, window_anchors = _choose_anchors(block, length)
        window_anchors[~is_representative] = -1
        run_bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(window_anchors)), len(window_anchors)
        )
        has_anchor = window_anchors[run_bounds[:-1]] >= 0
        first = run_bounds[:-1][has_anchor]
        last = run_bounds[1:][has_anchor] - 1
        anchors = window_anchors[first]
        rank = np.empty(len(block), np.int32)
        rank[suffix_array] = np.arange(len(block), dtype=np.int32)
        suffix_order = np.argsort(rank[anchors])
        fingerprints.append(hashes[anchors][suffix_order])
        packed_positions.append(
            _pack_anchor_position(base + anchors, anchors - last, anchors - first)[
                suffix_order
            ]
        )

    columns = (
        np.concatenate(fingerprints),
        np.concatenate(packed_positions),
        _to_span_array(*arrays.find_true_runs(is_repeat)),
    )
    return [to_list_array(values, np.array([len(values)])) for values in columns]


def _choose_anchors(block: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position and each window's leftmost minimizer position."""
    hashes, width = block.astype(np.uint64), 1
    while 2 * width <= min(ANCHOR_BYTES, length // 2):
        hashes = (
            hashes[:-width] * np.uint64(pow(int(arrays.GOLDEN_GAMMA), width, 2**64))
            + hashes[width:]
        )
        width *= 2
    hashes = arrays.mix64(hashes)
    rolling_min = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_covered, n_positions = 1, length - width + 1
    while n_covered < n_positions:
        step = min(n_covered, n_positions - n_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered += step
    return hashes, (rolling_min & 0xFFFFFFFF).view(np.int64)


def _pack_anchor_position(
    anchor: np.ndarray, min_offset: np.ndarray, max_offset: np.ndarray
) -> np.ndarray:
    """Bit-pack an anchor's position with its offsets within its last and first windows."""
    return (anchor << _OFFSET_BITS | min_offset) << _OFFSET_BITS | max_offset


def _unpack_anchor_positions(
    packed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = 2**_OFFSET_BITS - 1
    return packed >> 2 * _OFFSET_BITS, packed >> _OFFSET_BITS & mask, packed & mask


def _anchor_record_dtype(length: int) -> np.dtype:
    """Return the dtype of a shuffled anchor record. ``lead`` is the preceding bytes, reversed."""
    bytes_type = f"S{length}"
    return np.dtype(
        [
            ("suffix", bytes_type),
            ("lead", bytes_type),
            ("shard", "<i8"),
            ("place", "<i8"),
        ]
    )


def _build_sorted_runs(shard: pa.Table, wanted: pa.Table, length: int) -> Columns:
    """Build one compressed, suffix-sorted run per bucket from the shard's ``wanted`` anchors."""
    data, _ = flatten_texts(unpack_shard(shard)["text"])
    padded = np.frombuffer(bytes(length) + data + bytes(length), np.uint8)
    windows = sliding_window_view(padded, length)
    wanted = wanted.sort_by("rank")
    records = np.empty(wanted.num_rows, _anchor_record_dtype(length))
    records["shard"], records["place"] = (
        shard["shard"][0].as_py(),
        wanted["place"].to_numpy(),
    )
    anchors, _, max_offsets = _unpack_anchor_positions(records["place"])
    leads = windows[anchors, ::-1] * (np.arange(length) < max_offsets[:, None])
    records["lead"] = np.ascontiguousarray(leads).view(f"S{length}").ravel()
    records["suffix"] = windows[anchors + length].view(f"S{length}").ravel()

    buckets, order = wanted["bucket"].to_numpy(), argsort_runs(records["suffix"])
    order = order[np.argsort(buckets[order], kind="stable")]
    run_starts = np.flatnonzero(arrays.run_start_mask(buckets[order]))
    compress = zstandard.ZstdCompressor(level=1).compress
    runs = [compress(records[run].tobytes()) for run in np.split(order, run_starts)[1:]]
    return buckets[order[run_starts]], runs


def _merge_bucket_runs(runs: pa.Table, length: int) -> Columns:
    """Merge one bucket's sorted runs and return the windows shared by two or more anchors.

    The windows starting ``offset`` bytes before two anchors are equal if the ``lead`` fields share
    their first ``offset`` bytes and the suffixes share their first ``length - offset`` bytes.
    """
    data = b"".join(map(zstandard.decompress, runs["run"].to_pylist()))
    records = np.frombuffer(data, _anchor_record_dtype(length))
    records = records[argsort_runs(records["suffix"])]
    lead_order = np.argsort(records["lead"])
    lead_rank = np.argsort(lead_order)
    suffix_lcp = _adjacent_lcp_lengths(records["suffix"])
    lead_lcp = _adjacent_lcp_lengths(records["lead"][lead_order])

    anchors, min_offsets, max_offsets = _unpack_anchor_positions(records["place"])
    is_repeat = np.zeros((len(records), length + 1), bool)
    for offset in range(max_offsets.max() + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        suffix_groups = np.cumsum(suffix_lcp < length - offset)
        lead_groups = np.cumsum(lead_lcp < offset)
        window_keys = suffix_groups[rows] << 32 | lead_groups[lead_rank[rows]]
        is_repeat[rows, length - offset] = arrays.duplicate_mask(window_keys)
    starts, ends = arrays.find_true_runs(is_repeat.ravel())
    rows = starts // (length + 1)
    shift = anchors[rows] - length - rows * (length + 1)
    return (
        records["shard"][rows],
        starts + shift,
        ends + shift,
        np.ones(len(rows), np.int32),
    )


def _adjacent_lcp_lengths(strings: np.ndarray) -> np.ndarray:
    starts = np.arange(len(strings)) * strings.itemsize
    return np.append(
        0, match_lengths(strings.tobytes(), starts[1:], starts[:-1], strings.itemsize)
    )


def _extract_passages(shard: pa.Table, wanted: pa.Table, length: int) -> Columns:
    data, _ = flatten_texts(unpack_shard(shard)["text"])
    starts = wanted["start"].to_numpy()
    ends = wanted["end"].to_numpy()
    passages = [data[start : end + length - 1] for start, end in zip(starts, ends)]
    return wanted["shard"], starts, ends, passages


def _remove_repeat_spans(
    texts: pa.Array, verdicts: pa.Table, length: int, whole_characters: bool
) -> Columns:
    data, offsets = flatten_texts(texts)
    text = np.frombuffer(data + b"\0", np.uint8)
    deltas = np.zeros(len(text), np.int32)
    np.add.at(deltas, verdicts["start"].to_numpy(), verdicts["weight"].to_numpy())
    np.subtract.at(deltas, verdicts["end"].to_numpy(), verdicts["weight"].to_numpy())
    starts, ends = arrays.find_true_runs(np.cumsum(deltas, out=deltas) > 0)
    ends += length - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    # A UTF-8 character has up to three continuation bytes, each of the form 10xxxxxx.
    for _ in range(3 if whole_characters else 0):
        starts -= (text[starts] >> 6 == 2) & (starts > offsets[rows])
        ends += (text[ends] >> 6 == 2) & (ends < offsets[rows + 1])

    is_new_span = arrays.run_start_mask(rows)
    is_new_span[1:] |= starts[1:] > ends[:-1]
    starts, ends, rows = (
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
        rows[is_new_span],
    )
    n_spans = np.bincount(rows, minlength=len(texts))
    sizes = np.diff(offsets)
    output_offsets = arrays.offsets_of(
        sizes - arrays.sums(ends - starts, arrays.offsets_of(n_spans))
    )
    output = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
    spans = _to_span_array(starts - offsets[rows], ends - offsets[rows])
    return (
        sizes,
        to_list_array(spans, n_spans),
        [output[a:b] for a, b in zip(output_offsets, output_offsets[1:])],
    )


def _to_span_array(starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([starts, ends], ["start", "end"])
