"""Near-duplicate detection by an exact Jaccard self-join with multiple prefix filters.

Based on Rong et al. ("Efficient and scalable processing of string similarity join", 2013).
Candidate pairs are sets that share a prefix shingle under rarest-first ordering. A candidate must
also share a prefix shingle under every other global ordering before the full sets are compared.

This module counts shingles, computes signatures and collapses identical sets into one node;
``set_join`` finds the links between nodes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from walkshed.llm import arrays, corpus
from walkshed.llm.corpus import Columns, annotate, split_batches, text_digest
from walkshed.llm.set_join import KEY_BYTES, SimilaritySelfJoin, with_component
from walkshed.llm.shingle_sets import SIGNATURE_SCHEMA, Resemblance
from walkshed.operators.frames import join_lookup, broadcast_if_small
from walkshed.sources.scratch import materialize_with_cleanup, materialize

# Maximum number of 65,536-cell slices in the shingle count table: 16 MB after log quantisation.
MAX_COUNT_SLICES = 256
_SLICE_CELLS = 1 << 16
_TEXT_BYTES_PER_CELL = 48


def near_duplicates(
    docs: DataFrame,
    rule: Resemblance = Resemblance(),
    count_links: bool = False,
    block: int = 256,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Texts are split on ASCII whitespace, with A to Z lowercased. A null or blank text has no shingles
    and matches nothing, not even its exact duplicates; a text shorter than the shingle size forms a
    single shingle. Duplicate rows get the same result, and rows that share an id are each matched on
    their own text. Rows with a null id match normally but never supply the component id. Long texts
    are not truncated, empty input produces empty output, and existing output columns are overwritten.

    ``count_links`` adds ``n_links``, the number of other rows that each row matches. This takes time
    quadratic in the size of a near-duplicate group, which computing only components usually avoids.
    ``block`` is the number of similar sets shuffled together and does not affect the result.
    """
    joined_df = corpus.join_on_text_digest(
        docs, _build_duplicate_groups(docs, rule, count_links, block).drop("keeper")
    )
    return joined_df.withColumn(
        "component_id", expr("IF(n_shingles = 0, doc_id, component_id)")
    )


def deduplicate_near_duplicates(
    docs: DataFrame, rule: Resemblance = Resemblance(), block: int = 256
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``near_duplicates``.

    Rows with the same id and text collapse to one. Each blank document forms its own group. All
    columns are preserved, and empty input produces empty output.
    """
    key_col = corpus.unique_column_name(docs, "_row")
    keep_col = corpus.unique_column_name(docs, "_chosen")
    canonical_df = _build_duplicate_groups(docs, rule, False, block).filter(
        "keeper AND n_shingles > 0"
    )
    canonical_df = canonical_df.select(
        concat_ws(":", F.hex("digest"), "component_id").alias(key_col)
    )
    nullable_digest = when(col("text").isNotNull(), F.hex(text_digest()))
    return (
        docs.withColumn(key_col, concat_ws(":", nullable_digest, "doc_id"))
        .dropDuplicates([key_col])
        .join(canonical_df.withColumn(keep_col, lit(True)), key_col, "left")
        .filter(rf"{keep_col} OR NOT coalesce(text, '') RLIKE '[^ \\x09-\\x0D]'")
        .drop(key_col, keep_col)
    )


def _build_duplicate_groups(
    docs: DataFrame, rule: Resemblance, count_links: bool, block: int
) -> DataFrame:
    """Return each text digest's shingle count, component id and whether it is the canonical text."""

    def build() -> DataFrame:
        members, sets = _group_identical_sets(
            _compute_signatures(docs.select("doc_id", "text"), rule)
        )
        join = SimilaritySelfJoin(sets, docs, rule, block)
        components = join.components_and_links() if count_links else join.components()
        members = with_component(members, components)
        canonical_doc = expr("min(struct(doc_id IS NULL, doc_id, digest)) AS first")
        distinct_texts = members.drop("row", "doc_id").distinct()
        return join_lookup(
            distinct_texts,
            members.groupBy("component").agg(canonical_doc),
            ["component"],
        ).selectExpr(
            "digest",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "digest = first.digest AS keeper",
            *["IF(size = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links"]
            * count_links,
        )

    with corpus.freeing_shuffles(docs.sparkSession):
        return materialize_with_cleanup(build)


def _compute_signatures(docs: DataFrame, rule: Resemblance) -> DataFrame:
    """Return each document's id, digest and signature, keyed by a unique ``row`` id."""
    docs = corpus.ensure_min_partitions(docs)
    log_freqs = corpus.SharedArray(
        docs.sparkSession, _shingle_log_frequencies(docs, rule)
    )
    return materialize(
        annotate(
            docs,
            lambda texts: rule.signatures(texts, log_freqs.in_task()),
            SIGNATURE_SCHEMA,
        )
        .withColumns({"digest": text_digest(), "row": monotonically_increasing_id()})
        .drop("text")
    )


def _group_identical_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their set's ``node`` id and ``copies`` count, and one signature per node."""
    members = signatures.select("row", "doc_id", "digest", "size", "set_key")
    nodes = members.groupBy("set_key").agg(
        expr("min(row) AS node"), expr("count(*) AS copies")
    )
    members = materialize(join_lookup(members, nodes, ["set_key"]).drop("set_key"))
    duplicates = members.filter("copies > 1").select("row", "node", "copies")
    sets = (
        signatures.join(
            broadcast_if_small(duplicates, duplicates.count() * KEY_BYTES),
            "row",
            "left",
        )
        .withColumns(
            {"node": coalesce("node", "row"), "copies": expr("coalesce(copies, 1)")}
        )
        .filter("node = row")
    )
    return members, sets


def _shingle_log_frequencies(texts: DataFrame, rule: Resemblance) -> np.ndarray:
    """Compute the log-scaled, corpus-wide shingle frequency of each hash bucket."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_slices = min(
        total_bytes // (_TEXT_BYTES_PER_CELL * _SLICE_CELLS) + 1, MAX_COUNT_SLICES
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_slices * _SLICE_CELLS, np.uint32)
        for batch in split_batches(batches):
            shingles = np.concatenate(rule.sets(batch["text"]))
            np.add.at(
                counts, arrays.hash_to_bucket(shingles, len(counts)), np.uint32(1)
            )
        for slice_id, cells in enumerate(counts.reshape(n_slices, -1)):
            if cells.any():
                yield [slice_id], [zstandard.compress(cells.tobytes(), 1)]

    def merge_and_quantise(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLICE_CELLS, np.int64)
        for compressed in itertools.chain.from_iterable(
            batch["cells"].to_pylist() for batch in batches
        ):
            counts += np.frombuffer(zstandard.decompress(compressed), np.uint32)
        quantised = np.minimum(10 * np.log2(1 + counts - counts.min()), 255).astype(
            np.uint8
        )
        yield pa.record_batch(
            {"slice": [key[0].as_py()], "cells": [quantised.tobytes()]}
        )

    schema = "slice long, cells binary"
    partial_counts = corpus.map_batches(texts.select("text"), count_shingles, schema)
    log_freqs = np.zeros((n_slices, _SLICE_CELLS), np.uint8)
    for row in (
        partial_counts.groupBy("slice")
        .applyInArrow(merge_and_quantise, schema)
        .collect()
    ):
        log_freqs[row.slice] = np.frombuffer(row.cells, np.uint8)
    return log_freqs.ravel()
