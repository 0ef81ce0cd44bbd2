"""Exact hard negative mining for contrastive training, pruned by the angular triangle inequality.

A useful negative scores nearly as high against its anchor as a true positive, but not so high that
it is likely a mislabelled positive. Each positive therefore defines a score window, and its
negatives are the top-scoring rows in that window with a different label.

Each row is materialized once with its norm and its ``angles`` to a few reference directions.
Anchors and candidates are then hash-partitioned by id into blocks of bounded size, and each pair of
blocks runs one ``window_search``. Frequent labels and duplicate vectors cannot cause skew, and only
the directions are broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from walkshed.llm import angles, corpus
from walkshed.llm.corpus import Columns
from walkshed.llm.embeddings import to_matrix, quantise_embeddings
from walkshed.llm.window_search import VectorBlock, top_k_in_windows
from walkshed.llm.words import flatten_texts
from walkshed.operators.frames import core_count, get_top_n_per_key
from walkshed.sources.scratch import materialize_with_cleanup, materialize

BLOCK_BYTES = 32 << 20
_BYTES_PER_HIT = 32
_HITS_SCHEMA = "anchor_id long, window int, id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative scores between ``low_percent`` and ``high_percent`` of its positive's score.
    Components are quantised to the integers ``floor(scale * x)``. The reference directions are
    fitted on at most ``sample_rows`` rows and capture the fraction ``coverage`` of that sample;
    these two settings affect only performance, never the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    sample_rows: int = 2048
    coverage: float = 0.9

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("There must be at least one positive and one negative.")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("The window must lie between 0 and 100 percent.")


DEFAULT_MINING_CONFIG = MiningConfig()


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, mining: MiningConfig = DEFAULT_MINING_CONFIG
) -> DataFrame:
    """Mine training triples from rows with an integer ``vec_id``, an ``embedding`` and a ``label``.

    The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based per positive),
    ``negative_id``, ``positive_score`` and ``negative_score``. A score is the integer inner product
    with the anchor. Rows are ranked by descending score, with ties broken by the smaller id.
    Positives are the top-ranked other rows with the anchor's label. A positive with an empty window
    produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the first by label and vector. Short and empty vectors are
    zero-padded. Other columns are read only by ``is_anchor``, and empty input produces no triples.
    Raises ``ValueError`` if scores could overflow 64 bits.
    """
    quantised_df = quantise_embeddings(
        rows.select("vec_id", "label", "embedding", is_anchor), mining.scale
    )
    valid_df = quantised_df.toDF("id", "label", "vector", "is_anchor").dropna(
        subset=["id", "label"]
    )
    deduped_df = get_top_n_per_key(
        valid_df, ["id"], ["label", "vector", desc("is_anchor")], 1, "place"
    )
    with corpus.freeing_shuffles(rows.sparkSession):
        return materialize_with_cleanup(
            lambda: _build_triples(
                _EmbeddingIndex.of(deduped_df.drop("place"), mining), mining
            )
        )


def _build_triples(index: _EmbeddingIndex, mining: MiningConfig) -> DataFrame:
    anchors = index.rows.filter("is_anchor")
    unbounded_window = {"lows": lit([-(2**62)]), "highs": lit([2**62])}
    positives = materialize(
        index.search(
            anchors.withColumns(unbounded_window), 1, True, mining.positives
        ).selectExpr(
            "anchor_id",
            "int(rank - 1) AS window",
            "id AS positive_id",
            "score AS positive_score",
        )
    )

    def build_bounds(rounding: str, percent: int) -> Column:
        bound_expr = (
            f"bigint({rounding}(CAST(score AS decimal(19)) * {int(percent)} * 0.01))"
        )
        scores_desc_expr = "sort_array(collect_list(positive_score), false)"
        return expr(f"transform({scores_desc_expr}, score -> {bound_expr})")

    windows = positives.groupBy(col("anchor_id").alias("id")).agg(
        build_bounds("ceil", mining.low_percent).alias("lows"),
        build_bounds("floor", mining.high_percent).alias("highs"),
    )
    negatives = index.search(
        anchors.join(windows, "id"), mining.positives, False, mining.negatives
    )
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "int(rank) AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _EmbeddingIndex:
    """Materialized embedding rows with precomputed ``norm`` and ``angles`` columns."""

    rows: DataFrame
    n_rows: int
    n_anchors: int
    width: int

    @classmethod
    def of(cls, rows: DataFrame, mining: MiningConfig) -> _EmbeddingIndex:
        rows = materialize(rows.withColumn("id", col("id").cast("long")))
        n_rows, n_anchors, width = rows.selectExpr(
            "count(*)", "count_if(is_anchor)", "greatest(max(size(vector)), 1)"
        ).first()
        sample = (
            rows.orderBy(xxhash64("id"))
            .limit(mining.sample_rows)
            .select("vector")
            .toArrow()
        )
        directions = angles.reference_directions(
            to_matrix(sample[0], width), mining.coverage
        )

        def compute_norms_and_angles(vectors: pa.Array) -> Columns:
            matrix = to_matrix(vectors, width)
            encoded_angles = angles.encode_angles(matrix, directions)
            return np.linalg.norm(matrix, axis=1), [
                row.tobytes() for row in encoded_angles
            ]

        rows = materialize(
            corpus.annotate(
                rows, compute_norms_and_angles, "norm double, angles binary", ["vector"]
            )
        )
        if not rows.filter(f"norm >= {2**31}").isEmpty():
            raise ValueError(
                "The vectors are too large for 64-bit scores; use a smaller scale."
            )
        return cls(rows, n_rows, n_anchors, width)

    def search(
        self, anchors: DataFrame, max_windows: int, same_label: bool, count: int
    ) -> DataFrame:
        """Rank the top ``count`` rows in each score window given by an anchor's ``lows`` and ``highs``."""
        row_bytes = 8 * self.width + _BYTES_PER_HIT
        anchor_bytes = row_bytes + _BYTES_PER_HIT * max_windows * count
        n_anchor_blocks = max(math.ceil(self.n_anchors * anchor_bytes / BLOCK_BYTES), 1)
        n_row_blocks = math.ceil(
            max(
                self.n_rows * row_bytes / BLOCK_BYTES,
                core_count(anchors) / n_anchor_blocks,
            )
        )

        def partition_by_tile(
            df: DataFrame, n_blocks: int, n_replicas: int, tile_expr: str
        ) -> DataFrame:
            tiled_df = df.selectExpr(
                "*",
                f"pmod(xxhash64(id), {n_blocks}) own",
                f"explode(sequence(0, {n_replicas - 1})) other",
            ).selectExpr(*df.columns, f"int({tile_expr}) AS tile")
            return tiled_df.repartitionById(n_anchor_blocks * n_row_blocks, "tile")

        search = partial(
            _search_tile, width=self.width, same_label=same_label, count=count
        )
        hits = corpus.map_groups(
            "tile",
            search,
            _HITS_SCHEMA,
            partition_by_tile(
                anchors, n_anchor_blocks, n_row_blocks, f"own * {n_row_blocks} + other"
            ),
            partition_by_tile(
                self.rows,
                n_row_blocks,
                n_anchor_blocks,
                f"other * {n_row_blocks} + own",
            ),
        )
        return get_top_n_per_key(
            hits, ["anchor_id", "window"], [desc("score"), "id"], count, "rank"
        )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, width: int, same_label: bool, count: int
) -> Columns:
    if not (anchors.num_rows and rows.num_rows):
        return [[]] * 4
    rows = rows.sort_by("id")
    labels = pa.concat_arrays([*anchors["label"].chunks, *rows["label"].chunks])
    label_codes = np.split(
        labels.dictionary_encode().indices.to_numpy(), [anchors.num_rows]
    )
    queries = _block(anchors, label_codes[0], width)
    candidates = _block(rows, label_codes[1], width)

    window_counts = anchors["lows"].combine_chunks().value_lengths().to_numpy()
    lows, highs = (
        to_matrix(anchors[column], window_counts.max(), np.int64)
        for column in ("lows", "highs")
    )
    highs[np.arange(window_counts.max()) >= window_counts[:, None]] = -1
    windows, candidate_idx, scores = top_k_in_windows(
        queries, lows, highs, candidates, same_label, count
    )
    anchor_idx, window_idx = np.divmod(windows, window_counts.max())
    return queries.ids[anchor_idx], window_idx, candidates.ids[candidate_idx], scores


def _block(rows: pa.Table, labels: np.ndarray, width: int) -> VectorBlock:
    encoded_angles = np.frombuffer(
        flatten_texts(rows["angles"])[0], angles.ANGLE_TYPE
    ).reshape(len(rows), -1)
    return VectorBlock(
        rows["id"].to_numpy(),
        labels,
        to_matrix(rows["vector"], width, np.int64),
        angles.decode_angles(encoded_angles, rows["norm"].to_numpy()),
    )
