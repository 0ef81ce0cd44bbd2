"""Connected components of a graph of any size and diameter.

Each pass partitions the edges and contracts the connected nodes within each partition, leaving a
much smaller graph between the merged groups. Because every pass picks its representatives in a new
pseudo-random order, the graph shrinks by a constant factor even on long chains (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). When nearby nodes have similar ids,
two passes are usually enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from walkshed.operators.frames import core_count, register_module_by_value
from walkshed.sources.scratch import materialize

EDGES_PER_TASK = 500_000
# Graphs with at most this many edges are merged in a single task, avoiding further passes.
SMALL_GRAPH = 100_000
# Node ids stay in Arrow. Python strings are several times larger, so convert in small batches.
_NODE_BATCH_SIZE = 10_000

register_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given edges with string ids ``a`` and ``b``.

    Self-loops are ignored. Each component is identified by one of its node ids.
    """
    edges = materialize(edges.where("a != b").select("a", "b").distinct())
    parents_by_pass: list[DataFrame] = []
    while edge_count := edges.count():
        tasks_by_size = edge_count / EDGES_PER_TASK
        min_parallelism = (
            0 if parents_by_pass else min(core_count(edges), 5 * tasks_by_size)
        )
        num_tasks = (
            1
            if edge_count <= SMALL_GRAPH
            else math.ceil(max(tasks_by_size, min_parallelism, 2))
        )
        symmetric_edges = edges.union(edges.selectExpr("b AS a", "a AS b"))
        # Range partitioning on (a, b) co-locates a node's edges but splits high-degree nodes.
        partitioned = (
            symmetric_edges.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else edges.repartition(1)
        )
        merge_partition = partial(_merge_locally, seed=len(parents_by_pass))
        local_labels = partitioned.mapInArrow(
            merge_partition, "node string, label string"
        )
        # A node has at most one label per task, so this window is small.
        labels = materialize(
            local_labels.selectExpr(
                "*", "min(label) OVER (PARTITION BY node) AS parent"
            )
        )
        parents_by_pass.append(labels.select("node", "parent").distinct())
        if num_tasks == 1:
            break
        edges = (
            labels.where("label != parent")
            .selectExpr("label AS a", "parent AS b")
            .distinct()
        )

    components = edges.selectExpr("a AS node", "b AS component").where("false")
    for parents in reversed(parents_by_pass):
        parent_components = components.withColumnRenamed("node", "parent")
        components = parents.join(parent_components, "parent", "left").select(
            "node", coalesce("component", "parent").alias("component")
        )
    return components


def _merge_locally(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the minimum-hash node of its local component."""
    nodes, edges = _encode_edges(batches)
    if not len(nodes):
        return
    chunks = [
        slice(start, start + _NODE_BATCH_SIZE)
        for start in range(0, len(nodes), _NODE_BATCH_SIZE)
    ]
    id_chunks = (nodes[chunk].to_numpy(zero_copy_only=False) for chunk in chunks)
    hashes = [
        pd.util.hash_array(chunk, hash_key=f"{seed:016d}", categorize=False)
        for chunk in id_chunks
    ]
    hash_order = np.argsort(np.concatenate(hashes))
    edges = np.argsort(hash_order).astype(np.int32)[edges]

    root = np.arange(len(nodes), dtype=np.int32)
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    for chunk in chunks:
        columns = [nodes.take(hash_order[chunk]), nodes.take(hash_order[root[chunk]])]
        yield pa.record_batch(columns, ["node", "label"])


def _encode_edges(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct node ids and the edges as pairs of node indices.

    Each batch is dictionary-encoded, so it stores each id only once.
    """
    encoded = [
        pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        for batch in batches
    ]
    if not encoded:
        return pa.array([], pa.string()), np.zeros((0, 2), np.int32)
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    edges = [endpoints.indices.to_numpy().reshape(2, -1).T for endpoints in encoded]
    return encoded[0].dictionary, np.concatenate(edges)
