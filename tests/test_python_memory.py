"""Tests that the polygon dissolve helpers avoid allocating a Python object per node or vertex."""

import tracemalloc

import numpy as np
import pyarrow as pa

from walkshed.operators import components, dissolve


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_local_edge_merge_avoids_python_string_per_node():
    node_ids = pa.array([f"{n:080d}" for n in range(200_000)])
    edges = pa.table({"a": node_ids[:-2], "b": node_ids[2:]}).to_batches(10_000)

    batches, peak_bytes = measure_peak_memory(
        lambda: list(components._merge_locally(iter(edges), 0))
    )

    actual = pa.Table.from_batches(batches).sort_by("node")
    labels = actual["label"].to_pylist()
    assert actual["node"].to_pylist() == node_ids.to_pylist()
    assert [int(label) % 2 for label in labels[:2]] == [0, 1] and labels == labels[
        :2
    ] * 100_000
    assert peak_bytes < 80 * len(node_ids)


def test_ring_assembly_avoids_python_list_per_vertex():
    indices = np.arange(1000)
    edge_ids = pa.array(indices.astype(str))
    columns = [
        indices * 1.0,
        indices**2 * 1.0,
        edge_ids,
        edge_ids.take(np.roll(indices, -1)),
    ]
    walk = pa.StructArray.from_arrays(columns, ["x1", "y1", "edge", "next"])
    walks = pa.ListArray.from_arrays(
        np.arange(201) * 1000, pa.concat_arrays([walk] * 200)
    )

    rings, peak_bytes = measure_peak_memory(lambda: dissolve._walks_to_rings(walks))

    assert rings.to_pylist() == [[[[n, n**2] for n in [*range(1000), 0]]]] * 200
    assert peak_bytes < 50 * 200_000
