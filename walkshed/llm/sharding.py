"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Documents start in pseudo-random shards. Identical texts are grouped into one weighted node, which
moves to the shard holding most of them, subject to that shard's quota. Additional links then refine
the assignment to co-locate connected nodes. Small unlinked documents never affect the edge cut, so
they are assigned last to balance the shard sizes.

Only DataFrame operations are used; no Python runs on the executors.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, struct

from walkshed.llm.corpus import freeing_shuffles, text_digest
from walkshed.llm.label_propagation import LabelPropagation
from walkshed.operators.frames import join_lookup, union_all
from walkshed.operators.ordered import with_running_total, with_rank
from walkshed.sources.scratch import materialize_with_cleanup, materialize

# Fractions of shard capacity: the size above which an unlinked document must be assigned early, and
# the target size of each split of a group too large for one shard.
_HEAVY, _PIECE = 1 / 64, 0.9


def assign_balanced_shards(
    docs: DataFrame,
    shards: int = 8,
    links: DataFrame | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return a per-document manifest of the ``keep`` columns, ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one; null text counts as empty. ``slot`` is the
    zero-based row number within a shard. Total shard sizes differ by at most a few documents.
    Identical texts are co-located unless no shard has room for them. ``links`` may supply more
    ``doc_id`` pairs as columns ``a`` and ``b``; pairs with a null or unknown id are ignored.

    Ties between shards are broken by a hash of the text, so the assignment is independent of row
    order. Duplicate rows each get a slot, and a ``keep`` column with the same name as an output is
    overwritten. Long texts are never split, and empty input returns an empty manifest.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    keep = [name for name in keep if name.lower() not in ("size", "shard", "slot")]
    metadata = docs.select(
        struct(lit(0).alias("size"), *keep).alias("kept"),
        "doc_id",
        text_digest().alias("digest"),
        expr("coalesce(octet_length(text), 0) + 1L AS size"),
    ).selectExpr("*", "xxhash64(doc_id, digest) AS draw")
    with freeing_shuffles(docs.sparkSession):
        assigned = materialize_with_cleanup(
            lambda: _assign_shard_slots(materialize(metadata), links, shards)
        )
    return assigned.select(
        *(col("kept")[name].alias(name) for name in keep), "size", "shard", "slot"
    )


def _assign_shard_slots(
    docs: DataFrame, links: DataFrame | None, shards: int
) -> DataFrame:
    capacity = (docs.agg(F.sum("size")).first()[0] or 1) / shards
    docs = materialize(_with_node_ids(docs, capacity))
    edges = None if links is None else materialize(_build_edges(docs, links))
    propagation = LabelPropagation(shards, capacity, edges)

    nodes = _build_nodes(docs, shards).withColumn(
        "travels", expr(f"weight > {_HEAVY * capacity!r}D")
    )
    if edges is not None:
        linked = edges.selectExpr("node", "true AS is_linked").distinct()
        nodes = nodes.join(linked, "node", "left")
        nodes = nodes.withColumn("travels", expr("travels OR is_linked")).drop(
            "is_linked"
        )
    nodes = propagation.gather(nodes.filter("members > 1 OR travels").drop("travels"))
    if edges is not None:
        nodes = propagation.refine(nodes)

    partly_assigned = join_lookup(
        docs.drop("doc_id"), nodes.select("node", "shard"), ["node"]
    )
    ranked = with_rank(
        _assign_remaining_rows(partly_assigned, shards),
        ["shard"],
        ["digest", "draw", "row"],
        "slot",
    )
    return ranked.selectExpr("kept", "size", "shard", "slot - 1 AS slot")


def _with_node_ids(docs: DataFrame, capacity: float) -> DataFrame:
    """Add a ``row`` id and a ``node`` id shared by identical texts, salting oversized groups."""
    oversized = (
        docs.groupBy("digest")
        .agg(F.sum("size").alias("bytes"))
        .filter(col("bytes") > capacity)
    )
    salt = f"pmod(xxhash64(draw), ceil(bytes / {_PIECE * capacity!r}D))"
    return join_lookup(docs, oversized, ["digest"]).selectExpr(
        *docs.columns,
        f"xxhash64(digest, {salt}) AS node",
        "monotonically_increasing_id() AS row",
    )


def _build_nodes(docs: DataFrame, shards: int) -> DataFrame:
    """Aggregate documents into weighted nodes; ``pulls`` maps initial shards to member counts."""
    return (
        docs.groupBy("node", expr(f"int(pmod(draw, {shards})) AS start"))
        .agg(F.sum("size").alias("weight"), F.count("*").alias("members"))
        .groupBy("node")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum("members").alias("members"),
            expr("map_from_entries(collect_list(struct(start, members))) AS pulls"),
        )
        .withColumn("shard", lit(None).cast("int"))
    )


def _build_edges(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Build node edges in both directions, weighted by the number of distinct document links."""
    node_lookup = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("node"))
    pairs = (
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, node_lookup.toDF(side, f"node_{side}"), [side], "inner"
        )
    return (
        pairs.filter("node_a != node_b")
        .selectExpr("stack(2, node_a, node_b, node_b, node_a) AS (node, neighbour)")
        .groupBy("node", "neighbour")
        .agg(F.count("*").alias("strength"))
    )


def _assign_remaining_rows(docs: DataFrame, shards: int) -> DataFrame:
    """Distribute unassigned rows across the least-loaded shards.

    Rows are assigned by size class, largest first, to keep the final imbalance small.
    """
    sort_cols = ["digest", "draw", "row"]
    columns = docs.columns
    docs = materialize(docs).withColumn("magnitude", expr("floor(log(4, size))"))
    loads, unassigned_sizes = [0] * shards, {}
    for shard, magnitude, size in (
        docs.groupBy("shard", "magnitude").sum("size").collect()
    ):
        if shard is None:
            unassigned_sizes[magnitude] = size
        else:
            loads[shard] += size

    unassigned = materialize(
        with_running_total(
            docs.filter("shard IS NULL"), ["magnitude"], sort_cols, "size"
        )
    )
    assigned_dfs = [docs.filter("shard IS NOT NULL")]
    for magnitude, batch_bytes in sorted(unassigned_sizes.items(), reverse=True):
        batch = unassigned.filter(col("magnitude") == magnitude)
        assigned_dfs.append(
            batch.withColumn(
                "shard", _shard_by_quota(_compute_shard_quotas(loads, batch_bytes))
            )
        )
        for shard, size in assigned_dfs[-1].groupBy("shard").sum("size").collect():
            loads[shard] += size
    return union_all(df.select(columns) for df in assigned_dfs)


def _compute_shard_quotas(loads: list[int], batch_bytes: int) -> list[float]:
    """Split ``batch_bytes`` into quotas that equalise the least-loaded shards (water filling)."""
    totals = itertools.accumulate(sorted(loads))
    target_load = min(
        (total + batch_bytes) / count for count, total in enumerate(totals, 1)
    )
    return [max(target_load - load, 0.0) for load in loads]


def _shard_by_quota(quotas: list[float]) -> Column:
    """Return the shard whose quota range contains the row's midpoint in the running total."""
    midpoint = expr("running_total - size / 2")
    crossed_bounds = F.filter(
        lit(list(itertools.accumulate(quotas))), lambda bound: bound <= midpoint
    )
    return least(F.size(crossed_bounds), lit(len(quotas) - 1))
