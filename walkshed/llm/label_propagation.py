"""Balanced label propagation over weighted nodes, using only DataFrame operations.

Based on Ugander and Backstrom ("Balanced label propagation for partitioning massive graphs", 2013).
Each iteration joins nodes to their neighbours' shards, and each node requests a move to the shard
with the highest affinity. Requests are queued by priority. Only the total bytes at each queue
position are collected to the driver, which admits as many positions as shard capacities allow.

A node has a ``node`` id, a ``weight`` and a ``shard``, which is null until assigned. Edges are
stored in both directions between ``node`` and ``neighbour``, and have a ``strength``.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, struct, xxhash64

from walkshed.operators.frames import join_lookup
from walkshed.operators.ordered import with_running_total
from walkshed.sources.scratch import materialize

# Fraction by which a shard may exceed its capacity while nodes are being swapped.
IMBALANCE_TOLERANCE = 0.03
# Number of priority classes per queue, and number of positions per class.
_CLASSES, _PLACES = 8, 128
# Move order is re-randomized each iteration, so one idle iteration does not imply convergence.
_MAX_IDLE_PASSES = 2

# (source shard, target shard, queue position, total node weight in bytes)
MoveRequest = tuple[int | None, int, int, int]


@dataclass(frozen=True)
class LabelPropagation:
    """Partitions nodes into ``shards`` shards of a given ``capacity``, with optional ``edges``."""

    shards: int
    capacity: float
    edges: DataFrame | None = None

    def gather(self, nodes: DataFrame) -> DataFrame:
        """Assign each node split across shards to the one with most of its members, capacity permitting.

        ``pulls`` maps each shard to the node's member count there. Heavier nodes take priority.
        Iterates until every node is either assigned or fits in no shard.
        """
        loads = [0] * self.shards
        priority_expr = f"floor(log(4, {self.capacity!r}D / weight))"
        for iteration in itertools.count():
            free_capacities = ", ".join(f"{self.capacity - load!r}D" for load in loads)
            candidates_expr = f"filter(sequence(0, {self.shards - 1}), s -> weight <= array({free_capacities})[s])"
            target_expr = f"IF(shard IS NULL, {_best_shard_expr(candidates_expr, iteration)}, NULL)"
            nodes = materialize(
                _with_queue_position(
                    nodes.withColumn("target", expr(target_expr)),
                    priority_expr,
                    iteration,
                )
            )
            if not (requests := _collect_move_requests(nodes)):
                return nodes.drop("pulls", "target", "place")
            nodes = self._moved(nodes, self._admit_heavy_first(requests, loads))

    def refine(self, nodes: DataFrame) -> DataFrame:
        """Move nodes towards their neighbours until no move is admitted.

        Each iteration reduces the edge cut. Nodes that then exceed their shard's capacity are
        unassigned, starting with the most weakly connected.
        """
        loads, columns = [0] * self.shards, nodes.columns
        for shard, load in (
            nodes.dropna(subset="shard").groupBy("shard").sum("weight").collect()
        ):
            loads[shard] = load
        idle_passes = 0
        for iteration in itertools.count():
            nodes = self._with_wishes(nodes.select(columns), iteration)
            requests = _collect_move_requests(nodes)
            admitted = self._admit_with_swaps(requests, loads)
            idle_passes = 0 if admitted else idle_passes + 1
            if not requests or idle_passes == _MAX_IDLE_PASSES:
                break
            nodes = self._moved(nodes, admitted)

        if max(loads) > self.capacity:
            scored_nodes = nodes.withColumn(
                "hold", expr("coalesce(pulls[shard], 0) / weight")
            )
            order = [desc("members"), desc("hold"), "node"]
            nodes = with_running_total(
                scored_nodes.drop("pulls"), ["shard"], order, "weight"
            ).withColumn(
                "shard", expr(f"IF(running_total <= {self.capacity!r}D, shard, NULL)")
            )
        return nodes.select(columns)

    def _with_wishes(self, nodes: DataFrame, iteration: int) -> DataFrame:
        """Add each node's highest-gain ``target`` shard and, if it may move, its queue ``place``."""
        neighbour_shards = nodes.filter("shard IS NOT NULL").selectExpr(
            "node AS neighbour", "shard AS there"
        )
        affinities = (
            join_lookup(self.edges, neighbour_shards, ["neighbour"], "inner")
            .groupBy("node", "there")
            .agg(F.sum("strength").alias("pull"))
            .groupBy("node")
            .agg(expr("map_from_entries(collect_list(struct(there, pull))) AS pulls"))
        )
        candidates_expr = "filter(map_keys(pulls), s -> s != shard AND pulls[s] > coalesce(pulls[shard], 0))"
        nodes_with_target = nodes.join(affinities, "node", "left").withColumn(
            "target", expr(_best_shard_expr(candidates_expr, iteration))
        )
        gain_expr = "pulls[target] - coalesce(pulls[shard], 0)"
        nodes = materialize(
            _with_queue_position(
                nodes_with_target,
                f"{_CLASSES - 1} - floor(log2({gain_expr}))",
                iteration,
            )
        )

        # If a node leaves the shard its neighbour is moving to, the pair could oscillate forever, so
        # defer one of the moves. Each iteration then achieves at least the gain predicted for its moves.
        move = struct(
            "shard", "target", xxhash64("node", lit(iteration)).alias("turn"), "node"
        )
        moves = nodes.filter("target IS NOT NULL").select("node", move)
        edges_with_move = join_lookup(
            self.edges, moves.toDF("node", "own"), ["node"], "inner"
        )
        deferred_nodes = (
            join_lookup(
                edges_with_move,
                moves.toDF("neighbour", "other"),
                ["neighbour"],
                "inner",
            )
            .filter("own.target = other.shard OR own.shard = other.target")
            .filter("(own.turn, own.node) > (other.turn, other.node)")
            .selectExpr("node", "true AS waits")
        )
        position_unless_deferred = expr("IF(waits, NULL, place)")
        return materialize(
            nodes.join(deferred_nodes.distinct(), "node", "left").withColumn(
                "place", position_unless_deferred
            )
        )

    def _admit_heavy_first(
        self, requests: list[MoveRequest], loads: list[int]
    ) -> list[MoveRequest]:
        """Admit requests that fit. After a rejection, skip lighter classes to reserve capacity."""
        admitted = []
        full_shards = set()
        cutoff_class = _CLASSES
        for request in requests:
            _, target, position, weight = request
            if target in full_shards or position // _PLACES > cutoff_class:
                continue
            if loads[target] + weight <= self.capacity:
                loads[target] += weight
                admitted.append(request)
            else:
                full_shards.add(target)
                cutoff_class = position // _PLACES
        return admitted

    def _admit_with_swaps(
        self, requests: list[MoveRequest], loads: list[int]
    ) -> list[MoveRequest]:
        """Admit all requests, then roll back the lowest-priority moves into overloaded shards.

        Moves that offset each other are kept, so full shards can swap nodes in pairs or cycles.
        """
        queues = defaultdict(list)
        for request in requests:
            source, target, _, weight = request
            loads[source], loads[target] = (
                loads[source] - weight,
                loads[target] + weight,
            )
            queues[target].append(request)
        shards_to_check = list(queues)
        while shards_to_check:
            target = shards_to_check.pop()
            while loads[target] > self.capacity * (1 + IMBALANCE_TOLERANCE):
                source, _, _, weight = queues[target].pop()
                loads[source], loads[target] = (
                    loads[source] + weight,
                    loads[target] - weight,
                )
                shards_to_check.append(source)
        return [request for queue in queues.values() for request in queue]

    @staticmethod
    def _moved(nodes: DataFrame, admitted: list[MoveRequest]) -> DataFrame:
        last_positions = {
            (source, target): position for source, target, position, _ in admitted
        }
        if not last_positions:
            return nodes
        rows = (
            f"(int({'NULL' if source is None else source}), {target}, {position})"
            for (source, target), position in last_positions.items()
        )
        cutoffs = nodes.sparkSession.sql(
            f"VALUES {', '.join(rows)} AS t(shard, target, last_place)"
        )
        new_shard = expr("IF(place <= last_place, target, shard)")
        joined_df = join_lookup(nodes, cutoffs, ["shard", "target"])
        return joined_df.withColumn("shard", new_shard).drop("last_place")


def _best_shard_expr(candidates_expr: str, iteration: int) -> str:
    """Build SQL that selects the highest-affinity shard, breaking ties by a per-iteration hash."""
    sort_key_expr = (
        f"struct(coalesce(pulls[s], 0), xxhash64(node, s, {iteration}), s AS choice)"
    )
    return f"array_max(transform({candidates_expr}, s -> {sort_key_expr})).choice"


def _with_queue_position(
    nodes: DataFrame, priority_expr: str, iteration: int
) -> DataFrame:
    offset_expr = f"least(greatest({priority_expr}, 0), {_CLASSES - 1}) * {_PLACES}"
    position_expr = f"IF(target IS NULL, NULL, {offset_expr} + pmod(xxhash64({iteration}, node), {_PLACES}))"
    return nodes.withColumn("place", expr(position_expr))


def _collect_move_requests(nodes: DataFrame) -> list[MoveRequest]:
    """Collect the total weight per source, target and queue position, sorted by position."""
    requests = (
        nodes.filter("place IS NOT NULL")
        .groupBy("shard", "target", "place")
        .sum("weight")
    )
    return sorted(
        map(tuple, requests.collect()),
        key=lambda request: (request[2], request[1], request[0]),
    )
