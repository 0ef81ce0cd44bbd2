"""Similarity self-join on distinct shingle sets, without listing every pair in a cluster.

A *posting* is one prefix shingle (``token``) of one set; ``rest`` counts the set's shingles from
that position on. Similar sets are grouped into *blocks* of bounded size, and a pair of blocks that
share a token forms a *cell*. One task filters a cell's signatures, another verifies the candidate
texts, and only a spanning forest of the matches is emitted.

Sets that share a skewed token are first compared with a single pivot set. This connects most of a
near-duplicate cluster, after which only sets in different components are candidates.
"""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from walkshed.llm.corpus import Columns, annotate, text_digest
from walkshed.llm.shingle_sets import Resemblance
from walkshed.operators.components import connected_components
from walkshed.operators.frames import join_lookup, broadcast_if_small, with_group_totals
from walkshed.sources.scratch import materialize_with_cleanup, materialize

# Estimated size of one row of join keys in a broadcast.
KEY_BYTES = 256
_SHINGLES_PER_BLOCK = 1 << 19
# A token is skewed if its sets fill more than this many blocks. Pivot passes continue as long as
# each one leaves at most this fraction of the skewed postings.
_SKEW_THRESHOLD_BLOCKS = 4
_PRUNING_RATIO_THRESHOLD = 0.75


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``component`` for each row's ``node``, defaulting to the node id for isolated nodes."""
    joined = df.drop("component").join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


class SimilaritySelfJoin:
    """Self-join of ``sets``, each with a ``node`` id, signature, ``copies`` and text ``digest``."""

    def __init__(
        self, sets: DataFrame, docs: DataFrame, rule: Resemblance, block: int
    ) -> None:
        self.sets = sets
        self.docs = docs
        self.rule = rule
        self.block = block

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has a match."""
        postings = materialize(self._shared_postings())
        components = None
        n_skewed = float("inf")
        for attempt in itertools.count():
            skewed = postings.filter(
                f"outsider AND n_outsiders > {_SKEW_THRESHOLD_BLOCKS * self.block}"
            )
            prev_n_skewed, n_skewed = n_skewed, skewed.count()
            if not 0 < n_skewed <= _PRUNING_RATIO_THRESHOLD * prev_n_skewed:
                return self._joined(components, self._across_components(postings))
            # The set with the fewest rarer shingles is most likely the original of the others.
            pivot_score = f"xxhash64(node, {attempt})" if attempt else "rest / size"
            components = self._joined(
                components, self._around_pivots(skewed, pivot_score)
            )
            postings = materialize(self._unsettled(postings, components))

    def components_and_links(self) -> DataFrame:
        """Like ``components``, but skip pivots and sum the matching sets' copies as ``links``."""
        cells = self._across_components(materialize(self._shared_postings()))
        forest = materialize(self._verified(self._filtered(cells)))
        link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
        return _find_components(forest).join(link_counts, "node")

    def _enough(self, remaining: str, size_sum: str) -> str:
        """Build the positional filter: enough shingles must remain from the first shared one."""
        return f"{remaining} * {100 + self.rule.percent} >= ({size_sum}) * {self.rule.percent}"

    def _shared_postings(self) -> DataFrame:
        postings = self.sets.selectExpr(
            "node", "size", "posexplode(prefix) AS (at, token)"
        )
        postings = postings.selectExpr("token", "node", "size", "size - at AS rest")
        token_stats = postings.groupBy("token").agg(
            expr("count(*) AS n"), expr("min(size) AS low")
        )
        return (
            join_lookup(
                postings, token_stats.filter("n > 1").hint("merge"), ["token"], "inner"
            )
            .filter(self._enough("rest", "size + low"))
            .drop("low")
            .selectExpr(
                "*", "node AS component", "n AS n_outsiders", "true AS outsider"
            )
        )

    @staticmethod
    def _unsettled(postings: DataFrame, components: DataFrame) -> DataFrame:
        """Return the postings of tokens that span multiple components.

        ``outsider`` flags postings outside the token's largest component.
        """
        postings = with_component(
            postings.select("token", "node", "size", "rest"), components
        )
        token_stats = (
            postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                expr("sum(count) AS n"),
                expr("sum(count) - max(count) AS n_outsiders"),
                expr("max(struct(count, component)).component AS largest"),
            )
        )
        unresolved = join_lookup(
            postings, token_stats.filter("n_outsiders > 0"), ["token"], "inner"
        )
        return unresolved.withColumn("outsider", expr("component != largest")).drop(
            "largest"
        )

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        """Add a ``block`` id by salting the blocking key ``kin`` to bound the size of each block."""
        n_blocks = f"ceil(greatest(count(*) / {self.block}, sum(size) / {_SHINGLES_PER_BLOCK}))"
        counted = with_group_totals(materialize(nodes), ["kin"], blocks=expr(n_blocks))
        return counted.withColumn(
            "block", expr("xxhash64(kin, pmod(xxhash64(node), blocks))")
        )

    def _around_pivots(self, postings: DataFrame, pivot_score: str) -> DataFrame:
        """Build cells that pair each token's nodes with its highest-scoring node, the pivot."""
        pivot = expr(
            f"max(struct({pivot_score}, struct(node, component) AS pivot)).pivot AS kin"
        )
        paired = join_lookup(postings, postings.groupBy("token").agg(pivot), ["token"])
        nodes = self._in_blocks(
            paired.select("node", "size", "component", "kin").distinct()
        )
        sides = "stack(2, 0, node, component, 1, kin.node, kin.component)"
        return nodes.selectExpr(
            "block AS cell", f"{sides} AS (side, node, component)"
        ).distinct()

    def _across_components(self, postings: DataFrame) -> DataFrame:
        """Build a cell for each block pair sharing a token for which either has an ``outsider``."""
        blocking_key = expr(
            "xxhash64(max(struct(n, token, outsider)), floor(log2(size))) AS kin"
        )
        nodes = self._in_blocks(
            postings.groupBy("node", "size", "component").agg(blocking_key)
        )
        nodes = materialize(nodes.select("node", "component", "block"))
        bounds = "min(size) AS size", "max(rest) AS rest", "max(outsider) AS outsider"
        block_postings = (
            postings.join(nodes.drop("component"), "node")
            .groupBy("token", "n", "n_outsiders", "block")
            .agg(*map(expr, bounds))
        )

        def with_salt_keys(
            df: DataFrame, alias: str, count_col: str, other_count_col: str
        ) -> DataFrame:
            return df.selectExpr(
                "token",
                f"struct(block, size, rest, outsider) AS {alias}",
                f"pmod(block, ceil({count_col} / {self.block**2})) AS tile_of_{count_col}",
                f"explode(sequence(0L, ceil({other_count_col} / {self.block**2}) - 1)) AS tile_of_{other_count_col}",
            )

        outsider_blocks = with_salt_keys(
            block_postings.filter("outsider"), "a", "n_outsiders", "n"
        )
        all_blocks = with_salt_keys(block_postings, "b", "n", "n_outsiders").hint(
            "merge"
        )
        return (
            outsider_blocks.join(
                all_blocks, ["token", "tile_of_n", "tile_of_n_outsiders"]
            )
            .filter("a.block <= b.block OR NOT b.outsider")
            .filter(self._enough("least(a.rest, b.rest)", "a.size + b.size"))
            .selectExpr(
                "least(a.block, b.block) AS a", "greatest(a.block, b.block) AS b"
            )
            .distinct()
            .selectExpr(
                "struct(a, b) AS cell", "posexplode(array(a, b)) AS (side, block)"
            )
            .join(nodes, "block")
        )

    def _joined(self, components: DataFrame | None, cells: DataFrame) -> DataFrame:
        """Return the connected components after adding the matches found in ``cells``."""

        def merge_components() -> DataFrame:
            edges = self._verified(self._filtered(cells)).drop("links")
            return _find_components(
                edges if components is None else edges.union(components)
            )

        return materialize_with_cleanup(merge_components)

    def _filtered(self, cells: DataFrame) -> DataFrame:
        """Keep the nodes in each cell that also have a candidate under the other orderings."""
        member_fields = (
            "side, component, size, other_prefixes, parities, node, copies, digest"
        )
        candidates = annotate(
            _gathered(cells.join(self.sets, "node"), member_fields),
            partial(_filter_candidate_members, rule=self.rule),
            "passed array<struct<node:long,copies:long,digest:binary,sides:int>>",
            ["members"],
        )
        return materialize(candidates.selectExpr("cell", "inline(passed)"))

    def _verified(self, cells: DataFrame) -> DataFrame:
        digests = broadcast_if_small(
            cells.select("digest").distinct(), cells.count() * KEY_BYTES
        )
        texts = self.docs.select(text_digest().alias("digest"), "text")
        texts = join_lookup(texts, digests, ["digest"], "left_semi").dropDuplicates(
            ["digest"]
        )
        cells = join_lookup(cells, texts.hint("merge"), ["digest"], "inner")
        return annotate(
            _gathered(cells, "node, copies, sides, text"),
            partial(_spanning_forests, rule=self.rule),
            "forest array<struct<node:long,root:long,links:long>>",
            ["members"],
        ).selectExpr("inline(forest)")


def _gathered(cells: DataFrame, member_fields: str) -> DataFrame:
    return cells.groupBy("cell").agg(
        expr(f"collect_list(struct({member_fields})) AS members")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.selectExpr("string(node) AS a", "string(root) AS b")
    )
    return components.selectExpr(
        "bigint(node) AS node", "bigint(component) AS component"
    )


def _filter_candidate_members(cells: pa.ListArray, rule: Resemblance) -> Columns:
    """Return the members with a candidate on the opposite side, plus a bitmask of their sides."""
    results = []
    for cell in cells:
        members, side_masks = cell.as_py(), {}
        a, b = (
            [member for member in members if member["side"] == side] for side in (0, 1)
        )
        cross_component = np.not_equal.outer(
            *([member["component"] for member in side] for side in (a, b))
        )
        pairs = (
            rule.candidates(a, b) & cross_component
            if cross_component.any()
            else cross_component
        )
        for member in itertools.compress(
            a + b, [*pairs.any(axis=1), *pairs.any(axis=0)]
        ):
            key = member["node"], member["copies"], member["digest"]
            side_masks[key] = side_masks.get(key, 0) | 1 << member["side"]
        results.append([(*key, mask) for key, mask in side_masks.items()])
    return [results]


def _spanning_forests(cells: pa.ListArray, rule: Resemblance) -> Columns:
    """Return each node's root (first connected node) and cross-side match count, per cell."""
    forests = []
    for cell in cells:
        *numeric_cols, texts = cell.values.flatten()
        nodes, copies, sides = (column.to_numpy() for column in numeric_cols)
        adjacency = rule.links(texts)
        roots = np.arange(len(nodes))
        prev_roots = None
        np.fill_diagonal(adjacency, False)
        while not np.array_equal(roots, prev_roots):
            prev_roots = roots
            roots = roots[np.where(adjacency, roots, roots[:, None]).min(axis=1)]
        link_counts = (adjacency & (sides[:, None] | sides == 3)) @ copies
        forests.append(
            list(zip(nodes.tolist(), nodes[roots].tolist(), link_counts.tolist()))
        )
    return [forests]
