"""Tests for balanced shard assignment with a small edge cut."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_order,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, recorded_plans
from walkshed.llm.sharding import assign_balanced_shards


def assert_shards_balanced(rows, num_shards, leeway):
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sorted(sizes) == list(range(num_shards))
    assert max(sizes.values()) - min(sizes.values()) <= leeway
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    hot_text = generate_text("hot", 20)
    texts = [
        *[hot_text] * 300,
        *(generate_text(n % 60, 20) for n in range(180)),
        *(generate_text(n, n % 40) for n in range(100, 500)),
    ]
    texts += [text for text in EDGE_CASE_TEXTS if len(text or "") < 100]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [None, 1, 1, *range(3, len(texts))]), "slot"
    )
    with recorded_plans() as plans:
        rows = collect_in_order(
            assign_balanced_shards(docs, keep=["row", "digest", "slot"])
        )

    assert [row.size for row in rows] == [
        len((text or "").encode()) + 1 for text in texts
    ]
    assert_shards_balanced(rows, 8, leeway=300)
    split_groups = brute_force.find_split_groups(
        (text or "", row.shard) for text, row in zip(texts, rows)
    )
    assert split_groups == [hot_text] and rows[0].digest == "mine"
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("groups, copies, singles", [(16, 100, 400), (2000, 2, 20)])
def test_groups_within_capacity_stay_intact_after_repartition(
    spark, groups, copies, singles
):
    texts = [generate_text(n, 30) for n in range(groups)] * copies
    texts += [generate_text(f"single {n}", 30) for n in range(singles)]
    docs = make_documents_df(spark, texts)
    rows, repartitioned_rows = (
        collect_in_order(assign_balanced_shards(df, keep=["row"]))
        for df in (docs, docs.repartition(5))
    )

    assert_shards_balanced(rows, 8, leeway=500)
    assert (
        brute_force.find_split_groups(
            (text, row.shard) for text, row in zip(texts, rows)
        )
        == []
    )
    assert rows == repartitioned_rows


@pytest.mark.parametrize("seed", range(3))
def test_swaps_between_full_shards_reach_minimum_cut(spark, seed):
    rng = random.Random(seed)
    pairs = combinations(range(12), 2)
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.85 if a % 2 == b % 2 else 0.08)
    ]
    docs = make_documents_df(spark, [f"{seed}{n:02d}" for n in range(12)])
    rows = collect_in_order(
        assign_balanced_shards(
            docs, 2, create_df(spark, edges, "a long, b long"), keep=["row"]
        )
    )

    def count_cut_edges(partition):
        return sum((a in partition) != (b in partition) for a, b in edges)

    assert_shards_balanced(rows, 2, leeway=0)
    assert count_cut_edges([row.row for row in rows if row.shard]) == min(
        map(count_cut_edges, combinations(range(12), 6))
    )


def test_cuts_far_fewer_edges_than_random_assignment(spark):
    edges = [(a, b) for a in range(400) for b in range(a // 8 * 8, a)]
    edges += [(None, 1), (2, 999), (3, 3)]
    docs = make_documents_df(spark, [f"{n:03d}" for n in range(400)])
    rows = collect_in_order(
        assign_balanced_shards(
            docs, 4, create_df(spark, edges, "a long, b long"), keep=["row"]
        )
    )

    assert_shards_balanced(rows, 4, leeway=4)
    assert sum(rows[a].shard != rows[b].shard for a, b in edges[:-3]) < 0.3 * len(edges)


def test_fewer_rows_than_shards(spark):
    rows = assign_balanced_shards(
        make_documents_df(spark, ["x" * 200_000, None])
    ).collect()
    assert [row.slot for row in rows] == [0, 0] and rows[0].shard != rows[1].shard
