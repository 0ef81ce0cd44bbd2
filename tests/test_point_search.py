"""Tests for radius search, nearest neighbours and clustering against brute-force distances."""

import numpy as np
import pytest

from tests.builders import DOWNTOWN, north_of
from tests.support import (
    distances,
    create_df,
    connected_components,
    index_by_key,
    recorded_plans,
    collect_dicts,
)
from walkshed.operators import (
    components,
    distance_matrix,
    linkage,
    nearest,
    point_index,
    radius,
)
from walkshed.operators.nearest import with_k_nearest, with_nearest
from walkshed.operators.point_index import PointIndex
from walkshed.operators.radius import RadiusTotal, find_pairs_in_range, with_totals

# (centre, spread) in degrees: a city, a city block, the antimeridian, both poles and the globe.
CLUSTERS = [
    (DOWNTOWN, (0.02, 0.02)),
    (DOWNTOWN, (0.0003, 0.0003)),
    ((180, -17), (0.02, 0.02)),
    ((0, 89.985), (180, 0.015)),
    ((0, -89.985), (180, 0.015)),
    ((0, 0), (180, 89)),
]


def generate_clustered_points(seed: int, points_per_cluster: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [
            centre + rng.uniform(-1, 1, (points_per_cluster, 2)) * spread
            for centre, spread in CLUSTERS
        ]
    )
    points[:, 0] = (points[:, 0] + 180) % 360 - 180
    duplicates = np.repeat(points[:1], points_per_cluster, axis=0)
    return rng.permutation(np.vstack([points, duplicates]))


def make_points_df(spark, points, id_col):
    rows = [(n, float(lon), float(lat)) for n, (lon, lat) in enumerate(points)]
    return create_df(spark, rows, f"{id_col} long, longitude double, latitude double")


@pytest.fixture(params=["ordinary", "crowded", "shuffled"])
def layout(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(point_index, "CROWDED_BASE_CUBE", 8)
        monkeypatch.setattr(point_index, "CROWDED_SMALL_CUBE", 45)
    if request.param == "shuffled":
        monkeypatch.setattr(nearest, "FEW_CUBES", 0)
        request.getfixturevalue("as_if_large")
    return request.param


@pytest.fixture(params=["shared", "direct"])
def descent(request, monkeypatch, layout):
    monkeypatch.setattr(
        nearest, "FEW_MEETINGS", 0 if request.param == "shared" else np.inf
    )


def test_radius_totals_and_nearest_match_brute_force(spark, layout, descent):
    origins = generate_clustered_points(1, 40)
    targets = generate_clustered_points(2, 60)
    index = PointIndex.of_spots(
        make_points_df(spark, targets, "target"),
        1609,
        weights={"ids": "target"},
        details=["target"],
    )
    totals = {"walk": RadiusTotal(804), "id_sum": RadiusTotal(1609, "ids")}
    actual = index_by_key(
        with_nearest(make_points_df(spark, origins, "origin"), index, totals), "origin"
    )

    assert (index.depth > 1) == (layout == "crowded")
    for n, distances_m in enumerate(distances(origins, targets)):
        assert actual[n]["walk"] == (distances_m <= 804).sum()
        assert actual[n]["id_sum"] == np.flatnonzero(distances_m <= 1609).sum()
        assert actual[n]["target"] == distances_m.argmin()
        assert actual[n]["distance_meters"] == pytest.approx(distances_m.min())


def test_in_range_pairs_are_hash_aggregated_without_sort_or_detail_columns(spark):
    index = PointIndex.of_spots(
        make_points_df(spark, generate_clustered_points(2, 60), "target"),
        1609,
        details=["target"],
    )
    with recorded_plans() as plans:
        with_nearest(
            make_points_df(spark, generate_clustered_points(1, 40), "origin"),
            index,
            {"walk": RadiusTotal(804)},
        )

    [join_plan] = [plan for plan in plans if "Join" in plan]
    assert (
        "HashAggregate" in join_plan
        and "Sort" not in join_plan
        and "_target#" not in join_plan
    )


@pytest.mark.parametrize("offset", [0.004, 3.0])
def test_nearest_breaks_ties_by_lowest_id(spark, offset):
    targets = [(offset, 10), (-offset, 10), (-offset, 40), (offset, 40)]
    index = PointIndex.of_spots(
        make_points_df(spark, targets, "target"), 1609, details=["target"]
    )
    nearest_df = with_nearest(
        make_points_df(spark, [(0, 10), (0, 40)], "origin"), index
    )

    assert {row["origin"]: row["target"] for row in collect_dicts(nearest_df)} == {
        0: 0,
        1: 2,
    }


def test_pairs_in_range_match_brute_force(spark, layout):
    origins = generate_clustered_points(3, 20)
    targets = generate_clustered_points(4, 30)
    index = PointIndex.of_rows(
        make_points_df(spark, targets, "target"), 1609, ["target"]
    )
    actual = collect_dicts(
        find_pairs_in_range(make_points_df(spark, origins, "origin"), index)
    )

    expected = np.argwhere(distances(origins, targets) <= 1609).tolist()
    assert sorted([row["origin"], row["target"]] for row in actual) == expected


def test_k_nearest_matches_brute_force(spark, layout, descent):
    origins = generate_clustered_points(5, 30)
    targets = generate_clustered_points(6, 25)
    index = PointIndex.of_rows(
        make_points_df(spark, targets, "target"), 900, ["target"], nearest=4
    )
    actual = index_by_key(
        with_k_nearest(make_points_df(spark, origins, "origin"), index, 4, "near"),
        "origin",
    )

    for n, distances_m in enumerate(distances(origins, targets)):
        assert [t["target"] for t in actual[n]["near"]] == list(
            distances_m.argsort(kind="stable")[:4]
        )


@pytest.mark.parametrize("layout", ["ordinary"], indirect=True)
def test_k_nearest_finds_single_antipodal_target(spark, descent):
    origins_df = create_df(
        spark,
        [(0, 57.58, -37.77), (1, None, None)],
        "n int, longitude double, latitude double",
    )
    index = PointIndex.of_rows(
        make_points_df(spark, [DOWNTOWN], "target"), 50, ["target"]
    )
    actual = index_by_key(with_k_nearest(origins_df, index, 3, "near"), "n")

    assert actual[0]["near"] == [
        {"distance_meters": pytest.approx(20_015_114, abs=1), "target": 0}
    ]
    assert actual[1]["near"] is None


def test_radius_cutoff_has_micrometre_precision(spark):
    targets = [
        north_of(DOWNTOWN, meters)
        for meters in (803.999999, 804.000001, 1608.999999, 1609.000001)
    ]
    index = PointIndex.of_spots(make_points_df(spark, targets, "target"), 1609)
    origin_df = make_points_df(spark, [DOWNTOWN], "origin")

    actual = with_totals(
        origin_df, index, {"walk": RadiusTotal(804), "reach": RadiusTotal(1609)}
    ).first()
    assert (actual.walk, actual.reach) == (1, 3)
    with pytest.raises(ValueError, match="reaches only"):
        with_totals(origin_df, index, {"beyond": RadiusTotal(1610)})


@pytest.mark.parametrize("direct_comparisons", [4096, 2])
def test_single_linkage_clusters_match_brute_force(
    spark, monkeypatch, direct_comparisons
):
    monkeypatch.setattr(linkage, "DIRECT_COMPARISONS", direct_comparisons)
    points = generate_clustered_points(7, 150)
    clusters = {}
    for row in collect_dicts(
        linkage.cluster_single_linkage(make_points_df(spark, points, "n"), 300)
    ):
        clusters.setdefault(row["chain"] or row["n"], set()).add(row["n"])

    edges = np.argwhere(distances(points, points) <= 300).tolist()
    assert set(map(frozenset, clusters.values())) == connected_components(
        range(len(points)), edges
    )


def test_connected_components_of_path_and_star_graphs_converge_over_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 60)
    path = [f"p{n}" for n in np.random.default_rng(8).permutation(400)]
    edges = [
        *zip(path, path[1:]),
        *(("hub", f"leaf{n}") for n in range(200)),
        ("x", "y"),
        ("y", "x"),
    ]
    nodes_by_component = {}
    edges_df = create_df(spark, [*edges, ("alone", "alone")], "a string, b string")
    for node, row in index_by_key(
        components.connected_components(edges_df), "node"
    ).items():
        nodes_by_component.setdefault(row["component"], set()).add(node)

    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, nodes_by_component.values())) == connected_components(
        nodes, edges
    )


def test_distance_matrix_ranks_targets_across_multiple_tasks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(distance_matrix, "PAIRS_PER_TASK", 20)
    origins = generate_clustered_points(9, 1)
    targets = generate_clustered_points(10, 6)
    matrix_df = distance_matrix.distance_matrix(
        make_points_df(spark, origins, "o"),
        "o",
        make_points_df(spark, targets, "t"),
        "t",
        "rank",
    )

    ranked_targets = distances(origins, targets).argsort(axis=1, kind="stable")
    expected = [(o, rank + 1, t) for (o, rank), t in np.ndenumerate(ranked_targets)]
    assert (
        sorted((row["o"], row["rank"], row["t"]) for row in collect_dicts(matrix_df))
        == expected
    )


@pytest.mark.parametrize("crowded_cube", [2048, 3])
def test_totals_by_group_probes_index_once_for_all_groups(
    spark, monkeypatch, as_if_large, crowded_cube
):
    monkeypatch.setattr(point_index, "CROWDED_BASE_CUBE", crowded_cube)
    origins = generate_clustered_points(11, 5)
    targets = generate_clustered_points(12, 100)
    days = np.arange(len(targets)) % 40
    target_rows = [(*point, day) for point, day in zip(targets.tolist(), days.tolist())]
    index = PointIndex.of_spots(
        create_df(spark, target_rows, "longitude double, latitude double, day int"),
        1609,
        by=["day"],
    )
    original_probes, probe_counts = radius._probes, []
    monkeypatch.setattr(
        radius,
        "_probes",
        lambda df, index: probe_counts.append(df.count()) or original_probes(df, index),
    )

    totals = {"near": RadiusTotal(804), "far": RadiusTotal(1609)}
    totals_df = radius.totals_by_group(
        make_points_df(spark, origins, "o"), index, totals
    )

    assert sum(probe_counts) <= len(origins)
    expected = [
        (o, day, (distances_m[days == day] <= 804).sum(), far_count)
        for o, distances_m in enumerate(distances(origins, targets))
        for day in range(40)
        if (far_count := (distances_m[days == day] <= 1609).sum())
    ]
    assert (
        sorted(totals_df.filter("far > 0").select("o", "day", *totals).collect())
        == expected
    )
