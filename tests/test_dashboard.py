"""Tests for dashboard filters, rounding, colours and output tables."""

import csv
import math
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from tests.builders import area, area_tables, place
from tests.support import create_df, index_by_key, collect_dicts, run_sql
from walkshed.config import CITY, Filters
from walkshed.plain_sql import load_statement
from walkshed.plans.dashboard.export import opportunity_csv_export
from walkshed.plans.dashboard.layers import area_labels, choropleth_layer
from walkshed.plans.dashboard.refresh import city_dashboard_refresh
from walkshed.plans.dashboard.selection import top_opportunities
from walkshed.plans.dashboard.summaries import (
    approx_score_percentiles,
    summarise_tiers,
    tier_summary,
)
from walkshed.plans.marts.national import national_mart
from walkshed.sources.csv_export import CsvExport
from walkshed.sources.table import Table

AREA_ID = "census_block_group"
COLOUR_STOPS = {
    "opportunity_score": "ff0000 ffa500 ffff00 90ee90 008000",
    "gyms_within_half_mile": "ff0000 ffa500 ffff00 008000",
    "distance_to_nearest_gym_miles": "008000 ffff00 ffa500 ff0000",
}


def test_mean_scores_round_half_to_even_exactly(spark):
    scores = {
        "down": ["2", "3"],
        "up": ["3", "4"],
        "barely": ["2.50001", *["2.5"] * 40],
        "minus": ["-1.5"],
    }
    rows = [
        (tier, 1, Decimal(score)) for tier, values in scores.items() for score in values
    ]
    areas_df = create_df(
        spark,
        rows,
        "opportunity_tier string, total_population long, opportunity_score decimal(31, 5)",
    )

    actual = {
        row.opportunity_tier: row.avg_opportunity_score
        for row in summarise_tiers(areas_df).collect()
    }
    assert actual == {"down": 2, "up": 4, "barely": 3, "minus": -2}


def test_labels_round_half_to_even_and_preserve_null_income(spark, land):
    area_row = area(
        "060750000001", residents=1_234_567, cohort=2500, income=None, employed=15
    )
    row = area_labels(
        spark, land(**area_tables(area_row), places=[place("a"), place("b")])
    ).first()

    assert row.tooltip == "CBG: 060750000001 | High Opportunity"
    assert (row.population_text, row.score_text) == ("1,234,567", "1,004")
    assert (row.nearest_text, row.income_text) == ("0.00 miles", None)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_choropleth_interpolates_colour_stops(spark, request, folder, out):
    source = request.getfixturevalue(folder)
    actual = collect_dicts(choropleth_layer(spark, source, out))
    areas = {
        row[AREA_ID]: row for row in run_sql(load_statement("shown_areas"), source)
    }
    domains = {
        r["metric"]: (r["vmin"], r["vmax"])
        for r in run_sql(load_statement("colour_domains"), source)
    }

    assert sorted((r[AREA_ID], r["metric"]) for r in actual) == sorted(
        (a, m) for a in areas for m in COLOUR_STOPS
    )
    for row in actual:
        assert row["metric_value"] == float(areas[row[AREA_ID]][row["metric"]])
        position = np.interp(row["metric_value"], domains[row["metric"]], (0, 1))
        stops = np.array(list(bytes.fromhex(COLOUR_STOPS[row["metric"]]))).reshape(
            -1, 3
        )
        rgb = [
            np.interp(position, np.linspace(0, 1, len(stops)), channel)
            for channel in stops.T
        ]
        assert row["ramp_position"] == pytest.approx(position)
        assert row["fill"] == row["fill"].lower()
        assert list(bytes.fromhex(row["fill"][1:])) == pytest.approx(rgb, abs=0.51)
    boundary = next(
        r
        for r in run_sql(load_statement("valid_boundaries"), source)
        if r[AREA_ID] in areas
    )
    stored_by_id = index_by_key(Table(spark, out, "choropleth_layer").read(), AREA_ID)
    assert stored_by_id[boundary[AREA_ID]]["outline"] == [
        position[::-1] for position in boundary["parts"][0][0]
    ]


def test_csv_part_files_have_headers_and_are_globally_sorted(
    spark, awkward_dir, out, as_if_large
):
    opportunity_csv_export(spark, awkward_dir, out)
    files = sorted(
        Path(CsvExport(spark, out, "opportunities_csv").folder).glob("*.csv")
    )

    rows = []
    for file in files:
        header, *lines = file.read_text().splitlines()
        assert header == (
            "Census Block,Opportunity,Population,Gyms (0.5mi),Gyms (1mi),Distance (mi),"
            "Accessibility,Med Income,Opportunity Score"
        )
        rows += csv.reader(lines)
    assert len(files) > 1 and any(row[7] == "" for row in rows)
    assert rows == sorted(rows, key=lambda row: (-float(row[8]), row[0]))


def test_dashboard_refresh_applies_filters_to_output_tables(spark, awkward_dir, out):
    def read_table(name):
        return collect_dicts(Table(spark, f"{out}/dashboard", name).read())

    mart = run_sql(load_statement("city_mart_build"), awkward_dir)
    excluded_id, *expected = sorted(
        row[AREA_ID]
        for row in mart
        if row["total_population"] >= 1200
        and row["opportunity_tier"] != "Saturated"
        and (row["distance_to_nearest_gym_miles"] or math.inf) <= 0.3
    )
    Table(spark, out, "excluded_areas").replace(
        create_df(spark, [(excluded_id,)], f"{AREA_ID} string")
    )
    tiers = ("High Opportunity", "Medium Opportunity", "Low Priority")
    kpis = city_dashboard_refresh(
        spark,
        awkward_dir,
        out,
        filters=Filters(tiers, min_population=1200, max_miles=0.3, excluded_ids=()),
        metric="median_household_income",
        hide_oversized=True,
    ).first()

    layer = read_table("area_layer")
    assert 0 < kpis.shown_areas == len(expected) == len(mart) + kpis.filtered_delta
    assert sorted(row[AREA_ID] for row in layer) == expected
    assert all((row["fill"] is None) == (row["income_text"] is None) for row in layer)
    for summary in ("tier_summary", "rating_summary"):
        assert sum(row["areas"] for row in read_table(summary)) == len(expected)
    assert len(read_table("top_opportunities")) == min(10, len(expected))
    assert CsvExport(
        spark, f"{out}/dashboard", "opportunities_csv"
    ).read().count() == len(expected)
    assert read_table("gym_markers")
    assert read_table("map_legend")[0]["vmax"] == max(
        row["metric_value"] or 0 for row in layer
    )
    formatted_kpis = read_table("headline_labels")[0]
    assert formatted_kpis["total_population"] == f"{kpis.total_population:,}"
    assert formatted_kpis["avg_gyms_half_mile"] == f"{kpis.avg_gyms_half_mile:.1f}"

    kpis = city_dashboard_refresh(
        spark, awkward_dir, out, filters=Filters(tiers=()), show_gyms=False
    )
    assert tuple(kpis.first()) == (0, -len(mart), 0, None, 0)
    assert read_table("area_layer") == read_table("gym_markers") == []
    assert len(read_table("filter_options")) == len(
        {row["opportunity_tier"] for row in mart}
    )
    with pytest.raises(ValueError, match="is the mart of San Francisco County, CA"):
        city_dashboard_refresh(
            spark, awkward_dir, out, region=replace(CITY, state="NV")
        )


def test_approx_percentiles_are_within_rank_tolerance(spark, sample_dir):
    by_state = index_by_key(approx_score_percentiles(spark, sample_dir), "state_code")
    areas = run_sql(load_statement("shown_areas"), sample_dir)

    assert set(by_state) == {"all", *(row[AREA_ID][:2] for row in areas)}
    for state, row in by_state.items():
        scores = sorted(
            float(r["opportunity_score"])
            for r in areas
            if state in ("all", r[AREA_ID][:2])
        )
        assert row["areas"] == len(scores)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            min_rank = (quantile - 0.005) * len(scores)
            max_rank = (quantile + 0.005) * len(scores)
            assert (
                row[name]
                in scores[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank) + 1]
            )
