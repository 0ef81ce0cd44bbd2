"""Tests for diffing two releases and merging the changes into the older release."""

import json
import math
from datetime import datetime

from tests.builders import place, write_source_tables
from walkshed.cli import main
from walkshed.functions.places import PLACE_FIELDS
from walkshed.plans.loads.places import places_merge
from walkshed.plans.loads.release_diff import diff_releases
from walkshed.plans.models.staging import Models

TUESDAY = datetime(2025, 4, 1)
UNCHANGED = [place("same"), place("nowhere", None), place("nan", confidence=math.nan)]
OLD = [
    *UNCHANGED,
    place("zero", (0.0, 1.0), phones=[]),
    *[place("gone")] * 2,
    place("closes"),
    place("text", name="Café", phones=[None], websites=["a"]),
    place("moves", (1.0, 2.0), "cafe"),
]
NEW = [
    *UNCHANGED[::-1] * 2,
    place("zero", (-0.0, 1.0), phones=None),
    place(
        "opens",
        (0.1 + 0.2, 1e-300),
        name='\\"lon":"Infinity"\n☕',
        addresses=[{"freeform": ""}],
    ),
    place("closes", operating_status="CLOSED"),
    place("text", name="Cafe\N{COMBINING ACUTE ACCENT}", phones=[""], websites=["a "]),
    place("moves", (-math.inf, None), "cafe", confidence=math.inf),
]


def test_diff_lists_changes_and_merge_reproduces_new_release(spark, tmp_path, out):
    old_dir = write_source_tables(tmp_path / "old", places=OLD)
    new_dir = write_source_tables(tmp_path / "new", places=NEW)

    changes_df = diff_releases(
        spark, f"{old_dir}/places.parquet", f"{new_dir}/places.parquet", TUESDAY, out
    )

    assert sorted(changes_df.collect()) == [
        ("closes", "changed", "operating_status", True, False),
        ("gone", "removed", None, True, False),
        ("moves", "changed", "confidence_score,latitude,longitude", False, False),
        ("opens", "added", None, False, True),
        ("text", "changed", "phone,place_name,website", True, True),
    ]
    feed_rows = sorted(spark.read.parquet(f"{out}/place_feed.parquet").collect())
    delete_event = {"op": "delete", "updated_at": "2025-04-01T00:00:00Z", "id": "gone"}
    assert (
        json.loads(feed_rows[1].payload) == delete_event
        and len({row.line_id for row in feed_rows}) == 5
    )
    merged_df = places_merge(
        spark, {"*": old_dir, "place_feed": f"{out}/place_feed.parquet"}
    )
    merged_df = merged_df.drop("updated_at")
    expected_df = Models(spark, new_dir).place_rows.select(*PLACE_FIELDS)
    assert (
        merged_df.subtract(expected_df).collect()
        == expected_df.subtract(merged_df).collect()
        == []
    )


def test_diff_ignores_source_format_and_row_order(spark, awkward_dir, out):
    flat_df = Models(spark, awkward_dir).place_rows.drop("geography").distinct()
    flat_df.createOrReplaceTempView("flat_release")
    releases = f"{awkward_dir}/places.parquet", "catalog:flat_release"

    assert main(["diff", *releases, "--at", "2025-04-01", "--output", out], spark) == 0
    assert spark.read.parquet(f"{out}/place_feed.parquet").isEmpty()
