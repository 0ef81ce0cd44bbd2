"""Fuzz the GeoJSON, change feed and CSV parsers against Python's standard library parsers."""

import csv
import json
import random
import re
from datetime import datetime

from tests.builders import feed_line, multipolygon, place, polygon, upload
from tests.support import create_df, index_by_key
from walkshed.functions import geojson
from walkshed.functions.places import PLACE_FIELDS
from walkshed.plans.loads.places import parse_feed
from walkshed.plans.loads.uploads import parse_uploads
from walkshed.sources.reader import Sources

JSON_FRAGMENTS = [*'{}[]",:. -0e9\\\t', "", "", "null", "[]", '"x"', "é", "1e999"]


def mutate_texts(texts: list[str], fragments: list[str]) -> list[str]:
    rng, results = random.Random(1), set()
    for _ in range(12_000):
        text = rng.choice(texts)
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 0, 1, 1, 3, 6, 8]) :]
            )
        results.add(text)
    return sorted(results)


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def boundary_status(text: str) -> str:
    def is_coordinate_array(value, depth):
        if depth == 0:
            return type(value) in (int, float)
        is_list = isinstance(value, list) and (depth > 1 or len(value) == 2)
        return is_list and all(is_coordinate_array(item, depth - 1) for item in value)

    def compute_area(ring):
        return (
            abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:])))
            / 2
        )

    geometry = parse_json_object(text) or {}
    parts = (
        [geometry.get("coordinates")]
        if geometry.get("type") == "Polygon"
        else geometry.get("coordinates")
    )
    if geometry.get("type") not in (
        "Polygon",
        "MultiPolygon",
    ) or not is_coordinate_array(parts, 4):
        return "unreadable"
    rings = [ring for part in parts for ring in part]
    if (
        not parts
        or not all(parts)
        or any(len(ring) < 4 or ring[0] != ring[-1] for ring in rings)
    ):
        return "bad_ring"
    if any(abs(lon) > 180 or abs(lat) > 90 for ring in rings for lon, lat in ring):
        return "out_of_range"
    total_area = sum(
        compute_area(outer) - sum(map(compute_area, holes)) for outer, *holes in parts
    )
    return "valid" if total_area >= 1e-12 else "no_area"


def test_boundary_parser_matches_python_reference(spark):
    ring = [[0, 0], [9, 0], [9, 9], [0, 0]]
    reordered_json = json.dumps(
        {"crs": {"a": [1]}, "coordinates": [ring, ring[::-1]], "type": "Polygon"}
    )
    texts = mutate_texts(
        [polygon(ring), multipolygon([ring], [ring]), reordered_json], JSON_FRAGMENTS
    )
    df = create_df(spark, [(text,) for text in texts], "text string")
    actual = df.selectExpr("text", f"{geojson.parse_boundary('text')}.status").collect()

    assert [
        (text, status) for text, status in actual if status != boundary_status(text)
    ] == []


def parse_change_event(text: str) -> dict | None:
    def extract_field(path, data_type):
        value = parse_json_object(text)
        for key in re.findall(r"\w+", path):
            if key == "0":
                value = value[0] if isinstance(value, list) and value else None
            else:
                value = value.get(key) if isinstance(value, dict) else None
        return (
            value
            if type(value) in {"string": [str], "double": [int, float]}[data_type]
            else None
        )

    event = {
        name: extract_field(path, data_type)
        for name, (data_type, path) in PLACE_FIELDS.items()
    }
    op = extract_field("op", "string")
    raw_timestamp = extract_field("updated_at", "string") or ""
    try:
        updated_at = datetime.strptime(raw_timestamp, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    is_valid = (
        event["place_id"]
        and op == "upsert"
        and raw_timestamp == f"{updated_at.isoformat()}Z"
    )
    return {**event, "updated_at": updated_at} if is_valid else None


def test_feed_parser_matches_python_reference(spark, land):
    updated_place = place(
        "a", names={"common": [{"primary": "x"}]}, phones=["1"], confidence=0.5
    )
    payload = json.dumps(
        {**updated_place, "op": "upsert", "updated_at": "2024-02-29T23:59:59Z"}
    )
    duplicate_keys = [
        '"x":1,"x":2',
        '"id":"later"',
        '"names":{"primary":"a","primary":"b"}',
    ]
    texts = [
        *(f"{payload[:-1]},{members}}}" for members in duplicate_keys),
        *mutate_texts([payload], JSON_FRAGMENTS),
    ]
    source = land(place_feed=[feed_line(n, text) for n, text in enumerate(texts)])
    actual = index_by_key(
        parse_feed(Sources(spark, source).read("place_feed")), "line_id"
    )

    for n, text in enumerate(texts):
        expected = parse_change_event(text)
        assert (actual[n]["status"] == "ok") == bool(expected), text
        assert (
            not expected or {name: actual[n][name] for name in expected} == expected
        ), text


def test_upload_parser_matches_python_csv_reader(spark, land):
    lines = mutate_texts(['060750000001,1,"22",,"a, ""b"""'], [*'",; 7é\\', "", '""'])
    source = land(manual_uploads=upload("a.csv", lines))
    actual = index_by_key(
        parse_uploads(Sources(spark, source).read("manual_uploads")), "line_no"
    )

    for line_no, line in enumerate(lines, start=2):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            fields = []
        assert (actual[line_no]["status"] != "bad_shape") == (len(fields) == 5), line
        if actual[line_no]["status"] == "ok":
            assert actual[line_no]["note"] == (fields[4] or None), line
