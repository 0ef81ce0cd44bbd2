"""Builders for source rows used in tests. All data is synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import EARTH_RADIUS_M
from walkshed.sources.schemas import SCHEMAS

DOWNTOWN = (-122.42, 37.77)


def write_source_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table, and create any other missing tables as empty."""
    for table_name, ddl in SCHEMAS.items():
        path = source_dir / f"{table_name}.parquet"
        if table_name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            arrow_table = pa.Table.from_pylist(tables.get(table_name, []), schema)
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(arrow_table, path / "_draft")
            (path / "_draft").rename(
                path / f"part-{len(list(path.iterdir())):03d}.parquet"
            )
    return str(source_dir)


def north_of(point: tuple, meters: float) -> tuple:
    return point[0], point[1] + math.degrees(meters / EARTH_RADIUS_M)


def square_ring(center: tuple, half_width: float = 0.001) -> list:
    corners = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
    return [
        [round(center[0] + x * half_width, 6), round(center[1] + y * half_width, 6)]
        for x, y in corners
    ]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def area(
    area_id: str,
    geometry: tuple | str | None = DOWNTOWN,
    residents: int | None = 2000,
    cohort: int | None = 600,
    income: int | None = 90_000,
    employed: int | None = 900,
    state: str | None = "CA",
    county: str | None = "San Francisco County",
) -> dict:
    """Build a row for all four area tables. ``geometry`` is a center point or raw boundary text."""
    return {
        "census_block_group": area_id,
        "state": state,
        "county": county,
        "state_fips": area_id[:2],
        "county_fips": area_id[2:5],
        "tract_code": area_id[5:11],
        "block_group": area_id[11:],
        "geometry": (
            polygon(square_ring(geometry)) if isinstance(geometry, tuple) else geometry
        ),
        "b01001e1": residents,
        "b01001e7": cohort,
        "b19013e1": income,
        "b23025e3": employed,
    }


def area_tables(*areas: dict) -> dict[str, list[dict]]:
    unique_areas = list({row["census_block_group"]: row for row in areas}.values())
    census_tables = dict.fromkeys(
        ["census_age", "census_income", "census_employment"], unique_areas
    )
    return {"area_boundaries": list(areas), **census_tables}


def place(
    place_id: str,
    point: tuple | None = DOWNTOWN,
    category: str | None = "gym",
    name: str | None = "Iron Works",
    **columns,
) -> dict:
    return {
        "id": place_id,
        "geometry": point and {"lon": point[0], "lat": point[1]},
        "names": {"primary": name},
        "basic_category": category,
        **columns,
    }


def market(
    market_id: int, bbox: tuple, county: str = "San Francisco County", state: str = "CA"
):
    bounds = dict(zip(["min_lon", "max_lon", "min_lat", "max_lat"], bbox))
    return {
        "market_id": market_id,
        "market_name": "-",
        "state": state,
        "county": county,
        **bounds,
    }


def demographic_update(
    update_id: int,
    area_id: str | None,
    updated: str | None,
    loaded=None,
    **demographics,
):
    return {
        **area("", **demographics),
        "update_id": update_id,
        "census_block_group": area_id,
        "updated_at": updated and datetime.fromisoformat(updated),
        "loaded_at": datetime.fromisoformat(loaded or updated),
        "b19013m1": 11,
        "b19001e1": 22,
    }


def feed_line(
    line_id: int, payload: str | None, file_name: str = "changes.jsonl"
) -> dict:
    loaded_at = datetime(2025, 3, 1 + line_id // 24 % 28, line_id % 24)
    return {
        "line_id": line_id,
        "file_name": file_name,
        "loaded_at": loaded_at,
        "payload": payload,
    }


def change_event(line_id: int, day: int, place_or_id: dict | str) -> dict:
    """Build a change feed line that upserts a place or deletes an id on a given day in January."""
    body = (
        {"id": place_or_id, "op": "delete"}
        if isinstance(place_or_id, str)
        else {**place_or_id, "op": "upsert"}
    )
    return feed_line(
        line_id, json.dumps({**body, "updated_at": f"2025-01-{day:02d}T12:00:00Z"})
    )


def upload(file_name: str, lines: list[str], first_id: int = 0) -> list[dict]:
    header = "census_block_group,total_population,median_household_income,employed_population,note"
    return [
        {
            "upload_line_id": first_id + i,
            "file_name": file_name,
            "line_no": i + 1,
            "loaded_at": datetime(2025, 3, 9, 2, 30),
            "raw_line": line,
        }
        for i, line in enumerate([header, *lines])
    ]
