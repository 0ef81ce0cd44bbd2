"""A small synthetic dataset covering the edge cases that the source schemas allow."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import (
    DOWNTOWN,
    area,
    area_tables,
    change_event,
    feed_line,
    market,
    multipolygon,
    place,
    polygon,
    demographic_update,
    square_ring,
    upload,
)

# County code -> (state, county name, centre, place count).
COUNTIES = {
    "06075": ("CA", "San Francisco County", DOWNTOWN, 70),
    "02016": ("AK", "Dateline County", (180.0, 52.0), 8),
    "02185": ("AK", "Polar County", (15.0, 89.97), 6),
    "32003": ("NV", "San Francisco County", (0.0, 0.0), 3),
    "32005": ("", "Gymless County", (-60.0, -40.0), 0),
}
STEP = 0.006


def build_edge_case_dataset(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    areas = _generate_areas(rng)
    places = _generate_places(rng)
    area_ids = [row["census_block_group"] for row in areas]
    return {
        **area_tables(*areas, areas[4], areas[4], areas[30]),
        "places": [*places, *places[:2], places[0]],
        "markets": [
            market(1, (-122.52, -122.35, 37.70, 37.84)),
            market(2, (-122.42, -122.35, 37.77, 37.84)),
            market(3, (179.9, 180.0, 51.0, 53.0), "Dateline County", "AK"),
            market(4, (179.9, -179.9, 51.0, 53.0), "Dateline County", "AK"),
            market(5, (-999.0, 999.0, 80.0, 999.0), "Polar County", "AK"),
            market(6, (0.0, 0.0, 0.0, 0.0), state="NV"),
            market(7, (-180.0, 180.0, -90.0, 90.0), "san francisco county"),
            market(8, (-61.0, -59.0, -41.0, -39.0), "Gymless County", ""),
        ],
        "demographic_updates": _generate_demographic_updates(rng, area_ids),
        "place_feed": _generate_change_feed(rng, places),
        "manual_uploads": upload(
            "a.csv", [f'{area_ids[0]},1,,3,"a, ""b"""', "", "1;2", "7,1,2,3,"]
        ),
        "score_scenarios": [
            {
                "scenario_id": n,
                "scenario_name": "-",
                "cohort_weight": Decimal("0.25"),
                "income_weight": Decimal(n) / 4,
                "employed_weight": Decimal("0.33"),
                "walk_radius_m": radius_m,
            }
            for n, radius_m in enumerate([0, 804, 804, 5000, 30_000_000])
        ],
        "facility_rules": [
            {
                "rule_id": n,
                "facility_kind": kind,
                "match_type": match_type,
                "term": term,
            }
            for n, (kind, match_type, term) in enumerate(
                [
                    ("gym", "basic_equals", "GYM"),
                    ("gym", "primary_contains", "gym"),
                    ("it's", "primary_contains", "%"),
                    ("trainer", "primary_contains", "s_t"),
                    ("unmatched", "sounds_like", "gym"),
                ]
            )
        ],
    }


def _wrapped(lon: float) -> float:
    return round((lon + 180) % 360 - 180, 7)


def _random_demographics(rng: random.Random) -> dict:
    return {
        "residents": rng.choice([None, 0, *range(900, 3000, 150)]),
        "cohort": rng.choice([None, 300, 500, 501, 900, 900]),
        "income": rng.choice([None, 75_000, 75_001, 243_000]),
        "employed": rng.choice([None, 300, 301, 857, 857]),
    }


def _generate_areas(rng: random.Random) -> list[dict]:
    areas = []
    for county_code, (state, county, (lon, lat), _) in COUNTIES.items():
        for n in range(24):
            centre = (_wrapped(lon + (n % 6 - 2.5) * STEP), lat + (n // 6 - 1.5) * STEP)
            geometry = polygon(square_ring(centre, STEP / 2)[:: rng.choice([1, -1])])
            area_id = f"{county_code}{n // 3:06d}{n % 3 + 1}"
            areas.append(
                area(
                    area_id,
                    geometry,
                    state=state,
                    county=county,
                    **_random_demographics(rng),
                )
            )
    x, y = -122.47, 37.73
    # Some of these GeoJSON strings are intentionally malformed.
    edge_cases = {
        "060750179021": polygon(
            square_ring((x, y), 0.02), square_ring((x + 0.01, y), 0.004)
        ),
        "060759000001": multipolygon(
            [square_ring((x + 0.01, y), 0.004)], [square_ring((-122.4, 37.8))]
        ),
        "060759000002": polygon(
            [[x, y], [x + 0.004, y + 0.004], [x + 0.004, y], [x, y + 0.001], [x, y]]
        ),
        "060759000003": None,
        "060759000004": polygon(square_ring(DOWNTOWN))[:-9],
        "060759000005": polygon(square_ring(DOWNTOWN)[:-1]),
    }
    null_region_area = area("060759000006", state=None, county=None)
    return [*areas, *(area(*item) for item in edge_cases.items()), null_region_area]


def _random_place(rng: random.Random, place_id: str, centre: tuple) -> dict:
    jittered_point = (
        _wrapped(centre[0] + rng.gauss(0, 0.006)),
        round(centre[1] + rng.gauss(0, 0.004), 7),
    )
    return place(
        place_id,
        rng.choice(
            [jittered_point] * 9 + [(_wrapped(centre[0] + 1e-4), centre[1] + 1e-4)] * 2
        ),
        rng.choice(["gym", "GYM", "fitness_studio", " gym", "cafe", None]),
        rng.choice(
            ["Iron Works", " iron works ", '<b>"É", 健身 🏋</b>', "", "Tea Room"]
        ),
        categories=rng.choice(
            [None, {"primary": "Fitness_Trainer"}, {"alternate": ["gym"]}]
        ),
        phones=rng.choice([None, [], [None, "555-0100"]]),
        operating_status=rng.choice(
            [None, "open", "open", "permanently_closed", "CLOSED"]
        ),
        confidence=rng.choice([None, 0.5, 0.9]),
    )


def _generate_places(rng: random.Random) -> list[dict]:
    places = [
        _random_place(rng, f"{county_code}-{n}", centre)
        for county_code, (*_, centre, count) in COUNTIES.items()
        for n in range(count)
    ]
    edge_case_points = [
        None,
        (None, 37.77),
        (181.0, 52.0),
        (float("nan"), 37.77),
        (-122.52, 37.84),
    ]
    edge_case_points += [
        (-165.0, 89.999),
        (40.0, 90.0),
        (-122.4601, 37.7301),
        (-122.4801, 37.7301),
    ]
    return [
        *places,
        *(place(f"odd-{n}", point) for n, point in enumerate(edge_case_points)),
        place("nameless", (-122.43, 37.7601), name=None),
        place("renamed", (-122.41, 37.7801), names={"common": [{"primary": "Short"}]}),
    ]


def _generate_demographic_updates(
    rng: random.Random, area_ids: list[str]
) -> list[dict]:
    rows = []
    for n in range(150):
        # The first timestamp falls in a daylight saving time gap (a nonexistent local time).
        loaded_at = datetime(2024, 3, 10, 2, 30) + timedelta(days=7 * (n // 4))
        updated_at = loaded_at - rng.choice(
            [timedelta(d, microseconds=m) for d in (0, 7, 98) for m in (0, 1)]
        )
        area_id = rng.choice(
            [area_ids[0], rng.choice(area_ids), rng.choice([None, None, *area_ids])]
        )
        updated_at_iso = None if n % 31 == 30 else updated_at.isoformat()
        rows.append(
            demographic_update(
                n,
                area_id,
                updated_at_iso,
                loaded_at.isoformat(),
                **_random_demographics(rng),
            )
        )
    return [*rows, *rows[::11], demographic_update(900, "999999999999", "2024-06-01")]


def _generate_change_feed(rng: random.Random, places: list[dict]) -> list[dict]:
    events = []
    for n in range(120):
        place_id = rng.choice(
            [places[0]["id"], rng.choice(places)["id"], f"new-{n % 9}"]
        )
        centre = rng.choice(list(COUNTIES.values()))[2]
        payload = place_id if n % 7 == 0 else _random_place(rng, place_id, centre)
        events.append(change_event(n, rng.randint(1, 9), payload))
    malformed_lines = [
        None,
        "",
        "[1]",
        '{"id": "x"',
        '{"id": 5}',
        '{"id": "x", "op": "touch"}',
    ]
    return [
        *events,
        *events[::13],
        *(feed_line(500 + n, text) for n, text in enumerate(malformed_lines)),
    ]
