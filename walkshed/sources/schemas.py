"""Declared schemas of the source tables.

Ids are strings to preserve leading zeros. The census tables may have thousands of additional
columns, in any letter case; the models only read those declared here.
"""

from __future__ import annotations

from collections.abc import Iterable

from walkshed.config import RULES


def _bigint_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _age_bands_ddl(bands: Iterable[int]) -> str:
    return _bigint_columns_ddl(f"b01001e{band}" for band in bands)


SCHEMAS = {
    "area_boundaries": """
        census_block_group string, state string, county string, state_fips string,
        county_fips string, tract_code string, block_group string, geometry string""",
    "census_age": f"census_block_group string, {_age_bands_ddl(range(1, 50))}",
    "census_income": "census_block_group string, b19013e1 bigint",
    "census_employment": f"""
        census_block_group string, {_bigint_columns_ddl(f"b23025e{line}" for line in range(1, 8))}""",
    "places": """
        id string, geometry struct<lon: double, lat: double>,
        names struct<primary: string, common: array<struct<primary: string>>>,
        categories struct<primary: string, alternate: array<string>>, basic_category string,
        addresses array<struct<freeform: string>>, phones array<string>, websites array<string>,
        operating_status string, confidence double""",
    "markets": """
        market_id bigint, market_name string, state string, county string,
        min_lon double, max_lon double, min_lat double, max_lat double""",
    "demographic_updates": f"""
        update_id bigint, census_block_group string,
        updated_at timestamp_ntz, loaded_at timestamp_ntz,
        {_age_bands_ddl([1, *RULES.cohort_bands])},
        {_bigint_columns_ddl(["b19013e1", "b23025e3", "b19013m1", "b19001e1"])}""",
    "place_feed": "line_id bigint, file_name string, loaded_at timestamp_ntz, payload string",
    "manual_uploads": """
        upload_line_id bigint, file_name string, line_no bigint, loaded_at timestamp_ntz,
        raw_line string""",
    "score_scenarios": """
        scenario_id bigint, scenario_name string, cohort_weight decimal(3, 2),
        income_weight decimal(3, 2), employed_weight decimal(3, 2), walk_radius_m bigint""",
    "facility_rules": "rule_id bigint, facility_kind string, match_type string, term string",
}
# Tables with one row per area.
AREA_TABLES = ("area_boundaries", "census_age", "census_income", "census_employment")
