"""CSV export of the dashboard table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walkshed.config import DEFAULT_FILTERS, Filters
from walkshed.operators.frames import result
from walkshed.plans.dashboard.selection import shown_areas
from walkshed.plans.models.mart import ranking_order
from walkshed.plans.models.staging import Models
from walkshed.sources.csv_export import CsvExport
from walkshed.sources.scratch import materialize, resolve_output_folder

# The exported columns and their headers.
CSV_HEADERS = {
    "census_block_group": "Census Block",
    "opportunity_tier": "Opportunity",
    "total_population": "Population",
    "gyms_within_half_mile": "Gyms (0.5mi)",
    "gyms_within_1_mile": "Gyms (1mi)",
    "distance_to_nearest_gym_miles": "Distance (mi)",
    "accessibility_rating": "Accessibility",
    "median_household_income": "Med Income",
    "opportunity_score": "Opportunity Score",
}


def export_areas(
    shown: DataFrame, output_dir: str, database: str | None = None
) -> CsvExport:
    """Overwrite ``opportunities_csv`` with materialized mart rows, highest ranked first."""
    export = CsvExport(shown.sparkSession, output_dir, "opportunities_csv", database)
    return export.replace(shown.orderBy(*ranking_order()), CSV_HEADERS)


def opportunity_csv_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Export the filtered areas as CSV with display headers, then read back and return the output."""
    filtered_areas = shown_areas(
        Models(spark, source_dir, mart_table=mart_table), filters, distances=True
    )
    materialized_areas = materialize(filtered_areas.select(*CSV_HEADERS))
    return result(
        export_areas(
            materialized_areas, resolve_output_folder(spark, output_dir), database
        ).read()
    )
