"""Refresh all dashboard tables for one city in a single run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline_outer, lit
from pyspark.sql.types import NumericType

from walkshed.config import (
    AREA_ID,
    CITY,
    DEFAULT_FILTERS,
    RULES,
    Filters,
    Region,
    Rules,
)
from walkshed.functions import geojson
from walkshed.operators.concurrency import run_concurrently
from walkshed.plans.dashboard.export import export_areas
from walkshed.plans.dashboard.layers import (
    SCORE,
    labels,
    build_gym_markers,
    compute_metric_domains,
    get_color_ramp,
    with_fill_colors,
)
from walkshed.plans.dashboard.selection import (
    rank_top_areas,
    get_filter_options,
    matches_filters,
)
from walkshed.plans.dashboard.summaries import (
    compute_kpis,
    headline_labels,
    summarise_ratings,
    summarise_tiers,
)
from walkshed.plans.geometry.boundaries import EXCLUDED_AREAS
from walkshed.plans.marts.city import CITY_MART, store_city_mart
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table


def city_dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    region: Region = CITY,
    rules: Rules = RULES,
    filters: Filters = DEFAULT_FILTERS,
    metric: str = SCORE,
    show_gyms: bool = True,
    hide_oversized: bool = False,
) -> DataFrame:
    """Write all of a city's dashboard tables under ``dashboard/`` and return its KPIs.

    Reads the stored ``city_mart``, building it first if it does not exist. The map is coloured by
    ``metric``. ``hide_oversized`` also excludes the areas that ``oversized_areas`` wrote to the
    same output folder. Filter options and gym markers ignore the filters.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    models = Models(spark, source_dir, region, rules)
    mart_table = Table(spark, output_dir, CITY_MART)
    if not mart_table.exists():
        store_city_mart(models, output_dir)
    if (stored_region := mart_table.manifest().notes["region"]) != str(region):
        raise ValueError(
            f"{mart_table.path} is the mart of {stored_region}, not of {region}"
        )
    mart = mart_table.read().withColumn("shown", matches_filters(filters))
    if metric not in mart.columns or not isinstance(
        mart.schema[metric].dataType, NumericType
    ):
        raise ValueError(f"{metric} is not a numeric column of the mart")
    if hide_oversized:
        excluded = (
            Table(spark, output_dir, EXCLUDED_AREAS)
            .read()
            .withColumn("hidden", lit(True))
        )
        mart = mart.join(excluded, AREA_ID, "left").withColumn(
            "shown", expr("shown AND hidden IS NULL")
        )

    filtered = mart.filter("shown")
    kpis = compute_kpis(mart)
    dashboard_dir = f"{output_dir}/dashboard"

    def make_write_tasks(**tables: DataFrame) -> list[Callable[[], Table]]:
        return [
            partial(Table(spark, dashboard_dir, name).replace, df)
            for name, df in tables.items()
        ]

    def write_map() -> None:
        domain = materialize(compute_metric_domains(filtered, [metric]))
        layer = with_fill_colors(filtered, domain).select(
            AREA_ID,
            geojson.outline().alias("outline"),
            inline_outer("fills"),
            *map(expr, labels()),
        )
        legend = domain.withColumn("stops", lit(get_color_ramp(metric)))
        run_concurrently(spark, *make_write_tasks(area_layer=layer, map_legend=legend))

    write_tasks = make_write_tasks(
        headline_figures=kpis,
        headline_labels=headline_labels(kpis),
        filter_options=get_filter_options(mart),
        tier_summary=summarise_tiers(filtered),
        rating_summary=summarise_ratings(filtered),
        top_opportunities=rank_top_areas(filtered),
        gym_markers=build_gym_markers(models.gyms).filter(lit(show_gyms)),
    )
    run_concurrently(
        spark, write_map, *write_tasks, partial(export_areas, filtered, dashboard_dir)
    )
    return Table(spark, dashboard_dir, "headline_figures").read()
