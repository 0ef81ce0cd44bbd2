"""Renderer-agnostic map layer tables: colours, labels, markers and a density grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, expr, inline, lit

from walkshed.config import AREA_ID, DEFAULT_FILTERS, PLACE_ID, Filters
from walkshed.functions import colours, geojson, places
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN, WALKABLE_GYMS_COLUMN
from walkshed.operators.frames import with_columns_computed_once, union_all
from walkshed.operators.ordered import exact_quantiles
from walkshed.plans.dashboard.selection import matches_filters, shown_areas
from walkshed.plans.models.mart import MILES, mart_beside_boundaries
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

SCORE = "opportunity_score"

# Colour stops per metric, from lowest to highest value. Other metrics default to the score ramp.
RED, ORANGE, YELLOW, LIGHT_GREEN, GREEN = (
    "#ff0000",
    "#ffa500",
    "#ffff00",
    "#90ee90",
    "#008000",
)
COLOR_RAMPS = {
    SCORE: (RED, ORANGE, YELLOW, LIGHT_GREEN, GREEN),
    WALKABLE_GYMS_COLUMN: (RED, ORANGE, YELLOW, GREEN),
    MILES: (GREEN, YELLOW, ORANGE, RED),
}
# Density grid resolutions in cells per degree. Each divides the finest, so the grids nest.
GRIDS = (1, 8, 64)


def get_color_ramp(metric: str) -> list[str]:
    """Return the colour stops for a metric, defaulting to the score ramp."""
    return list(COLOR_RAMPS.get(metric, COLOR_RAMPS[SCORE]))


def compute_metric_domains(areas: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the colour scale bounds ``vmin`` and ``vmax`` for each metric.

    The score runs from its 5th to its 95th percentile, so that outliers do not dominate the scale.
    Counts and distances start at 0, and other metrics start at their minimum.
    """

    def compute_domain(metric: str) -> DataFrame:
        if metric == SCORE:
            return exact_quantiles(areas, [], metric, {"vmin": 0.05, "vmax": 0.95})
        vmin_expr = (
            f"IF(count({metric}) > 0, 0, NULL)"
            if metric in COLOR_RAMPS
            else f"min({metric})"
        )
        return areas.selectExpr(
            f"double({vmin_expr}) AS vmin", f"double(max({metric})) AS vmax"
        )

    return union_all(
        compute_domain(metric).select(lit(metric).alias("metric"), "*")
        for metric in metrics
    )


def with_fill_colors(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Add a ``fills`` array with the value, ramp position and colour of each metric.

    ``domains`` has one row per metric. It is collected and inlined into the plan as literals.
    """
    position_exprs, fills = {}, []
    for metric, vmin, vmax in domains.collect():
        position_col = f"{metric}_position"
        position_exprs[position_col] = colours.ramp_position(
            f"double({metric})", vmin, vmax
        )
        colour = colours.interpolate_colour(position_col, get_color_ramp(metric))
        fills.append(f"""struct('{metric}' AS metric, double({metric}) AS metric_value,
                       {position_col} AS ramp_position, {colour} AS fill)""")
    with_positions = with_columns_computed_once(df, **position_exprs)
    return with_positions.selectExpr(*df.columns, f"array({', '.join(fills)}) AS fills")


def labels() -> list[str]:
    """Return SQL expressions for an area's tooltip and popup fields.

    Integer fields are rounded half to even and formatted with thousands separators.
    """

    def format_integer(column: str) -> str:
        return f"format_number(bround({column}), 0)"

    return [
        f"concat('CBG: ', {AREA_ID}, ' | ', opportunity_tier) AS tooltip",
        f"{format_integer('total_population')} AS population_text",
        WALKABLE_GYMS_COLUMN,
        REACHABLE_GYMS_COLUMN,
        f"concat(cast({MILES} AS decimal(9, 2)), ' miles') AS nearest_text",
        "accessibility_rating",
        f"concat('$', {format_integer('median_household_income')}) AS income_text",
        f"{format_integer('pop_age_18_54')} AS working_age_text",
        f"{format_integer(SCORE)} AS score_text",
    ]


def build_gym_markers(gyms: DataFrame) -> DataFrame:
    """Build a marker per gym. Names are not escaped, so renderers must treat them as untrusted."""
    return gyms.selectExpr(
        PLACE_ID,
        "latitude",
        "longitude",
        "display_name AS tooltip",
        "concat('<b>', coalesce(display_name, ''), '</b><br>Type: ', gym_type) AS popup",
    )


def colour_domains(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Compute the colour scale domains for the three map metrics and for income."""
    metrics = [*COLOR_RAMPS, "median_household_income"]
    filtered = shown_areas(
        Models(spark, source_dir, mart_table=mart_table), filters, distances=True
    )
    return compute_metric_domains(materialize(filtered.select(*metrics)), metrics)


def choropleth_layer(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Write ``choropleth_layer``: each filtered area's outline and its colour per metric.

    A stored mart already includes boundaries, so no source is read when ``mart_table`` is set.
    """
    table = Table(spark, resolve_output_folder(spark, output_dir), "choropleth_layer")
    outline = geojson.outline().alias("outline")

    def write_layer(outlines: DataFrame, filtered: DataFrame) -> None:
        layer = with_fill_colors(
            outlines, compute_metric_domains(filtered, list(COLOR_RAMPS))
        )
        table.replace(layer.select(AREA_ID, "outline", "fills"))

    if mart_table:
        filtered = Table(spark, mart_table).read().filter(matches_filters(filters))
        write_layer(filtered.select(AREA_ID, *COLOR_RAMPS, outline), filtered)
    else:
        with mart_beside_boundaries(Models(spark, source_dir), outline) as (
            mart,
            parsed,
        ):
            filtered = mart.filter(matches_filters(filters)).select(
                AREA_ID, *parsed.address, *COLOR_RAMPS
            )
            filtered = materialize(filtered)
            write_layer(parsed.with_boundaries(filtered), filtered)
    return table.read().select(AREA_ID, inline("fills"))


def area_labels(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = DEFAULT_FILTERS,
    mart_table: str | None = None,
) -> DataFrame:
    """Format the tooltip and popup fields of every area that matches the filters."""
    filtered = shown_areas(
        Models(spark, source_dir, mart_table=mart_table), filters, distances=True
    )
    return filtered.selectExpr(AREA_ID, *labels())


def gym_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a map marker for every gym. Dashboard filters do not apply to markers."""
    return build_gym_markers(Models(spark, source_dir).gyms)


def place_density_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count places and gyms per grid cell at three resolutions, for views too wide for markers."""
    max_resolution = GRIDS[-1]
    fine_cells = (
        Models(spark, source_dir)
        .place_rows.filter(places.is_located())
        .select(
            PLACE_ID,
            expr(f"floor(longitude * {max_resolution}) AS x"),
            expr(f"floor(latitude * {max_resolution}) AS y"),
            places.is_gym().alias("is_gym"),
        )
        .distinct()
        .groupBy("x", "y")
        .agg(count("*").alias("places"), count_if("is_gym").alias("gyms"))
    )
    resolutions = lit(list(GRIDS)).cast("array<bigint>")
    cell_cols = (
        expr(f"floor({axis} * cells_per_degree / {max_resolution}) AS cell_{axis}")
        for axis in "xy"
    )
    return (
        fine_cells.withColumn("cells_per_degree", explode(resolutions))
        .groupBy("cells_per_degree", *cell_cols)
        .agg(F.sum("places").alias("place_count"), F.sum("gyms").alias("gym_count"))
    )
