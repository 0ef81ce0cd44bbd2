"""Build every market's mart with shared joins that include the market id in each join key."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from walkshed.config import AREA_ID, RULES, Box, Rules
from walkshed.functions.scoring import REACHABLE_GYMS_COLUMN, WALKABLE_GYMS_COLUMN
from walkshed.functions.sphere import POINT
from walkshed.operators.concurrency import (
    materialize_while,
    one_ahead,
    run_concurrently,
)
from walkshed.operators.containment import join_points_to_boxes
from walkshed.operators.frames import core_count, result
from walkshed.operators.point_index import PointIndex
from walkshed.plans.models.mart import DISTANCE_METERS, build_mart, index_gyms
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

MARKET_ID = "market_id"
MARKET_MARTS = "market_marts"
# Target number of areas per core in each batch. Limits the work lost if a run is interrupted.
AREAS_PER_CORE = 100_000


def select_markets(
    models: Models, market_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the markets with the given ids, or all markets if ``market_ids`` is None."""
    markets = models.sources.read("markets")
    return (
        markets
        if market_ids is None
        else markets.filter(col(MARKET_ID).isin(list(market_ids)))
    )


def join_areas_to_markets(markets: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each area to every market in its county."""
    return areas.join(markets.select(MARKET_ID, "state", "county"), ["state", "county"])


def join_places_to_markets(markets: DataFrame, places: DataFrame) -> DataFrame:
    """Join each place to every market whose bounding box contains it."""
    return join_points_to_boxes(places, markets.select(MARKET_ID, *Box._fields)).drop(
        *Box._fields
    )


def market_marts_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    market_ids: Sequence[int] | None = None,
    rules: Rules = RULES,
    batches: int | None = None,
) -> DataFrame:
    """Build marts for all or selected markets, each from its own county and bounding box.

    Only the built markets' rows in ``market_marts`` are replaced. Markets are processed in id order,
    in ``batches`` with roughly equal area counts; by default the batch count is derived from the
    number of areas. Each batch is committed with a checkpoint for its market selection while the
    next is being built. Repeating an interrupted call resumes from that checkpoint, even if other
    builds with the same rules ran in between. With different rules, the build starts over.
    """
    if batches is not None and batches < 1:
        raise ValueError("there must be at least one batch")
    table = Table(spark, resolve_output_folder(spark, output_dir), MARKET_MARTS)
    models = Models(spark, source_dir, rules=rules)
    selection_key = (
        "all" if market_ids is None else ",".join(map(str, sorted(market_ids)))
    )
    markets = pending_markets = select_markets(models, market_ids)
    rules_digest = hashlib.sha256(rules.to_json().encode()).hexdigest()[:16]
    metadata = table.manifest().notes if table.exists() else {}
    # Discard checkpoints for other rules, as this build may overwrite the markets they cover.
    checkpoints = metadata.get("done_up_to", {}).get(rules_digest, {})
    if (last_committed_id := checkpoints.pop(selection_key, None)) is not None:
        pending_markets = markets.filter(col(MARKET_ID) > last_committed_id)
    pending_areas = join_areas_to_markets(
        pending_markets, models.sources.read("area_boundaries")
    )
    (areas, gym_index), batch_boundaries = run_concurrently(
        spark,
        lambda: _prepare_market_inputs(pending_markets, models),
        lambda: _compute_batch_boundaries(pending_areas, batches),
    )

    def build_batch(
        after_id: int | None, last_id: int | None
    ) -> tuple[DataFrame, DataFrame]:
        out_of_range = (col(MARKET_ID) <= lit(after_id)) | (
            col(MARKET_ID) > lit(last_id)
        )
        in_batch = ~out_of_range.eqNullSafe(True)
        batch_gym_index = gym_index.restricted_to(gym_index.targets.filter(in_batch))
        return build_mart(
            areas.filter(in_batch), batch_gym_index, rules
        ), pending_markets.filter(in_batch)

    batch_tasks = [
        partial(build_batch, *bounds)
        for bounds in zip([None, *batch_boundaries], [*batch_boundaries, None])
    ]
    with one_ahead(spark, batch_tasks) as batch_results:
        for last_id, (marts, batch_markets) in zip(
            [*batch_boundaries, None], batch_results
        ):
            delete_keys = batch_markets.select(MARKET_ID)
            if last_id is None and market_ids is None and table.exists():
                removed_markets = (
                    table.read()
                    .select(MARKET_ID)
                    .distinct()
                    .join(markets, MARKET_ID, "left_anti")
                )
                delete_keys = delete_keys.union(removed_markets)
            updated_checkpoints = (
                checkpoints
                if last_id is None
                else checkpoints | {selection_key: last_id}
            )
            checkpoints_by_rules = (
                {rules_digest: updated_checkpoints} if updated_checkpoints else {}
            )
            table.upsert(
                marts, [MARKET_ID], clear=delete_keys, done_up_to=checkpoints_by_rules
            )

    return result(
        table.read(),
        MARKET_ID,
        AREA_ID,
        "demand_score",
        REACHABLE_GYMS_COLUMN,
        WALKABLE_GYMS_COLUMN,
        DISTANCE_METERS,
        "nearest_gym_name",
        "accessibility_rating",
        "is_underserved",
        "opportunity_score",
        "opportunity_tier",
    )


def market_marts(markets: DataFrame, models: Models) -> DataFrame:
    """Build the marts for the given markets."""
    return build_mart(*_prepare_market_inputs(markets, models), models.rules)


def _prepare_market_inputs(
    markets: DataFrame, models: Models
) -> tuple[DataFrame, PointIndex]:
    """Materialize each market's areas and index its gyms in one pass over the sources."""
    counties = markets.select("state", "county").distinct()
    return materialize_while(
        join_areas_to_markets(markets, models.in_counties(counties).areas),
        lambda: index_gyms(
            join_places_to_markets(markets, models.gyms), models.rules, by=[MARKET_ID]
        ),
    )


def _compute_batch_boundaries(areas: DataFrame, batches: int | None) -> list[int]:
    """Return the last market id of each batch except the final one."""
    batches = batches or math.ceil(areas.count() / AREAS_PER_CORE / core_count(areas))
    if batches < 2:
        return []
    quantiles = [batch / batches for batch in range(1, batches + 1)]
    return sorted(
        set(areas.agg(percentile_approx(MARKET_ID, quantiles)).first()[0] or [])
    )[:-1]


def market_edge_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """List areas whose gym access is understated because a market's bounding box excludes gyms."""
    models = Models(spark, source_dir)
    markets = select_markets(models)
    areas, gyms = materialize_while(
        models.areas, lambda: materialize(models.gyms.select(*POINT))
    )
    market_gym_index, national_gym_index = run_concurrently(
        spark,
        lambda: index_gyms(
            join_places_to_markets(markets, gyms), by=[MARKET_ID], nearest=False
        ),
        lambda: index_gyms(gyms, nearest=False),
    )
    return (
        build_mart(join_areas_to_markets(markets, areas), market_gym_index)
        .alias("local")
        .join(build_mart(areas, national_gym_index).alias("national"), AREA_ID)
        .selectExpr(
            MARKET_ID,
            AREA_ID,
            f"national.{REACHABLE_GYMS_COLUMN} - local.{REACHABLE_GYMS_COLUMN} AS hidden_within_1_mile",
            f"national.{WALKABLE_GYMS_COLUMN} - local.{WALKABLE_GYMS_COLUMN} AS hidden_within_half_mile",
            "local.opportunity_tier AS market_tier",
            "national.opportunity_tier AS national_tier",
            "double(local.opportunity_score - national.opportunity_score) AS score_overstated_by",
        )
        .filter("hidden_within_1_mile > 0")
    )
