"""Registry of all jobs, grouped by category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from walkshed.plans.access import distances, gyms, supply
from walkshed.plans.dashboard import export, layers, selection, summaries, tiles
from walkshed.plans.dashboard.refresh import city_dashboard_refresh
from walkshed.plans.geometry import assignment, borders, boundaries, outlines, overlaps
from walkshed.plans.learning import gym_names, income, segments, weights
from walkshed.plans.loads import (
    demographics,
    place_store,
    places,
    retention,
    uploads,
    warehouse,
)
from walkshed.plans.marts import (
    changes,
    city,
    gated,
    history,
    markets,
    national,
    refresh,
    releases,
)
from walkshed.plans.models import area_store, catalog, views
from walkshed.plans.quality import audited, audits, feeds, suite
from walkshed.plans.siting import groups, hot_spots, sites, what_if
from walkshed.streaming import place_changes, revisions

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Models": (
        views.city_boundaries_staging,
        views.city_places_staging,
        views.demographics_staging,
        views.gym_directory,
        views.demand_metrics,
        catalog.model_catalog_publish,
    ),
    "Marts": (
        city.city_mart_build,
        national.national_mart,
        area_store.bucketed_mart_build,
        national.mart_clustered_write,
        national.mart_geojson_extract,
        markets.market_marts_build,
        markets.market_edge_effects,
        gated.gated_market_build,
        refresh.mart_incremental_refresh,
        changes.mart_change_report,
        history.mart_history_backfill,
        releases.mart_release_restore,
    ),
    "Dashboard": (
        city_dashboard_refresh,
        selection.filter_options,
        selection.filtered_ranking,
        selection.top_opportunities,
        selection.market_top_opportunities,
        summaries.kpi_rollup,
        summaries.tier_summary,
        summaries.rating_summary,
        summaries.approx_score_percentiles,
        layers.colour_domains,
        layers.choropleth_layer,
        layers.area_labels,
        layers.gym_markers,
        layers.place_density_grid,
        tiles.map_tile_export,
        export.opportunity_csv_export,
    ),
    "Access": (
        distances.radius_pairs,
        distances.radius_counts,
        distances.nearest_gym,
        distances.nearest_gyms_list,
        distances.city_distance_matrix,
        distances.county_distance_bands,
        supply.access_by_gym_type,
        supply.facility_access,
        supply.shared_supply_access,
        supply.walkable_area_share,
        supply.gym_trade_areas,
        supply.approx_reachable_gyms,
        gyms.gym_catchments,
        gyms.gym_competition,
    ),
    "Geometry": (
        boundaries.boundary_validation,
        boundaries.area_centroids,
        boundaries.spherical_surface_measures,
        boundaries.oversized_areas,
        boundaries.boundary_self_crossings,
        overlaps.boundary_overlaps,
        outlines.area_outlines,
        outlines.simplified_outlines,
        borders.shared_border_topology,
        outlines.county_outlines_dissolve,
        assignment.place_area_assignment,
        assignment.category_supply,
    ),
    "Siting": (
        what_if.scenario_sweep,
        what_if.new_site_impact,
        sites.greedy_site_selection,
        sites.county_best_site,
        hot_spots.opportunity_hot_spots,
        groups.opportunity_zones,
        groups.gym_clusters,
        groups.duplicate_places,
        groups.duplicate_gym_effects,
    ),
    "Loads": (
        demographics.demographics_incremental_upsert,
        demographics.demographics_full_refresh,
        demographics.demographics_schema_sync,
        demographics.skipped_updates_audit,
        demographics.demographics_history,
        demographics.demand_as_of,
        places.place_feed_ingest,
        places.places_merge,
        place_store.places_spatial_store,
        uploads.manual_upload_load,
        uploads.correction_review,
        retention.retention_purge,
        warehouse.load_warehouse_export,
    ),
    "Streams": (
        place_changes.stream_feed_landing,
        place_changes.stream_gym_change_impact,
        place_changes.stream_radius_counts,
        place_changes.stream_gym_transitions,
        revisions.stream_demand_scores,
        revisions.stream_update_windows,
    ),
    "Quality": (
        suite.model_test_suite,
        audited.audited_model_build,
        suite.failed_check_records,
        audits.orphan_keys,
        audits.census_column_profile,
        audits.county_quality_score,
        feeds.feed_freshness,
        feeds.volume_anomalies,
        feeds.feed_schema_drift,
        feeds.daily_test_results,
    ),
    "Learning": (
        income.income_imputation,
        weights.demand_weight_fit,
        segments.area_segments,
        gym_names.uncategorised_gym_finder,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
