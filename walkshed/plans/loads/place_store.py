"""A single spatial store of all places with coordinates, used for regional extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from walkshed.config import PLACE_ID, Box
from walkshed.functions.places import PLACE_FIELDS
from walkshed.functions.sphere import POINT
from walkshed.plans.marts.markets import (
    MARKET_ID,
    select_markets,
    join_places_to_markets,
)
from walkshed.plans.models.staging import Models
from walkshed.sources.point_store import PointStore
from walkshed.sources.reader import Location
from walkshed.sources.scratch import resolve_output_folder
from walkshed.sources.table import Table

PLACE_STORE = "place_store"


def places_spatial_store(
    spark: SparkSession,
    source_dir: Location,
    output_dir: str | None = None,
    market_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Overwrite ``place_store``, clustered by location, and extract each market's places.

    Every place with coordinates is stored once, regardless of category or status. The layout is
    independent of the markets, so ``PointStore.read`` supports any other bounding box too.
    """
    models = Models(spark, source_dir)
    store = PointStore(
        Table(spark, resolve_output_folder(spark, output_dir), PLACE_STORE)
    )
    store.replace(models.place_rows.select(*PLACE_FIELDS), PLACE_ID)
    market_places = extract_market_places(store, select_markets(models, market_ids))
    return market_places.select(
        MARKET_ID, PLACE_ID, "place_name", "basic_category", "operating_status", *POINT
    )


def extract_market_places(store: PointStore, markets: DataFrame) -> DataFrame:
    """Join each stored place to every market whose bounding box contains it.

    Reads the store once, using the bounding box that encloses all markets.
    """
    bounds = markets.agg(
        *(expr(f"coalesce({field[:3]}({field}), 0)") for field in Box._fields)
    )
    return join_places_to_markets(markets, store.read(Box(*bounds.first())))
