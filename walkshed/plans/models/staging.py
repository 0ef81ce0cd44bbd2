"""Transform the raw sources into demand-scored areas and a gym directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from walkshed.config import AREA_ID, PLACE_ID, RULES, Region, Rules
from walkshed.functions import geojson, places, scoring, surface
from walkshed.operators.frames import join_lookup, ensure_min_partitions
from walkshed.operators.parked import ADDRESS_COLUMNS, parked
from walkshed.sources.reader import Location, Sources

CODE_COLUMNS = ("state_fips", "county_fips", "tract_code", "block_group")
BOUNDARY_COLUMNS = (
    AREA_ID,
    "state",
    "county",
    *CODE_COLUMNS,
    "geometry_json",
    "geography IS NOT NULL AS has_geography",
)
DEMOGRAPHIC_COLUMNS = (
    "total_population",
    "pop_age_18_54",
    "median_household_income",
    "employed_population",
)
DEMAND_COLUMNS = (
    AREA_ID,
    "state",
    "county",
    "total_population",
    "pop_age_18_54",
    "pct_prime_gym_age",
    "median_household_income",
    "employed_population",
    "demand_score",
    "is_high_demand_area",
)
GYM_COLUMNS = (
    PLACE_ID,
    "display_name",
    "basic_category",
    "primary_category",
    "address",
    "phone",
    "website",
    "operating_status",
    "confidence_score",
    "longitude",
    "latitude",
    "gym_type",
)
_LOCATION_COLUMNS = (AREA_ID, "state", "county", "longitude", "latitude")


def with_parsed_boundary(raw: DataFrame) -> DataFrame:
    """Add the ``parse_boundary`` result as a ``parsed`` column, unless it already exists."""
    if "parsed" in raw.columns:
        return raw
    return raw.withColumn("parsed", expr(geojson.parse_boundary("geometry")))


def stage_boundaries(raw: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add each boundary's ``geography`` and centroid. Both are null for invalid boundaries."""
    df = with_parsed_boundary(raw)
    centroid = ["parsed.longitude", "parsed.latitude"]
    if rules.spherical_centroids:
        df = df.withColumn(
            "on_sphere", expr(surface.measure("parsed.geography.coordinates"))
        )
        centroid = surface.centre("on_sphere")
    staged = df.selectExpr("*", "parsed.geography", *centroid).drop(
        "parsed", "on_sphere"
    )
    return staged.withColumnRenamed("geometry", "geometry_json")


def with_geography(areas: DataFrame) -> DataFrame:
    """Add ``geography`` to areas that already have ``geometry_json`` and a centroid.

    Re-parsing the GeoJSON at the end is cheaper than carrying parsed geometries through the joins.
    """
    geography_expr = (
        f"IF(longitude IS NULL, NULL, {geojson.parse_geometry('geometry_json')})"
    )
    return areas.withColumn("geography", expr(geography_expr))


def stage_demographics(
    age: DataFrame, income: DataFrame, employment: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return demographics for every area in the age table, null where other tables lack a match."""
    columns = (
        column.alias(name)
        for name, column in scoring.demographic_columns(rules).items()
    )
    return (
        age.join(income, AREA_ID, "left")
        .join(employment, AREA_ID, "left")
        .select(AREA_ID, *columns)
        .withColumn("pct_prime_gym_age", scoring.prime_age_percent())
    )


def flatten_places(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the nested fields in use into top-level columns, with the point as ``geography``."""
    fields = (
        f"{places.nested_field(path)} AS {name}"
        for name, (_, path) in places.PLACE_FIELDS.items()
    )
    return raw.selectExpr(*fields, "geometry AS geography", *extra_columns)


def select_gyms(flat_places: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Filter places to gyms and add ``display_name`` and ``gym_type``."""
    return with_gym_labels(flat_places.filter(places.is_gym(rules)), rules)


def with_gym_labels(flat_places: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add ``display_name`` and ``gym_type`` to each place, whether or not it is a gym."""
    return flat_places.withColumns(
        {
            "display_name": coalesce("common_name", "place_name"),
            "gym_type": places.gym_type(rules),
        }
    )


def select_populated_areas(areas: DataFrame, demographics: DataFrame) -> DataFrame:
    """Join areas to their demographics, keeping only populated areas."""
    # Use a sort-merge join: both sides have one row per area, and boundaries are far larger than
    # their compressed file size suggests.
    return areas.join(
        demographics.filter("total_population > 0").hint("merge"), AREA_ID
    )


def score_demand(
    boundaries: DataFrame, demographics: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return populated areas with their demographics, demand score and high-demand flag."""
    return select_populated_areas(boundaries, demographics).withColumns(
        scoring.demand_columns(rules)
    )


@dataclass(frozen=True)
class Models:
    """Lazily evaluated models over the sources, optionally filtered to one region.

    Source rows are deduplicated unless ``keep_repeats`` is set so that checks can find duplicates.
    ``mart_table`` names a stored mart for reports to read instead of building one.
    """

    spark: SparkSession
    source_dir: Location
    region: Region | None = None
    rules: Rules = RULES
    keep_repeats: bool = False
    counties: DataFrame | None = None
    mart_table: str | None = None
    # Set by ``parsed_once``: the stored boundaries and the extra join keys used to look them up.
    stored: DataFrame | None = None
    address: tuple[str, ...] = ()

    def in_counties(self, counties: DataFrame) -> Models:
        """Return a copy whose areas are limited to the given ``state`` and ``county`` pairs."""
        return replace(self, counties=counties)

    @contextmanager
    def parsed_once(self, *columns: str | Column) -> Iterator[Models]:
        """Yield a copy that parses each boundary once and retains the given boundary ``columns``.

        Boundaries stay in the partitions they were read into and only centroids are shuffled.
        ``with_boundaries`` joins the narrow results back to them. Results must be written inside
        the ``with`` block.
        """
        staged = stage_boundaries(self.raw_boundaries, self.rules).select(
            *_LOCATION_COLUMNS, *columns
        )
        if self._from_area_store:
            yield replace(self, stored=staged)
        else:
            with parked(staged) as stored:
                yield replace(self, stored=stored, address=ADDRESS_COLUMNS)

    def with_boundaries(self, areas: DataFrame) -> DataFrame:
        """Join the ``parsed_once`` columns onto rows that still have their ``address`` keys."""
        boundaries = self.stored.drop(*_LOCATION_COLUMNS[1:]).hint("merge")
        return areas.join(boundaries, [*self.address, AREA_ID]).drop(*self.address)

    @cached_property
    def sources(self) -> Sources:
        """The reader for the source tables."""
        return Sources(self.spark, self.source_dir)

    @cached_property
    def raw_boundaries(self) -> DataFrame:
        """The region's raw boundary rows, partitioned for parallel parsing."""
        raw = (
            self._boundary_scan
            if self._from_area_store
            else ensure_min_partitions(self._boundary_scan, AREA_ID)
        )
        if self.counties is None:
            return raw
        return join_lookup(raw, self.counties, ["state", "county"], "left_semi")

    @cached_property
    def boundaries(self) -> DataFrame:
        """Every area with its GeoJSON, parsed boundary and centroid."""
        return stage_boundaries(self._once(self.raw_boundaries, AREA_ID), self.rules)

    @cached_property
    def centroids(self) -> DataFrame:
        """Every area with its centroid, parsed before deduplication to avoid a geometry shuffle."""
        staged = self.stored
        if staged is None:
            staged = stage_boundaries(self.raw_boundaries, self.rules)
        return self._once(staged.select(*_LOCATION_COLUMNS, *self.address), AREA_ID)

    @cached_property
    def shapes(self) -> DataFrame:
        """The ``geography``, ``size_deg2`` and centroid of each area with a valid boundary."""
        # Filtering on the parsed column instead would make Spark parse every boundary twice.
        return with_parsed_boundary(
            self._once(self.raw_boundaries, AREA_ID)
        ).selectExpr(
            AREA_ID, "inline(filter(array(parsed), shape -> shape.status = 'valid'))"
        )

    @cached_property
    def demographics(self) -> DataFrame:
        """Census demographics for each area."""
        age = self.sources.read("census_age")
        if self.region:
            age = age.join(self._boundary_scan, AREA_ID, "left_semi")
        income, employment = map(
            self.sources.read, ("census_income", "census_employment")
        )
        return stage_demographics(age, income, employment, self.rules)

    @cached_property
    def place_rows(self) -> DataFrame:
        """All source place rows, flattened, with no location filter or deduplication."""
        return flatten_places(self.sources.read("places"))

    @cached_property
    def places(self) -> DataFrame:
        """Places in the region's bounding box, or all with coordinates if no region is set."""
        return self._once(self._place_rows_in_box, PLACE_ID)

    @cached_property
    def gyms(self) -> DataFrame:
        """Places classified as gyms."""
        return self._once(select_gyms(self._place_rows_in_box, self.rules), PLACE_ID)

    @cached_property
    def demand(self) -> DataFrame:
        """Populated areas with demand scores and boundaries."""
        return score_demand(
            self.boundaries.drop(*CODE_COLUMNS), self.demographics, self.rules
        )

    @cached_property
    def areas(self) -> DataFrame:
        """Populated areas with demand scores and centroids, without boundaries."""
        return score_demand(self.centroids, self.demographics, self.rules)

    @cached_property
    def head_counts(self) -> DataFrame:
        """Total and prime-age population per area, for jobs that need only the census age table."""
        columns = scoring.demographic_columns(self.rules)
        return self.sources.read("census_age").select(
            AREA_ID,
            *(
                columns[name].alias(name)
                for name in ("total_population", "pop_age_18_54")
            ),
        )

    @cached_property
    def residents(self) -> DataFrame:
        """Populated areas with centroids and population counts."""
        return select_populated_areas(self.centroids, self.head_counts)

    def with_boundary_text(self, areas: DataFrame) -> DataFrame:
        """Add each area's ``geometry_json``."""
        geometries = self.raw_boundaries.selectExpr(
            AREA_ID, "geometry AS geometry_json"
        )
        return areas.join(geometries.dropDuplicates([AREA_ID]).hint("merge"), AREA_ID)

    @cached_property
    def _from_area_store(self) -> bool:
        return self.sources.is_bucketed("area_boundaries")

    @cached_property
    def _boundary_scan(self) -> DataFrame:
        raw = self.sources.read("area_boundaries")
        if self._from_area_store:
            raw = self.sources.read_all_columns("area_boundaries").select(
                *raw.columns, "parsed"
            )
        if self.region:
            return raw.filter(
                (raw.state == self.region.state) & (raw.county == self.region.county)
            )
        return raw

    @property
    def _place_rows_in_box(self) -> DataFrame:
        bbox = self.region.box if self.region else places.WORLD
        return self.place_rows.filter(places.in_box(bbox))

    def _once(self, df: DataFrame, key: str) -> DataFrame:
        return df if self.keep_repeats else df.dropDuplicates([key])
