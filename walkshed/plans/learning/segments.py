"""Customer segmentation for matching gym types to neighbourhood types."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from walkshed.config import AREA_ID
from walkshed.operators.kmeans import distance_to_centre, kmeans
from walkshed.plans.models.staging import Models
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

FEATURES = {
    "prime_age_percent": "pct_prime_gym_age",
    "household_income": "double(median_household_income)",
    "employed_share": "employed_population / total_population",
}


def area_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster areas by age, income and employment, excluding those with missing features.

    Features are standardised before running k-means. The centroids are written to
    ``segment_centres`` in the original feature units.
    """
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    areas = materialize(
        Models(spark, source_dir).demand.selectExpr(AREA_ID, *feature_exprs).dropna()
    )
    feature_stats = areas.selectExpr(
        *(
            f"struct(avg({f}), IF(min({f}) < max({f}), stddev_pop({f}), NULL))"
            for f in FEATURES
        )
    ).first()
    # Round to ten significant digits so the result does not depend on summation order.
    scaled_columns = {
        f"scaled_{name}": F.expr(
            f"({name} - ({mean:.9e})) / {stddev:.9e}" if stddev else "0D"
        )
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    }
    areas = areas.withColumns(scaled_columns)
    if feature_stats[0][0] is None:
        segment = F.expr("1L")
        centroids = np.zeros((1, len(FEATURES)))
    else:
        segment, centroids = kmeans(areas, list(scaled_columns), count)
    areas = areas.withColumn("segment", segment)

    Table(spark, resolve_output_folder(spark, output_dir), "segment_centres").replace(
        areas.groupBy("segment").agg(
            F.count("*").alias("areas"), *(avg(name).alias(name) for name in FEATURES)
        )
    )
    distance = distance_to_centre(list(scaled_columns), centroids, "segment")
    return areas.select(AREA_ID, "segment", distance.alias("distance_to_centre"))
