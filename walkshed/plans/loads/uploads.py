"""Load manual corrections from CSV uploads. Invalid lines are quarantined, never repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_extract_all,
    when,
)

from walkshed.config import AREA_ID
from walkshed.functions import scoring
from walkshed.operators.frames import result
from walkshed.plans.models.staging import Models
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import materialize, resolve_output_folder
from walkshed.sources.table import Table

CORRECTIONS = "corrections"
UPLOAD_FIELDS = {
    AREA_ID: "string",
    "total_population": "bigint",
    "median_household_income": "bigint",
    "employed_population": "bigint",
    "note": "string",
}
_LINE_COLUMNS = ("upload_line_id", "file_name", "line_no", "loaded_at")
# Matches a comma and a quoted or unquoted field. Spark's CSV reader would accept an unclosed quote.
_CSV_FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"|(?!")[^,]*+)'


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse non-header CSV lines into typed fields, keeping the raw text of invalid lines.

    ``status`` is ``blank``, ``bad_shape``, ``bad_id``, ``bad_number`` or ``ok``.
    """
    unquote_expr = (
        """IF(left(f, 1) = '"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    status_expr = rf"""CASE
        WHEN raw_line = '' THEN 'blank'
        WHEN size(written) != {len(UPLOAD_FIELDS)} OR array_join(written, ',') != raw_line
            THEN 'bad_shape'
        WHEN fields[0] NOT RLIKE r'\A[0-9]{{12}}\z' THEN 'bad_id'
        WHEN exists(slice(fields, 2, 3), f -> f NOT RLIKE r'\A[0-9]{{0,18}}\z') THEN 'bad_number'
        ELSE 'ok' END"""
    field_exprs = (
        f"IF(status = 'ok', {sql_type}(nullif(get(fields, {i}), '')), NULL) AS {name}"
        for i, (name, sql_type) in enumerate(UPLOAD_FIELDS.items())
    )
    return (
        lines.filter("line_no != 1")
        .withColumn(
            "written",
            regexp_extract_all(expr("',' || raw_line"), lit(_CSV_FIELD_PATTERN)),
        )
        .withColumn("fields", expr(f"transform(written, f -> {unquote_expr})"))
        .withColumn("status", expr(status_expr))
        .selectExpr(
            *_LINE_COLUMNS,
            "status",
            *field_exprs,
            "IF(status = 'ok', NULL, raw_line) AS raw_line",
        )
    )


def manual_upload_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid uploaded lines into ``corrections`` and invalid ones into ``upload_quarantine``.

    Lines are keyed by file name and line number, so reloading a file is idempotent.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    parsed = materialize(
        parse_uploads(Sources(spark, source_dir).read("manual_uploads"))
    )
    key_columns = ["file_name", "line_no"]
    corrections_table = Table(spark, output_dir, CORRECTIONS).append_new(
        parsed.filter("status = 'ok'").drop("raw_line"), key_columns
    )
    quarantine_table = Table(spark, output_dir, "upload_quarantine").append_new(
        parsed.filter("status != 'ok'").drop(*UPLOAD_FIELDS), key_columns
    )
    stored_lines = corrections_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return stored_lines.select("upload_line_id", "status", *UPLOAD_FIELDS)


def correction_review(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview the effect of uploaded corrections on each area's demand score.

    Loads the uploads first. Each metric takes its latest non-null correction, falling back to the
    census value. Ids missing from the census are included with null scores.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    manual_upload_load(spark, source_dir, output_dir)
    metric_columns = [
        name for name, sql_type in UPLOAD_FIELDS.items() if sql_type == "bigint"
    ]
    latest_non_null = (
        "max_by({0}, struct(loaded_at, upload_line_id)) FILTER (WHERE {0} IS NOT NULL)"
    )
    corrections = (
        Table(spark, output_dir, CORRECTIONS)
        .read()
        .groupBy(AREA_ID)
        .agg(
            count("*").alias("lines"),
            *(
                expr(latest_non_null.format(name)).alias(f"new_{name}")
                for name in metric_columns
            ),
        )
    )
    score = when(
        col("pop_age_18_54").isNotNull(), scoring.demand_columns()["demand_score"]
    )
    review_df = (
        corrections.join(Models(spark, source_dir).demographics, AREA_ID, "left")
        .withColumn("census_demand_score", score)
        .withColumns({name: coalesce(f"new_{name}", name) for name in metric_columns})
        .withColumn("corrected_demand_score", score)
    )
    score_columns = ("census_demand_score", "corrected_demand_score")
    return result(review_df, AREA_ID, "lines", *metric_columns, *score_columns)
