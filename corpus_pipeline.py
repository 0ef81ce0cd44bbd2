"""Corpus pipeline that chains the ``walkshed.llm`` cleaning steps, from raw documents to token ids.

Each stage takes the session, the previous stage's output, and the source directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. Null and
empty texts pass through every stage and produce no tokens, long texts are not truncated, and empty
input gives empty output. Nulls in other columns, and extra columns of any name, are preserved.
Duplicate rows are treated identically, and only the near-duplicate stage deduplicates them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from walkshed.llm.decontamination import without_contamination
from walkshed.llm.jaccard_join import deduplicate_near_duplicates
from walkshed.llm.shingle_sets import Resemblance
from walkshed.llm.substring_dedup import remove_duplicate_substrings
from walkshed.llm.tokenization import encode
from walkshed.llm.toxicity import fit_toxicity
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import materialize_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Keep all if there are no labels."""
    labels_df = Sources(spark, sf_dir).read_all_columns("labels")
    return fit_toxicity(docs, labels_df).without_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each group of exact or near duplicates."""
    return deduplicate_near_duplicates(docs, Resemblance(width=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate substrings of 200 bytes or more and update ``n_chars``.

    Drop a document if the removal leaves only whitespace. Unaffected documents pass through as is.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(struct("*").withField("text", lit("")).alias("row"), "text"),
        length=200,
        whole_characters=True,
    )
    is_unchanged = size("spans") == 0
    remaining_text = col("kept").cast("string")
    row = col("row").withField(
        "text", when(is_unchanged, col("text")).otherwise(remaining_text)
    )
    if "n_chars" in docs.columns:
        length = when(is_unchanged, col("row.n_chars")).otherwise(
            F.length(remaining_text)
        )
        row = row.withField("n_chars", length)
    return (
        deduped_df.filter(is_unchanged | remaining_text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return without_contamination(
        docs, Sources(spark, sf_dir).read_all_columns("benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ``ids`` and ``n_tokens``, overwriting these columns if present."""
    return encode(docs).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple] = STAGES
) -> DataFrame:
    """Apply the stages to the ``documents`` table in order.

    Each intermediate result is materialized as Parquet and deleted once the next stage has run.
    """
    if not stages:
        return Sources(spark, sf_dir).read_all_columns("documents")
    *upstream_stages, (_, last_stage) = stages
    return materialize_with_cleanup(
        lambda: last_stage(spark, run(spark, sf_dir, upstream_stages), sf_dir)
    )
