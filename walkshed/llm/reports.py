"""Reports that run each operator on a full source table and return a compact result per row.

The source is a directory of Parquet tables, or ``catalog:<database>``, containing ``documents``
(``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``), ``benchmark`` (``item_id``, ``text``),
``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``,
``label``). Long outputs are reported as SHA-256 digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    lit,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from walkshed.llm.decontamination import find_contamination
from walkshed.llm.embeddings import quantise_embeddings
from walkshed.llm.hard_negatives import mine_hard_negatives
from walkshed.llm.html_extraction import extract_main_text
from walkshed.llm.jaccard_join import near_duplicates
from walkshed.llm.language_model import train_language_model
from walkshed.llm.quality import score_quality
from walkshed.llm.sharding import assign_balanced_shards
from walkshed.llm.shingle_sets import Resemblance
from walkshed.llm.substring_dedup import remove_duplicate_substrings
from walkshed.llm.token_counts import count_tokens
from walkshed.llm.tokenization import encode
from walkshed.llm.toxicity import fit_toxicity
from walkshed.llm.warc import read_pages, write_archives
from walkshed.llm.whitening import fit_whitening
from walkshed.sources.reader import Sources
from walkshed.sources.scratch import resolve_output_folder


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Report the bytes removed from each document by 200-byte substring deduplication."""
    return remove_duplicate_substrings(
        _read_documents(spark, source), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity on four-word shingles."""
    clustered = near_duplicates(
        _read_documents(spark, source), Resemblance(width=4, percent=85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's contaminated word count and matched benchmark items by 10-gram."""
    benchmark = Sources(spark, source).read_all_columns("benchmark")
    return find_contamination(
        _read_documents(spark, source), benchmark, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(items AS array<string>))), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels."""
    docs = _read_documents(spark, source)
    labels = Sources(spark, source).read_all_columns("labels")
    scored = fit_toxicity(docs, labels.filter(~_is_holdout(5))).score(docs)
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", _is_holdout(5).alias("held_out"), "score", predicted)


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return encode(_read_documents(spark, source), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 90% of the documents."""
    docs = _read_documents(spark, source).withColumn("held_out", _is_holdout(10))
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scored = model.score(docs)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and list the stored records."""
    archive_dir = f"{resolve_output_folder(spark, output)}/archives"
    write_archives(
        Sources(spark, source).read_all_columns("pages"),
        archive_dir,
        min_revisit_bytes=0,
    )
    records = read_pages(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's text statistics, quality probability and filter decision."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(_read_documents(spark, source))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    docs = _read_documents(spark, source).selectExpr(
        "*", "crc32(binary(coalesce(text, ''))) AS text_crc32"
    )
    return assign_balanced_shards(
        docs, shards=8, keep=["doc_id", "text_crc32"]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = (
        Sources(spark, source)
        .read_all_columns("pages")
        .select("page_id", "url", "html")
    )
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def training_triples(spark: SparkSession, source: str) -> DataFrame:
    """Mine ten hard negatives for each of five positives, using every hundredth id as an anchor."""
    return mine_hard_negatives(
        _read_embeddings(spark, source), expr("vec_id % 100 = 0")
    )


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Project each quantised embedding onto the top four principal components and whiten it.

    ``deviation`` is the squared distance from the mean of the ``n`` distinct vectors, times ``n``
    squared. It is an integer, or null on 64-bit overflow.
    """
    quantised = quantise_embeddings(
        _read_embeddings(spark, source).select("vec_id", "embedding"), scale=256
    )
    model = fit_whitening(quantised, components=4)
    n = lit(model.count).cast("long")
    scaled_diffs = zip_with(
        "embedding",
        lit(model.sums.tolist()).cast("array<long>"),
        lambda value, total: try_subtract(
            try_multiply(n, coalesce(value, lit(0))), total
        ),
    )
    deviation = aggregate(
        scaled_diffs, n * 0, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened = model.apply(quantised).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.selectExpr("vec_id", "deviation", "posexplode(whitened)").select(
        "vec_id",
        expr("pos + 1 AS component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def document_lengths(spark: SparkSession, source: str, limit: int = 1024) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    return count_tokens(_read_documents(spark, source)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {int(limit)} AS over_limit",
    )


REPORTS = {
    report.__name__: report
    for report in (
        archived_pages,
        page_texts,
        quality_verdicts,
        toxicity_scores,
        language_model_scores,
        near_duplicate_components,
        repeated_bytes,
        benchmark_overlap,
        token_digests,
        document_lengths,
        shard_manifest,
        training_triples,
        whitened_embeddings,
    )
}


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return Sources(spark, source).read_all_columns("documents").select("doc_id", "text")


def _read_embeddings(spark: SparkSession, source: str) -> DataFrame:
    return Sources(spark, source).read_all_columns("embeddings")


def _is_holdout(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``n_folds`` folds, or null for a null id."""
    return expr(f"crc32(binary(string(doc_id))) % {n_folds} = 0")
