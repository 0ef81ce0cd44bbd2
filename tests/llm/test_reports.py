"""Tests for the table-level reports and the pipeline on sample, synthetic and empty tables."""

import base64
import hashlib
import html
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_in_order,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, run_sql
from walkshed.llm import reports
from walkshed.llm.__main__ import main
from walkshed.plain_sql import load_statement

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, kept string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def write_source_tables(spark, source_dir, **rows):
    for table, schema in TABLE_SCHEMAS.items():
        create_df(spark, rows.get(table, []), schema).write.parquet(
            f"{source_dir}/{table}.parquet"
        )
    return str(source_dir)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_source_tables(spark, tmp_path_factory.mktemp("no_rows"))


@pytest.mark.parametrize("report", [*reports.REPORTS.values(), corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, no_rows, report):
    assert report(spark, no_rows).collect() == []


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_components", "training_triples"]
)
def test_reports_match_plain_sql(spark, sample_dir, name):
    assert_same_rows(
        reports.REPORTS[name](spark, sample_dir),
        run_sql(load_statement(name), sample_dir),
    )


def test_predictions_match_sample_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumnRenamed(
        "quality", "good"
    )
    toxicity = (
        reports.toxicity_scores(spark, sample_dir)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    quality = reports.quality_verdicts(spark, sample_dir).join(labels, "doc_id")
    quality = quality.filter("NOT base_failed")

    true_positives, false_negatives, false_positives = toxicity.selectExpr(
        *(
            f"count_if({condition})"
            for condition in (
                "predicted + toxic = 2",
                "predicted < toxic",
                "predicted > toxic",
            )
        )
    ).first()
    assert true_positives > false_negatives and false_positives == 0
    assert quality.selectExpr("avg(int(int(kept) = good))").first()[0] > 0.98


def test_report_digests_match_outputs(spark, tmp_path):
    source = write_source_tables(
        spark, tmp_path, documents=[(1, "A cat"), (2, f"é{'x' * 201}!")]
    )

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(max(reports.repeated_bytes(spark, source).collect())) == (
        2,
        204,
        201,
        1,
        sha256_hex("é!"),
    )
    token_row = min(reports.token_digests(spark, source).collect())
    assert tuple(token_row) == (
        1,
        2,
        sha256_hex("320 2368"),
        sha256_hex("a</w> cat</w>"),
    )


def test_report_holdout_splits_totals_and_checksums(spark, tmp_path):
    texts = {n: generate_text(n % 35, n % 35) for n in range(40)} | {40: None}
    pages = [(1, "u", "é"), (2, "u", "é"), (3, None, None)]
    source = write_source_tables(spark, tmp_path, documents=texts.items(), pages=pages)

    held_out = {n: zlib.crc32(str(n).encode()) % 10 == 0 for n in texts}
    train_texts = [text for n, text in texts.items() if not held_out[n]]
    total_tokens = sum(len(brute_force.words(text)) + 1 for text in train_texts)
    scores = sorted(reports.language_model_scores(spark, source).collect())
    expected = brute_force.unigram_scores(train_texts, texts.values())
    for row, (tokens, known, base) in zip(scores, expected):
        assert row[1:6] == (
            held_out[row.doc_id],
            tokens,
            known,
            total_tokens,
            pytest.approx(base),
        )
    assert len(scores) == len(texts) > len(train_texts)

    manifest = sorted(
        reports.shard_manifest(spark, source).drop("shard", "slot").collect()
    )
    encoded = [(n, (text or "").encode()) for n, text in texts.items()]
    assert manifest == [
        (n, len(data) + 1, zlib.crc32(data), "bytes", None) for n, data in encoded
    ]

    digests = (hashlib.sha1(payload.encode()).digest() for payload in ("é", ""))
    letter_digest, empty_digest = (
        base64.b32encode(digest).decode() for digest in digests
    )
    assert sorted(reports.archived_pages(spark, source).collect()) == [
        (1, 2, letter_digest, "revisit", 2),
        (2, 2, letter_digest, "response", None),
        (3, 0, empty_digest, "response", None),
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    for row in reports.page_texts(spark, sample_dir).join(pages, "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1].replace(
            "<br>", " "
        )
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_dedup_distinguishes_null_and_empty_text_with_null_ids(spark, no_rows):
    docs = make_documents_df(spark, [None, "", ""], [None] * 3)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, no_rows)
    assert [row.text for row in collect_in_order(deduplicated_df)] == [None, ""]


def test_cli_writes_report(spark, sample_dir, out):
    main(["page_texts", "--source", sample_dir, "--output", out], spark)
    assert spark.read.parquet(out).selectExpr("min(n_chars)").first()[0] > 0


def test_pipeline_removes_only_injected_content(spark, tmp_path):
    passage = generate_text("passage", 60)
    question = generate_text("question", 25)
    clean = {n: generate_text(n, 150) for n in range(80)} | {80: None, 81: ""}
    injected = {
        # Nonsense words stand in for toxic terms.
        **{n: f"{generate_text(n)} grobnik snarf grobnik" for n in range(100, 120)},
        200: clean[0],
        201: replace_random_words(clean[1], 0, 1),
        300: f"{generate_text(300)}<{passage}",
        301: f"{passage}>{generate_text(301)}",
        302: passage,
        400: f"{generate_text(400)} {question}",
    }
    source = write_source_tables(
        spark,
        tmp_path,
        documents=[
            (n, text, "en", None, len(text or ""), "mine")
            for n, text in (clean | injected).items()
        ],
        labels=[(n, int(n >= 100)) for n in [*range(60), *range(100, 115)]],
        benchmark=[(1, question)],
    )
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, source).collect()}

    assert {n: row.text for n, row in rows.items() if n < 300} == clean
    assert all(
        row.kept == "mine" and row.n_chars == len(row.text or "")
        for row in rows.values()
    )
    assert all(
        row.n_tokens == len(row.ids) and bool(row.ids) == bool(row.text)
        for row in rows.values()
    )
    assert {n: row.text for n, row in rows.items() if n >= 300} == {
        300: f"{generate_text(300)}<",
        301: f">{generate_text(301)}",
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, no_rows, name, stage):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 20_000), "twin", "twin"]
    docs = make_documents_df(
        spark, texts, [None, *range(1, len(texts) - 1), len(texts) - 2]
    )
    docs = with_clashing_columns(
        docs, "score", "kept", "spans", "items", "component_id"
    )
    result_df = stage(spark, docs, no_rows)

    # "A" duplicates "a", the last two rows are duplicates, and "x" * 5000 has repeated substrings.
    dropped_indices = {"near_duplicates": (4, 11), "repeated_passages": (7,)}.get(
        name, ()
    )
    assert [row.text for row in collect_in_order(result_df)] == [
        text for n, text in enumerate(texts) if n not in dropped_indices
    ]
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
