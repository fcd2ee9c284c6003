"""Test the jobs and pipeline on Parquet tables with sample data, edge cases and empty input."""

import html
import re
import textwrap
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import pytest
from pyspark.sql.functions import col, crc32, lit, struct, when

import corpus_pipeline
from careloom.definitions import load_sql_definition
from careloom.llm import jobs
from careloom.llm.frames import with_struct_fields
from careloom.llm.jobs import JOBS, read_table
from tests.brute_force import area_under_roc
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    make_document_rows,
    generate_junk_text,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, collect_tuples

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
RESULT_COLUMNS = (
    "score",
    "kept",
    "n_words",
    "held_out",
    "taken",
    "target",
    "removed_lines",
)
EXTRA_COLUMNS = (*CONFLICTING_COLUMNS, *RESULT_COLUMNS)


def write_corpus(spark, corpus_dir, **tables: list[tuple]) -> str:
    """Write all four tables, adding extra columns to exercise column name collisions."""
    for name, schema in SCHEMAS.items():
        df = create_df(spark, schema, tables.get(name, []))
        extended_df = df.select(
            "*", *(lit(column).alias(column) for column in EXTRA_COLUMNS)
        )
        extended_df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=make_document_rows(make_edge_case_rows()),
        labels=[
            (-5, 1, 0),
            (-5, 1, None),
            (-6, 1, 1),
            (-2, 0, 0),
            (None, 0, 1),
            (77, 0, 1),
        ],
        benchmark=[(None, "12"), (1, None), (2, ""), (2, "")],
        pages=[(doc_id, None, text) for doc_id, text in make_edge_case_rows()],
    )


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("none"))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_handle_edge_cases_and_empty_input(spark, odd_corpus, no_corpus, job):
    result_df = job(spark, odd_corpus)
    empty_df = job(spark, no_corpus)
    rows = collect_tuples(result_df)
    assert Counter(row[0] for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert len({row for row in rows if row[0] == -5}) <= 2
    assert collect_tuples(empty_df) == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize("job", [jobs.benchmark_overlap, jobs.near_duplicates])
def test_jobs_match_sql_definitions(spark, small_dir, job):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
    expected = connection.sql(load_sql_definition(job.__name__))
    result_df = job(spark, small_dir)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def test_struct_fields_replace_existing_columns_case_insensitively(spark):
    docs_df = spark.range(1).selectExpr("1 AS `odd.name`", "2 AS SCORE")
    result_df = with_struct_fields(docs_df, struct(lit(3).alias("score")))
    assert collect_dicts(result_df) == [{"odd.name": 1, "score": 3}]


def test_language_accuracy_on_holdout_set(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = collect_dicts(
        jobs.document_languages(spark, medium_dir).join(docs_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        fmean(row["lang_pred"] == row["lang"] for row in rows if row["held_out"]) > 0.98
    )


def test_toxicity_metrics_on_holdout_set(spark, large_dir):
    scored_df = jobs.document_toxicity(spark, large_dir).filter("held_out")
    rows = collect_dicts(
        scored_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    labels = [row["toxic"] == 1 for row in rows]
    scores = [row["score"] for row in rows]
    assert area_under_roc(labels, scores) > 0.94
    assert fmean(row["predicted"] for row in rows if row["toxic"]) > 0.85
    assert fmean(row["predicted"] for row in rows if not row["toxic"]) < 0.005


def test_holdout_labels_do_not_leak_into_toxicity_scores(spark, medium_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    labels_df = read_table(spark, medium_dir, "labels")
    flipped_label = when(is_held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_table(spark, medium_dir, "documents")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected = collect_tuples(jobs.document_toxicity(spark, medium_dir))
    assert_rows_equal(jobs.document_toxicity(spark, str(tmp_path)), expected)


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page_html in collect_tuples(
        read_table(spark, medium_dir, "pages")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, medium_dir), expected)


def test_pipeline_applies_every_stage(spark, dice, tmp_path):
    rows = [
        (n, generate_junk_text(dice) if n % 4 == 0 else generate_prose(dice))
        for n in range(240)
    ]
    passage = " ".join(words(dice, 12))
    rows += [
        (300, rows[1][1]),
        (301, textwrap.fill(rows[2][1] + " Updated.", 100)),
        (302, f"{generate_prose(dice)} {passage}"),
        (303, f"{generate_prose(dice)}\n{rows[3][1].splitlines()[0]}"),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path / "in",
        documents=make_document_rows(rows),
        labels=[(n, int(n % 4 > 0), 0) for n in range(160)],
        benchmark=[(1, passage)],
    )
    mixed_rows = collect_dicts(corpus_pipeline.run(spark, corpus_dir, tmp_path / "out"))
    expected_ids = {doc_id for doc_id, _ in rows}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 240, 4), [300], [301], [302]]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        expected_ids -= set(dropped_ids)
        assert stage_df.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(expected_ids)
    assert sum(len(row["text"].split()) for row in mixed_rows) == 80 * len(expected_ids)
    assert sum(
        len(row["text"].split()) for row in mixed_rows if row["source"] is None
    ) == 40 * len(expected_ids)
    assert all(row["n_chars"] == len(row["text"]) for row in mixed_rows)
    assert all(row[column] == column for row in mixed_rows for column in EXTRA_COLUMNS)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_classifier", [None, -5, -5, -5, -6, -7]),
        ("line_dedup", [-1, -2, -3, None, -5, -5, -5, -6, -7]),
        ("jaccard_join", [-1, -2, -3, None, -5, -5, -6, -7]),
        ("decontamination", [-1, -2, -3, None, None, -5, -5, -6, -7]),
        ("source_mixing", [None, -5, -5, -5, -6] * 3 + [-7]),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(
    spark, odd_corpus, no_corpus, name, ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    # Without labels, the classifier only drops documents that contain no words.
    corpus_dir = no_corpus if name == "quality_classifier" else odd_corpus
    output_rows = collect_dicts(
        stage(spark, read_table(spark, odd_corpus, "documents"), corpus_dir)
    )
    assert Counter(row["doc_id"] for row in output_rows) == Counter(ids)
    assert stage(spark, read_table(spark, no_corpus, "documents"), odd_corpus).isEmpty()
