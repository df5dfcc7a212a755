"""Integration tests for the jobs and the pipeline on full corpus directories."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, crc32, lit, when

import corpus_pipeline
from eventferry.catalog import get_reference_sql
from eventferry.llm import jobs
from eventferry.sources.datasets import read_dataset
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents, words
from tests.support import assert_matches_sql, read_table_rows


@pytest.fixture(scope="module")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.mark.parametrize(
    "job", [jobs.contamination_report, jobs.repeat_report, jobs.near_duplicate_groups]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, get_reference_sql(job))


@pytest.mark.parametrize(
    "job, label, least",
    [(jobs.quality_scores, "quality", 0.98), (jobs.toxicity_scores, "toxic", 0.9)],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, larger_dir, job, label, least
):
    predictions_df = (
        job(spark, larger_dir)
        .filter("held_out")
        .join(read_dataset(spark, larger_dir, "labels"), "doc_id")
    )
    recalls = (
        predictions_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= least


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels_df = read_dataset(spark, sample_dir, "labels")
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pq.write_table(
        pa.Table.from_pylist(read_table_rows(sample_dir, "documents")),
        tmp_path / "documents.parquet",
    )
    expected, actual = (
        jobs.training_examples(spark, data_dir, "toxic")
        for data_dir in (sample_dir, tmp_path)
    )
    assert (
        expected.texts == actual.texts
        and expected.labels.tolist() == actual.labels.tolist()
    )


def test_fertility_bands_keep_good_documents_and_reject_most_junk(spark, sample_dir):
    report_df = jobs.fertility_report(spark, sample_dir).join(
        read_dataset(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        report_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.3


def test_jobs_preserve_page_and_document_counts(spark, sample_dir):
    n_pages, n_documents = (
        read_dataset(spark, sample_dir, name).count() for name in ("pages", "documents")
    )
    assert (
        jobs.archived_pages(spark, sample_dir).select("page_id").distinct().count()
        == n_pages
    )
    assert jobs.page_texts(spark, sample_dir).filter("n_chars > 0").count() == n_pages
    assert (
        jobs.encoded_documents(spark, sample_dir).filter("round_trip").count()
        == n_documents
    )


def test_each_stage_handles_its_target_case_and_preserves_clean_documents(
    spark, sample_dir
):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    }
    word_pool = [
        word
        for row in read_table_rows(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids
        for word in words(row["text"])
    ]
    rng = random.Random(1)
    first, second, third, passage, other = (
        " ".join(rng.sample(word_pool, n)) for n in (300, 300, 300, 60, 300)
    )
    benchmark_text = read_table_rows(sample_dir, "benchmark")[0]["text"]
    # Synthetic cases: junk, an exact duplicate, a near duplicate, a shared passage and benchmark contamination.
    texts = [
        first,
        f"{second}\n{passage}",
        other.replace(" ", " | "),
        first,
        f"{first} more",
    ]
    texts += [f"{passage} {third}", f"{other} {benchmark_text}"]
    docs_df = spark.createDataFrame(
        [(n, text, len(text)) for n, text in enumerate(texts)],
        f"{DOCUMENT_SCHEMA}, n_chars long",
    )
    ids_after_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spark.createDataFrame(
            stage(spark, docs_df, sample_dir).collect(), docs_df.schema
        )
        ids_after_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_after_stage == [
        [0, 1, 3, 4, 5, 6],
        [0, 1, 5, 6],
        [0, 1, 5, 6],
        [0, 1, 5],
    ]
    assert sorted(docs_df.collect()) == [
        (n, text, len(text)) for n, text in ((0, first), (1, texts[1]), (5, third))
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_handle_edge_cases_and_preserve_input_columns(spark, sample_dir, stage):
    conflicting_columns = "score predicted component_id place n_words n_removed hits contaminated column_0".split()
    docs_df = spark.createDataFrame(
        make_edge_case_documents(), DOCUMENT_SCHEMA
    ).withColumns(dict.fromkeys(conflicting_columns, lit("mine")))
    result_df = stage(spark, docs_df, sample_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.select(conflicting_columns).distinct().collect() == [
        ("mine",) * len(conflicting_columns)
    ]
    assert stage(spark, docs_df.limit(0), sample_dir).collect() == []


def test_pipeline_outputs_distinct_texts_that_round_trip(spark, sample_dir):
    result_df = corpus_pipeline.run(spark, sample_dir)
    docs_df = read_dataset(spark, sample_dir, "documents")
    assert result_df.columns == [
        *docs_df.columns,
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert (
        docs_df.count() / 2
        < result_df.filter("round_trip").select("text").distinct().count()
        == result_df.count()
    )
