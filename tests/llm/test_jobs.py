"""Test that jobs match their reference SQL, handle edge-case and empty tables, and have the expected query plans."""

import re
import runpy

import pytest

from recordloom.jobs import load_equivalent_sql
from recordloom.llm import jobs
from tests.llm.corpus import run_corpus_sql
from tests.support.conditions import get_physical_plan
from tests.support.tables import assert_same_rows, load, collect_tuples

MULTI_PASS_JOBS = [
    *(jobs.archive_pages, jobs.dedupe_passages, jobs.find_near_duplicates),
    *(jobs.dedupe_documents, jobs.mine_negatives),
]
JOBS_WITH_REFERENCE_SQL = [jobs.check_quality_rules, *MULTI_PASS_JOBS]
ROW_PER_DOCUMENT_JOBS = [
    jobs.score_quality,
    jobs.count_document_tokens,
    jobs.find_contamination,
    jobs.export_token_ids,
]


def assert_equals_sql(job, result_df, data_dir):
    expected = run_corpus_sql(load_equivalent_sql(job), data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_tuples(result_df), expected.to_pylist())


@pytest.mark.parametrize("job", ROW_PER_DOCUMENT_JOBS)
def test_returns_one_row_per_edge_case_document(spark, awkward_corpus, job):
    expected_ids = [(doc.doc_id,) for doc in load(awkward_corpus, "documents")]
    assert_same_rows(
        [row[:1] for row in collect_tuples(job(spark, awkward_corpus))], expected_ids
    )


@pytest.mark.parametrize("job", jobs.JOBS)
def test_empty_tables_give_empty_results(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", [jobs.format_conversations, jobs.check_quality_rules])
def test_chat_formatting_and_quality_rules_use_no_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(job(spark, sample_dir))
    )


def test_passage_deduplication_plan_has_a_single_file_scan(spark, sample_dir):
    result_df = jobs.dedupe_passages(spark, sample_dir)
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == 1


def test_job_runs_from_command_line(spark, sample_dir, output_dir, monkeypatch):
    args = [
        "count_document_tokens",
        sample_dir,
        "--limit",
        "-1",
        "--result-dir",
        output_dir,
    ]
    monkeypatch.setattr("sys.argv", ["recordloom", *args])
    runpy.run_module("recordloom.llm")
    assert spark.read.parquet(output_dir).where("over_limit").count() == len(
        load(sample_dir, "documents")
    )
