"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from recordloom.operators import search
from recordloom.operators.pages import split_sections
from recordloom.session import temporary_settings
from recordloom.sources.tables import read_table
from tests.support.conditions import get_physical_plan
from tests.support.results import TABLE_JOBS

SHUFFLE_FREE_JOBS = [
    "gross_prices",
    "check_constraints",
    "classify_states",
    "clean_text",
    "filter_students",
    "prev_next",
]
PER_PAGE_JOBS = [
    "extract_links",
    "extract_code",
    "extract_math",
    "rewrite_source_links",
    "split_sections",
]
JOBS_WITH_JOINS = [
    "order_totals",
    "add_lines",
    "join_full",
    "join_cross",
    "broken_links",
    "derive_names",
]


@pytest.fixture
def plan(spark, sample_dir):
    def get_job_plan(name):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_physical_plan(TABLE_JOBS[name](spark, sample_dir))

    return get_job_plan


@pytest.mark.parametrize("name", SHUFFLE_FREE_JOBS + PER_PAGE_JOBS)
def test_row_level_jobs_use_no_shuffle_or_python_udf(plan, name):
    assert not re.search("ENSURE_REQUIREMENTS|Python|Arrow", plan(name))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_jobs_use_equi_joins_without_forced_broadcast(plan, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan(name))


@pytest.mark.usefixtures("as_if_large")
def test_merge_tags_uses_equi_joins_and_python_udf_only_for_rejected_payloads(plan):
    merge_plan = plan("merge_tags")
    assert not re.search("Cartesian|NestedLoop|Broadcast", merge_plan)
    assert re.findall(r"Python \[(\w+)", merge_plan) == ["_restated"]


def test_reserve_stock_uses_no_python_udf(plan):
    assert not re.search("Python|Arrow", plan("reserve_stock"))


def test_predicate_pushdown_and_column_pruning(plan):
    assert "GreaterThanOrEqual(cid,1001), LessThanOrEqual(cid,1010)" in plan(
        "filter_between"
    )
    assert "EqualTo(kind,AddLine)" in plan("add_lines")
    assert "EqualTo(snapshot_no,2)" in plan("search_documents")
    assert "In(term, [cache,index,retry])" in plan("search_stored_index")
    assert "payload" not in plan("fold_counters")


def test_search_applies_partial_top_k_before_final_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("search_documents"))


def test_index_is_built_without_shuffle(spark, sample_dir):
    files_df = read_table(spark, sample_dir, "site_files")
    assert "Exchange" not in get_physical_plan(
        search.build_section_postings(
            split_sections(files_df), ["file_id", "section_no"]
        )
    )
    assert "Exchange" not in get_physical_plan(
        search.page_postings(files_df, ["file_id"])
    )


def test_all_key_widths_share_one_shuffle(plan):
    assert plan("truncation_collisions").count("Exchange hashpartitioning") == 2
