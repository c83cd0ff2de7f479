"""Tests that memory usage for term counting does not grow with the number of pages."""

from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest

from recordloom.jobs.sites import search as jobs
from recordloom.operators import search
from tests.support.tables import frame, collect_tuples, write_tables

PAGE_COUNT, REPEATS, WORD = 2000, 100, "w" * 100


@pytest.fixture
def wordy_dir(tmp_path):
    pages = [
        {
            "file_id": i,
            "site": "s",
            "snapshot_no": 1 + i % 2,
            "file_path": f"{i}.md",
            "body": f"{WORD} " * REPEATS,
        }
        for i in range(PAGE_COUNT)
    ]
    return write_tables(tmp_path, site_files=pages)


@pytest.fixture
def small_workers(spark):
    """Patch mapInArrow to process all pages in one task and fail on any Arrow batch larger than 4 MB."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        assert batch.nbytes <= 4_000_000
        return batch

    def map_in_arrow_with_limit(df, func, schema):
        return map_in_arrow(
            df.coalesce(1), lambda batches: func(map(check_batch_size, batches)), schema
        )

    with mock.patch.object(dataframe_cls, "mapInArrow", map_in_arrow_with_limit):
        yield


def test_term_counting_allocates_less_memory_than_input_batch():
    pages_df = frame("id bigint, body string", [])
    with mock.patch.object(type(pages_df), "mapInArrow") as mock_map_in_arrow:
        search.page_postings(pages_df, ["id"])
    count_terms, _ = mock_map_in_arrow.call_args.args
    batch = pa.record_batch(
        {"id": range(10_000), "hits": [[f"term{i}" for i in range(200)]] * 10_000}
    )

    baseline_bytes = pa.total_allocated_bytes()
    row_counts, allocated_bytes = zip(
        *(
            (len(chunk), pa.total_allocated_bytes() - baseline_bytes)
            for chunk in count_terms([batch])
        )
    )
    assert sum(row_counts) == 10_000 * 200
    assert max(allocated_bytes) < batch.nbytes


def test_term_counts_are_complete_for_long_empty_and_null_texts():
    texts = [None, "a B " * 70_000, "", *(f"b c{i} " * 999 for i in range(100)), None]
    sections_df = frame(
        "id int, title string, section_text string",
        [(i, "A", text) for i, text in enumerate(texts)],
    )
    term_counts = [{"a": 0} | Counter((text or "").lower().split()) for text in texts]
    expected = [
        (i, term, int(term == "a"), count)
        for i, counts in enumerate(term_counts)
        for term, count in counts.items()
    ]
    assert sorted(
        collect_tuples(search.build_section_postings(sections_df.coalesce(1), ["id"]))
    ) == sorted(expected)


def test_build_search_index_uses_small_batches(spark, wordy_dir, small_workers):
    index_df = jobs.build_search_index(spark, wordy_dir)
    assert sorted(collect_tuples(index_df)) == [
        (i, 0, WORD, 0, REPEATS) for i in range(PAGE_COUNT)
    ]


def test_refresh_search_index_uses_small_batches(spark, wordy_dir, small_workers):
    changes_df = jobs.refresh_search_index(spark, wordy_dir)
    assert collect_tuples(changes_df) == [
        ("s", WORD, PAGE_COUNT // 2, REPEATS * PAGE_COUNT // 2, 0)
    ]
