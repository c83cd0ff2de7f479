"""Test that streams scan each batch only a few times and handle malformed events deterministically."""

from unittest import mock

import pytest

from recordloom.jobs.events import streams
from recordloom.plans.slices import MIN_SLICE_ROWS_SETTING
from recordloom.session import temporary_settings
from recordloom.streaming import upserts
from recordloom.streaming.feeds import MAX_BATCH_BYTES_SETTING
from tests.support.conditions import get_physical_plan, get_input_row_count
from tests.support.logs import append_event_files, deliveries
from tests.support.results import TABLE_JOBS, assert_job_result
from tests.support.tables import assert_same_rows, at, collect_tuples, write_tables

SUBMITTED = "OrderSubmitted"
RESERVED = "InventoryReserved"
FAILED = "InventoryReservationFailed"
SMALL_SLICES = {MIN_SLICE_ROWS_SETTING: "500"}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    with temporary_settings(spark, {MAX_BATCH_BYTES_SETTING: "1"}):
        yield


@pytest.fixture
def odd_dir(tmp_path):
    """Write two deliberately malformed batches containing nulls, duplicate rows and reused event IDs."""
    events = deliveries(
        (SUBMITTED, 1, 0, 0),
        (SUBMITTED, 2, 0.5, 1),
        (SUBMITTED, None, 1, 1),
        (RESERVED, 1, 2, 2),
        (FAILED, 2, 2, 2),
        (SUBMITTED, 3, 3, 3),
        (SUBMITTED, 4, 3, 3),
        (None, 1, 1, 3),
        (SUBMITTED, 5, 4, 4),
        (RESERVED, 5, 5, 5),
        (RESERVED, 4, 6, 6),
        ("LineAdded", 1, 30, 30),
        (FAILED, 3, 31, 31),
    )
    events[4] |= {"event_id": "e0"}
    events[5] |= {"event_id": None}
    events[6] |= {"delivery_id": None, "received_at": None}
    events[9] |= {"event_id": "e3"}
    events[10] |= {"occurred_at": None}
    return append_event_files(
        tmp_path / "odd", [*events[:8], events[1]], [*events[8:], events[12]]
    )


@pytest.mark.parametrize(
    ("name", "settings", "passes"),
    [
        ("recover_sagas", {}, 11),
        ("recover_sagas", SMALL_SLICES, 12),
        ("track_sagas", {}, 8.5),
        ("track_sagas", NO_BROADCASTS, 7.5),
        ("reorder_events", {}, 12),
        ("reorder_events", NO_BROADCASTS, 11),
    ],
)
def test_batch_read_amplification_is_bounded(spark, tmp_path, name, settings, passes):
    event_types = [*["LineAdded"] * 8, SUBMITTED, RESERVED]
    events = deliveries(
        *((event_types[i % 10], i // 10, i / 20, i / 20) for i in range(2000))
    )
    data_dir = write_tables(tmp_path, order_events=events)
    rows_read_before = get_input_row_count(spark)
    with temporary_settings(spark, settings):
        result_df = TABLE_JOBS[name](spark, data_dir)
    result_df.collect()
    assert (
        len(events)
        < get_input_row_count(spark) - rows_read_before
        < passes * len(events)
    )
    assert_job_result(name, result_df, data_dir)


def test_recover_sagas_handles_malformed_events(spark, odd_dir):
    expected = [
        (1, "advance", 3, at(hours=2), False),
        (2, "time_out", 11, at(hours=30), False),
        (None, "time_out", 11, at(hours=30), False),
        (3, "time_out", 11, at(hours=30), False),
        (3, "compensate", 12, at(hours=31), True),
        (4, "advance", 10, at(hours=6), False),
        (5, "time_out", 11, at(hours=30), False),
    ]
    assert_same_rows(collect_tuples(streams.recover_sagas(spark, odd_dir)), expected)


@pytest.mark.parametrize("last_hour", [90, 10**6])
def test_timeouts_fire_on_correct_tick_across_bursts_and_gaps(
    spark, tmp_path, as_if_large, last_hour
):
    submissions = [(SUBMITTED, i, i / 2, i / 2) for i in range(40)]
    burst = [("LineAdded", 0, 0, 29.9 + i / 500) for i in range(100)]
    later_events = [
        (RESERVED, 3, 31, 31),
        ("LineAdded", 0, 0, 2),
        (FAILED, 30, 35, 35),
        (SUBMITTED, 50, 1, 36),
    ]
    events = deliveries(
        *submissions,
        *burst,
        *later_events,
        (RESERVED, 39, 40, last_hour),
        (SUBMITTED, 51, last_hour, last_hour),
    )
    data_dir = write_tables(tmp_path, order_events=events)
    assert_job_result("recover_sagas", streams.recover_sagas(spark, data_dir), data_dir)


def test_delivery_with_null_arrival_time_uses_previous_tick(spark, tmp_path):
    events = deliveries(
        (SUBMITTED, 1, 0, 0),
        *(("LineAdded", 1, 0, hour) for hour in (*range(1, 8), 90, 91)),
    )
    events[9] |= {"received_at": None}
    actions_df = streams.recover_sagas(spark, append_event_files(tmp_path, events))
    assert collect_tuples(actions_df) == [(1, "time_out", 9, at(hours=90), False)]


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_track_sagas_handles_malformed_events(spark, tmp_path, settings):
    events = deliveries(
        *((SUBMITTED, order_id, 0, 0) for order_id in (1, 2, 3, 4)),
        (RESERVED, 1, 1, 1),
        (FAILED, 2, 1, 1),
        (None, 3, 1, 1),
        (RESERVED, 3, 2, 2),
        (FAILED, 4, 3, 3),
        ("LineAdded", 1, 30, 30),
    )
    # Deliberately malformed. Only the last row advances time past the deadlines, and it is a duplicate, non-saga event.
    events[2] |= {"event_id": None}
    events[3] |= {"delivery_id": None, "received_at": None}
    events[5] |= {"event_id": "e0"}
    events[7] |= {"event_id": "e6"}
    events[9] |= {"event_id": "e4"}
    with temporary_settings(spark, settings):
        sagas = collect_tuples(
            streams.track_sagas(
                spark, append_event_files(tmp_path, [*events, events[4]])
            )
        )
    expected_outcomes = [
        (1, "completed", 1),
        (2, "timed_out", 24),
        (3, "timed_out", 24),
        (4, "compensate", 3),
    ]
    assert_same_rows(
        sagas,
        [
            (order_id, at(), state, at(hours=hour))
            for order_id, state, hour in expected_outcomes
        ],
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_reorder_events_handles_malformed_events(spark, odd_dir, settings):
    expected = [
        ("e0", 1, False),
        ("e1", 2, False),
        ("e2", 1, False),
        ("e3", 2, False),
        (None, 1, False),
        ("e6", 1, False),
        ("e7", None, True),
        ("e8", 1, False),
        ("e10", 2, None),
        ("e11", 3, False),
        ("e12", 3, False),
    ]
    with temporary_settings(spark, settings):
        ordered_df = streams.reorder_events(spark, odd_dir)
    assert_same_rows(
        collect_tuples(ordered_df.select("event_id", "event_no", "overtaken")), expected
    )


def test_events_are_read_without_shuffle_when_never_renumbered(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, order_events=deliveries(("A", 1, 0, 0), ("B", 1, 5, 5))
    )
    ordered_df = streams.reorder_events(spark, data_dir)
    assert "Exchange" not in get_physical_plan(ordered_df)
    assert_job_result("reorder_events", ordered_df, data_dir)


def test_compacting_ordered_events_preserves_state_of_other_orders(spark, tmp_path):
    events = deliveries(
        ("A", 1, 0, 0), ("too late", 1, 3, 5), ("A", 2, 6, 6), ("overtaken", 1, 2, 9)
    )
    with mock.patch.object(upserts, "REWRITE_EVERY", 2):
        ordered_df = streams.reorder_events(
            spark,
            append_event_files(tmp_path / "log", events[:2], events[2:3], events[3:]),
        )
    assert_job_result(
        "reorder_events",
        ordered_df,
        write_tables(tmp_path / "whole", order_events=events),
    )
