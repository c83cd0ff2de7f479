"""Tests that streams read their source log in place and keep state bounded without losing late rows."""

import json
import random
from datetime import timedelta
from itertools import batched
from pathlib import Path

import pytest

from recordloom.jobs.events import streams
from recordloom.jobs.events.feeds import archive_feed
from recordloom.session import temporary_settings
from recordloom.sources.outputs import Output
from recordloom.streaming import saga_timers
from recordloom.streaming.archive import FeedArchive
from recordloom.streaming.consumer import consume
from recordloom.streaming.counters import aggregate_customer_totals
from recordloom.streaming.feeds import MAX_BATCH_BYTES_SETTING, stream_table
from recordloom.streaming.sagas import SagaTracker
from tests.support import awkward
from tests.support.conditions import get_physical_plan, stop_at_commit
from tests.support.logs import append_event_files, deliveries, read_state_rows
from tests.support.results import TABLE_JOBS, assert_job_result
from tests.support.tables import at, frame, records, collect_tuples, write_tables

SUBMITTED = "OrderSubmitted"
RESERVED = "InventoryReserved"
FAILED = "InventoryReservationFailed"


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    with temporary_settings(spark, {MAX_BATCH_BYTES_SETTING: "1"}):
        yield


def generate_edge_case_events():
    return sorted(
        awkward.tables(seed=1)["order_events"], key=lambda event: event["delivery_id"]
    )


def test_dedupe_keeps_state_bounded_and_handles_late_rows(spark, tmp_path, output_dir):
    log = deliveries(
        *(
            ("LineAdded", order_id, hour, hour)
            for hour in range(20)
            for order_id in range(10)
        )
    )
    log[52] |= {"event_id": "e41"}
    log[185] |= {"event_id": "e3", "order_id": 99}
    log[186] |= {"occurred_at": at(days=-300)}
    # Two rows far behind the watermark: a first delivery, and a duplicate of a key that is still in the state store.
    log[175] |= {"received_at": at(hours=1)}
    log[176] |= {"received_at": at(hours=1), "event_id": "e160"}
    log[187] |= {"event_id": "e175"}
    deduped_df = streams.dedupe_events(
        spark,
        append_event_files(tmp_path, *batched(log, 10)),
        output_dir,
        delay_hours=1,
    )

    assert {event.delivery_id for event in records(deduped_df)} == set(range(200)) - {
        52,
        176,
        185,
        187,
    }
    assert deduped_df.count() == 196 and len(Output(spark, output_dir).commits) == 20
    assert [
        read_state_rows(spark, output_dir, batch_id).count() for batch_id in (0, 9, 14)
    ] == [10, 30, 30]
    assert read_state_rows(spark, output_dir).count() <= 30
    assert not Path(output_dir, "feed").exists()
    with pytest.raises(ValueError, match="another delay"):
        streams.dedupe_events(spark, str(tmp_path), output_dir, delay_hours=2)


@pytest.mark.parametrize("scope", [None, "order_id"])
def test_dedupe_keeps_first_deliveries_with_hot_key_and_clock_skew(
    spark, tmp_path, scope
):
    rng = random.Random(3)
    log = deliveries(
        *(
            ("LineAdded", 0, 0, number // 40 + rng.choice([0, 0, -9, 2]))
            for number in range(300)
        )
    )
    for event in log:
        number = rng.choice([0, rng.randrange(120), rng.randrange(120)])
        event |= {"event_id": f"e{number}", "order_id": number // 3}
    deduped_df = streams.dedupe_events(
        spark,
        append_event_files(tmp_path / "log", *batched(log, 60)),
        delay_hours=2,
        scope=scope,
    )
    assert_job_result(
        "dedupe_events", deduped_df, write_tables(tmp_path / "whole", order_events=log)
    )


def test_out_of_order_files_are_sorted_on_first_run_and_rejected_later(spark, tmp_path):
    early, middle, late = batched(deliveries(*[("LineAdded", 1, 0, 0)] * 6), 2)
    sorted_dir = str(tmp_path / "sorted")
    incremental_dir = str(tmp_path / "followed")
    with temporary_settings(spark, {MAX_BATCH_BYTES_SETTING: str(2**30)}):
        assert (
            streams.dedupe_events(
                spark, append_event_files(tmp_path / "a", late, early), sorted_dir
            ).count()
            == 4
        )
    assert Path(sorted_dir, "feed").exists()

    assert (
        streams.dedupe_events(
            spark, append_event_files(tmp_path / "b", early), incremental_dir
        ).count()
        == 2
    )
    assert (
        streams.dedupe_events(
            spark, append_event_files(tmp_path / "b", late), incremental_dir
        ).count()
        == 4
    )
    with pytest.raises(ValueError, match="new files of order_events are out of order"):
        streams.dedupe_events(
            spark, append_event_files(tmp_path / "b", middle), incremental_dir
        )


def test_rewritten_source_file_raises(spark, tmp_path, output_dir):
    log = deliveries(*[("LineAdded", 1, 0, 0)] * 9)
    streams.stream_running_sum(
        spark, write_tables(tmp_path, order_events=log[:2]), output_dir
    )
    with pytest.raises(ValueError, match="order_events.parquet has been rewritten"):
        streams.stream_running_sum(
            spark, write_tables(tmp_path, order_events=log), output_dir
        )


@pytest.mark.parametrize("name", ["stream_running_sum", "interval_counts"])
def test_restarts_with_different_batch_sizes_match_fresh_run(
    spark, awkward_dir, tmp_path, output_dir, name
):
    log = generate_edge_case_events()
    job = TABLE_JOBS[name]
    files = [log[part::7] for part in range(7)]
    data_dir = append_event_files(tmp_path, *files[:6])
    with stop_at_commit(1, after=True):
        job(spark, data_dir, output_dir, files_per_batch=1)
    with stop_at_commit(2, after=False):
        job(spark, data_dir, output_dir, files_per_batch=2)
    job(spark, data_dir, output_dir, files_per_batch=3)
    assert len(Output(spark, output_dir).commits) == 3

    for _ in range(2):
        assert_job_result(
            name,
            job(spark, append_event_files(tmp_path, *files[6:]), output_dir),
            awkward_dir,
        )
        assert len(Output(spark, output_dir).commits) == 4
        files.clear()
    assert {folder.name for folder in Path(output_dir).iterdir()} == {
        "checkpoint",
        "commits",
        "data",
        "followed",
    }


def test_closed_windows_are_evicted_and_their_late_rows_become_corrections(
    spark, tmp_path, output_dir
):
    events = [
        (event_type, 1, half_hour / 2, half_hour / 2)
        for half_hour in range(48)
        for event_type in "AB"
    ]
    events[20], events[90] = ("A", 1, 9000, 5), ("A", 1, 0, 22)
    log = deliveries(*events)
    counts_df = streams.interval_counts(
        spark, append_event_files(tmp_path / "log", *batched(log, 12)), output_dir
    )

    assert_job_result(
        "interval_counts", counts_df, write_tables(tmp_path / "whole", order_events=log)
    )
    assert (
        len(
            {
                read_state_rows(spark, output_dir, batch_id).count()
                for batch_id in (2, 5, 7)
            }
        )
        == 1
    )
    corrections = collect_tuples(Output(spark, output_dir).read_all("corrections"))
    assert sorted(corrections) == [(at(), "A", 0, 1), (at(hours=9000), "A", 1, 0)]


def test_timers_emit_follow_ups_and_resolved_sagas_are_evicted(
    spark, tmp_path, output_dir
):
    steps = [
        (
            [(SUBMITTED, order_id, order_id // 5 * 2, 2) for order_id in (1, 2, 3, 5)]
            + [(RESERVED, 4, 2, 2)],
            {1, 2, 3, 4, 5},
            {},
        ),
        (
            [(RESERVED, 1, 3, 3), (FAILED, 2, 3, 3), (SUBMITTED, 4, 1, 4)],
            {3, 5},
            {2: "compensate"},
        ),
        ([("LineAdded", 9, 24, 24)], {5}, {2: "compensate", 3: "timed_out"}),
        # Late events: a result within the timeout, a result that predates the accepted one, and a much earlier submission.
        (
            [(RESERVED, 3, 9, 25), (RESERVED, 2, 2, 25), (SUBMITTED, 1, -30, 25)],
            {2, 3, 5},
            {1: "timed_out"},
        ),
        ([("LineAdded", 9, 60, 60)], set(), {1: "timed_out", 5: "timed_out"}),
    ]
    log = deliveries(*(event for events, *_ in steps for event in events))
    offset = 0
    for events, expected_state_ids, expected_follow_ups in steps:
        data_dir = append_event_files(
            tmp_path / "log", log[offset : (offset := offset + len(events))]
        )
        sagas_df = streams.track_sagas(spark, data_dir, output_dir)
        tracker = SagaTracker(Output(spark, output_dir))
        assert_job_result(
            "track_sagas",
            sagas_df,
            write_tables(tmp_path / "whole", order_events=log[:offset]),
        )
        assert (
            dict(collect_tuples(tracker.follow_ups().select("order_id", "saga_state")))
            == expected_follow_ups
        )
        state_df = read_state_rows(spark, tracker.decisions().folder).selectExpr(
            "explode(value.groupState.sagas.order_id)"
        )
        assert {order_id for (order_id,) in state_df.collect()} == expected_state_ids
    history = collect_tuples(
        tracker.decisions()
        .read_all("follow_ups")
        .filter("order_id = 3")
        .select("saga_state")
        .distinct()
    )
    assert sorted(history) == [("completed",), ("timed_out",)]


def test_saga_with_results_before_and_after_submission_is_resolved_from_events(
    spark, tmp_path
):
    order_id = 2**62 + 1
    results = [(RESERVED, order_id, hour, 1) for hour in range(-200, 0)] + [
        (FAILED, order_id, 5, 1),
        (RESERVED, order_id, 6, 1),
    ]
    data_dir = append_event_files(
        tmp_path, *batched(deliveries(*results, (SUBMITTED, order_id, 0, 1)), 202)
    )
    assert collect_tuples(streams.track_sagas(spark, data_dir)) == [
        (order_id, at(), "compensate", at(hours=5))
    ]


def test_hot_key_yields_one_summary_with_partial_aggregation_before_shuffle():
    events = [(7, number, RESERVED, at(seconds=number)) for number in range(1000)]
    events = frame(
        "order_id bigint, delivery_id bigint, event_type string, occurred_at timestamp",
        events,
    )
    summaries_df = saga_timers.summarize_saga_events(events.repartition(4), clock=0)
    assert summaries_df.count() == 1
    assert (
        "partial_min"
        in get_physical_plan(summaries_df).partition(
            "Exchange hashpartitioning(order_id"
        )[2]
    )


def test_stopped_streams_do_not_leak_state_stores(spark, tmp_path):
    def count_state_store_threads():
        threads = spark._jvm.java.lang.Thread.getAllStackTraces().keySet().toString()
        return threads.count("ChecksumCheckpointFileManager")

    data_dir = append_event_files(tmp_path, deliveries(("LineAdded", 1, 0, 0)))
    baseline_threads = count_state_store_threads()
    for _ in range(20):
        output = Output(spark)
        consume(
            aggregate_customer_totals(stream_table(output, data_dir, "order_events")),
            output,
            lambda batch_df, _: batch_df.collect(),
        )
        assert count_state_store_threads() <= baseline_threads + 8


def test_archive_feed_writes_once_partitions_by_date_and_quarantines_invalid_lines(
    spark, tmp_path, output_dir
):
    schema = "id bigint NOT NULL, received_at timestamp, total struct<amount: decimal(5,2)>, tags array<string>"

    def build_json_line(record_id, **fields):
        return json.dumps(
            {
                "id": record_id,
                "received_at": (at() + timedelta(hours=9 * record_id)).isoformat(),
                **fields,
            }
        )

    # These lines are deliberately malformed or violate the schema.
    invalid_lines = [
        "",
        "[1]",
        build_json_line(1) + " x",
        build_json_line(1, extra=1),
        build_json_line(1, tags=[1]),
        build_json_line(1, total={"amount": 0.001}),
        "{}",
    ]
    invalid_lines = [
        *(line.encode() for line in invalid_lines),
        b'{"id":1,"tags":["\xff"]}',
    ]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for record_id in range(6):
        (feed_dir / f"{record_id}.json").write_text(
            build_json_line(record_id, tags=["a\r\n", None, ""], total={"amount": 1.5})
            + "\n"
        )
    (feed_dir / "damaged.json").write_bytes(b"\n".join(invalid_lines))
    source_snapshot = {
        file: (file.stat().st_mtime_ns, file.read_bytes())
        for file in feed_dir.iterdir()
    }

    with stop_at_commit(2, after=False):
        archive_feed(spark, str(feed_dir), schema, output_dir, files_per_batch=2)
    for _ in range(2):
        rows = records(
            archive_feed(spark, str(feed_dir), schema, output_dir, files_per_batch=3)
        )
        assert sorted(row.id for row in rows) == list(range(6)) and {
            row.run_no for row in rows
        } == {1}
        assert all(
            row.tags == ["a\r\n", None, ""]
            and row.received_date == row.received_at.date()
            for row in rows
        )
        assert len(Output(spark, output_dir).commits) == 4
    assert source_snapshot == {
        file: (file.stat().st_mtime_ns, file.read_bytes())
        for file in feed_dir.iterdir()
    }

    archive = FeedArchive(
        Output(spark, output_dir), schema, "received_at", "received_date"
    )
    quarantined = collect_tuples(
        archive.quarantine().selectExpr(
            "cast(line AS binary)", "endswith(file_name, '/damaged.json')"
        )
    )
    assert sorted(quarantined) == sorted((line, True) for line in invalid_lines)
    for file in Path(output_dir).rglob("*.parquet"):
        if "received_date=2025-03-02" not in str(file):
            file.write_bytes(b"")
    assert sorted(
        collect_tuples(
            archive.read().filter("received_date = '2025-03-02'").select("id")
        )
    ) == [(3,), (4,), (5,)]
