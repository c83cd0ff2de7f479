"""Tests that streaming results do not depend on batch boundaries, interruptions or restarts."""

import json
import os
from fractions import Fraction
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordloom.jobs.events import streams
from recordloom.jobs.orders.commands import run_order_flow
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table, table_path
from recordloom.streaming import upserts
from recordloom.streaming.consumer import consume, filter_new_entries
from recordloom.streaming.feeds import replay_table
from recordloom.streaming.projection import CustomerProjection
from recordloom.streaming.recovery import SagaRecovery
from recordloom.streaming.reordering import EventReorderer
from recordloom.streaming.sagas import SagaTracker
from tests.models.orders import get_stock_levels
from tests.support import awkward
from tests.support.conditions import stop_at_commit
from tests.support.logs import deliveries
from tests.support.results import assert_job_result
from tests.support.tables import (
    assert_same_rows,
    at,
    frame,
    load,
    records,
    collect_tuples,
    write_tables,
)


def test_incremental_run_processes_only_new_rows(spark, tmp_path, output_dir):
    log = sorted(
        awkward.tables(seed=2)["order_events"], key=lambda event: event["delivery_id"]
    )
    streams.dedupe_events(
        spark,
        write_tables(tmp_path / "early", order_events=log[:300]),
        output_dir,
        batches=1,
    )
    full_log_dir = write_tables(tmp_path / "grown", order_events=log)
    assert_job_result(
        "dedupe_events",
        streams.dedupe_events(spark, full_log_dir, output_dir, batches=1),
        full_log_dir,
    )
    assert len(Output(spark, output_dir).commits) == 2


def test_late_rows_in_new_files_are_counted_once_or_reported(
    spark, awkward_dir, tmp_path
):
    events_df = read_table(spark, awkward_dir, "order_events")
    is_late = "pmod(delivery_id, 10) = 0"
    data_dir, counts_dir, inbox_dir = (
        str(tmp_path / name) for name in ("tables", "counts", "inbox")
    )
    events_df.filter(f"NOT {is_late}").repartition(4).write.parquet(
        table_path(data_dir, "order_events")
    )
    streams.interval_counts(spark, data_dir, counts_dir, files_per_batch=1)
    streams.dedupe_events(spark, data_dir, inbox_dir, batches=1)

    events_df.filter(is_late).write.mode("append").parquet(
        table_path(data_dir, "order_events")
    )
    assert_job_result(
        "interval_counts",
        streams.interval_counts(spark, data_dir, counts_dir),
        awkward_dir,
    )
    with pytest.raises(
        ValueError,
        match=f"{events_df.filter(is_late).count()} new rows of order_events are out of order",
    ):
        streams.dedupe_events(spark, data_dir, inbox_dir)


def test_batch_order_is_independent_of_file_modification_times(
    spark, awkward_dir, output_dir
):
    output, batches = Output(spark, output_dir), []
    stream = replay_table(
        output, awkward_dir, "order_events", "delivery_id", [], batches=4
    )
    for age_months, file in enumerate(sorted(Path(output_dir).rglob("*.parquet"))):
        os.utime(file, (0, file.stat().st_mtime - age_months * 30 * 86_400))
    consume(
        stream,
        output,
        lambda batch_df, draft: batches.append(sorted(collect_tuples(batch_df))),
    )
    assert len(batches) == 4
    assert sum(batches, []) == sorted(
        (event.delivery_id,) for event in load(awkward_dir, "order_events")
    )


def test_entries_below_high_water_mark_are_saved_as_out_of_order(spark, output_dir):
    output = Output(spark, output_dir)
    for incoming_ids, expected in (([5, 5], [(5,)]), ([3, 6], [(6,)])):
        with output.commit() as draft:
            assert (
                collect_tuples(
                    filter_new_entries(
                        frame("id bigint", zip(incoming_ids)), "id", output, draft
                    )
                )
                == expected
            )
    assert collect_tuples(output.read_all("out_of_order")) == [(3,)]


def test_timed_out_saga_needs_attention_until_result_arrives(
    spark, tmp_path, output_dir
):
    log = deliveries(
        ("OrderSubmitted", 1, 0, 0),
        ("LineAdded", 2, 3, 3),
        ("InventoryReserved", 1, 1, 9),
    )
    for event_count, expected in ((2, [(1, at(hours=2), at(hours=3))]), (3, [])):
        data_dir = write_tables(tmp_path, order_events=log[:event_count])
        streams.recover_sagas(spark, data_dir, output_dir, batches=1, timeout_hours=2)
        assert (
            collect_tuples(SagaRecovery(Output(spark, output_dir)).needing_attention())
            == expected
        )


def test_outbox_events_are_marked_sent_only_after_publishing(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        order_events=deliveries(("OrderSubmitted", 1, 0, 0), ("LineAdded", 1, 0, 0)),
    )

    def read_published_event_names():
        files = Path(output_dir, "public").glob("*.json")
        return [
            json.loads(line)["event_name"]
            for file in files
            for line in file.read_text().splitlines()
        ]

    with stop_at_commit(1, after=False):
        streams.relay_outbox(spark, data_dir, output_dir, batches=1)
    assert read_published_event_names() == ["OrderSubmitted.v1"] and not Output(
        spark, output_dir
    ).holding("sent")

    for _ in range(2):
        assert streams.relay_outbox(spark, data_dir, output_dir, batches=1).count() == 1
        assert len(read_published_event_names()) == 2
    assert [
        row.event_id for row in records(Output(spark, output_dir).read_all("sent"))
    ] == ["e0"]


def test_pending_saga_times_out_then_completes_on_late_result(
    spark, tmp_path, output_dir
):
    log = deliveries(
        ("OrderSubmitted", 1, 0, 0),
        ("LineAdded", 2, 24, 24),
        ("InventoryReserved", 1, 23, 90),
    )
    for event_count, (state, follow_up_count) in enumerate(
        [("pending", 0), ("timed_out", 1), ("completed", 0)], 1
    ):
        streams.track_sagas(
            spark,
            write_tables(tmp_path / state, order_events=log[:event_count]),
            output_dir,
            batches=1,
        )
        tracker = SagaTracker(Output(spark, output_dir))
        assert [saga.saga_state for saga in records(tracker.read())] == [state]
        assert tracker.follow_ups().count() == follow_up_count


def test_events_are_buffered_until_watermark_passes(spark, tmp_path, output_dir):
    log = deliveries(
        ("A", 1, 0.5, 0.5), ("B", 1, 0, 1), ("C", 1, 0, 5), ("D", 1, 4.5, 5)
    )
    reorderer = EventReorderer(Output(spark, output_dir))
    columns = ["event_id", "order_id", "occurred_at", "received_at"]
    data_dir = write_tables(tmp_path, order_events=log)
    reorderer.run(
        replay_table(
            reorderer.output,
            data_dir,
            "order_events",
            "delivery_id",
            columns,
            batches=1,
        )
    )
    assert {event.event_id: event.event_no for event in records(reorderer.read())} == {
        "e1": 1,
        "e0": 2,
        "e2": None,
    }

    restarted = EventReorderer(Output(spark, output_dir))
    restarted.flush()
    assert {event.event_id: event.event_no for event in records(restarted.read())}[
        "e3"
    ] == 3


def test_only_orders_with_out_of_sequence_events_are_renumbered(
    spark, tmp_path, output_dir
):
    log = deliveries(
        ("A", 1, 1, 1), ("A", 2, 1, 1), ("cuts in", 1, 0.5, 1), ("ties", 2, 1, 1)
    )
    streams.reorder_events(
        spark,
        write_tables(tmp_path / "early", order_events=log[:2]),
        output_dir,
        batches=1,
    )
    result_df = streams.reorder_events(
        spark, write_tables(tmp_path / "grown", order_events=log), output_dir, batches=1
    )
    assert dict(collect_tuples(result_df.select("event_id", "event_no"))) == {
        "e2": 1,
        "e0": 2,
        "e1": 1,
        "e3": 2,
    }
    written_ids = [
        event.event_id
        for event in records(Output(spark, output_dir).read_all("ordered"))
    ]
    assert sorted(written_ids) == ["e0", "e0", "e1", "e2", "e3"]


def test_order_flow_tables_stay_consistent_across_restart(
    spark, awkward_dir, output_dir
):
    with stop_at_commit(1, after=True):
        run_order_flow(spark, awkward_dir, output_dir, batches=2)
    result_df = run_order_flow(spark, awkward_dir, output_dir, batches=2)
    assert_job_result("run_order_flow", result_df, awkward_dir)

    output = Output(spark, output_dir)
    events_by_state = {
        None: [],
        "completed": ["OrderSubmitted", "InventoryReserved"],
        "compensate": [
            "OrderSubmitted",
            "InventoryReservationFailed",
            "OrderCancelled",
        ],
    }
    orders = records(result_df)
    expected_events = [
        (order.order_id, event)
        for order in orders
        for event in events_by_state[order.saga_state]
    ]
    assert_same_rows(
        collect_tuples(output.read_all("outbox").select("order_id", "event_type")),
        expected_events,
    )

    stock = get_stock_levels(awkward_dir)
    for reservation in records(output.read_all("reservations")):
        stock[reservation.product_id] -= reservation.units
    assert_same_rows(collect_tuples(output.read("stock")), stock.items())

    customers = records(CustomerProjection(output).read())
    submitted = [order for order in orders if order.saga_state]
    assert sum(customer.submitted_orders for customer in customers) == len(submitted)
    assert sum(Fraction(row.billed) for row in customers) == sum(
        Fraction(order.total) for order in submitted
    )


def test_keyed_table_is_compacted_periodically(spark, output_dir):
    output = Output(spark, output_dir)
    table = upserts.KeyedTable(
        output, "levels", ["k"], frame("k int, v int", [(0, 0), (9, 9)])
    )
    with mock.patch.object(upserts, "REWRITE_EVERY", 3):
        for value in range(1, 5):
            output.publish(
                table.upsert(frame("k int, v int", [(0, value), (value, value)]))
            )
        assert_same_rows(
            collect_tuples(table.read()),
            [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4), (9, 9)],
        )
        assert_same_rows(
            collect_tuples(table.read(only=frame("k int", [(9,), (9,), (5,)]))),
            [(9, 9)],
        )
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_history_lookup_skips_files_between_old_and_recent_keys(spark, tmp_path):
    for part in range(20):
        pq.write_table(
            pa.table({"k": range(100 * part, 100 * part + 100)}),
            tmp_path / f"{part}.parquet",
        )
    # Corrupt the data in the middle files but leave their Parquet statistics intact, so the read fails unless they are skipped.
    for part in range(1, 19):
        with (tmp_path / f"{part}.parquet").open("r+b") as file:
            file.seek(4)
            file.write(b"\xff" * 200)

    history_df = spark.read.parquet(str(tmp_path))
    existing_keys = [(7,), *zip(range(1900, 2000, 3))]
    matched_df = upserts.filter_history_by_keys(
        history_df,
        frame("k bigint", [*existing_keys, (7,), (None,), *zip(range(2000, 2100))]),
    )
    assert_same_rows(collect_tuples(matched_df), existing_keys)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        upserts.filter_history_by_keys(
            history_df, frame("k bigint", [(150,)])
        ).collect()
