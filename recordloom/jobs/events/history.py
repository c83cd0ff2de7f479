"""Batch jobs over the event log."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordloom.operators import events, lifecycles, relational, replay
from recordloom.operators.integrity import table_checksum
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table
from recordloom.streaming import projection


def replay_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = datetime(2025, 3, 24, tzinfo=timezone.utc),
    snapshot_at: datetime = datetime(2025, 3, 16, tzinfo=timezone.utc),
) -> DataFrame:
    """Rebuild each order's state at ``as_of``, starting from a snapshot of the events received before ``snapshot_at``.

    The snapshot is keyed by a checksum of its source rows. As long as the checksum matches, later runs with the
    same output directory and timestamps reuse the snapshot and replay only the remaining events.
    """
    deliveries_df = read_table(spark, data_dir, "order_events")
    output = Output(spark, output_dir)
    in_snapshot = col("received_at") < snapshot_at
    checksum = table_checksum(
        replay.select_replay_columns(deliveries_df.filter(in_snapshot))
    )
    commit_label = (
        f"snapshot of {checksum} at {snapshot_at.isoformat()} as of {as_of.isoformat()}"
    )
    if not output.find(commit_label):
        with output.commit(commit_label) as txn:
            ledger_df = txn.write(
                "ledger", replay.build_event_ledger(deliveries_df.filter(in_snapshot))
            )
            txn.write("states", replay.fold_events(ledger_df, as_of))
    snapshot = replay.Snapshot(
        *(
            output.read_commits(table_name, [output.find(commit_label)])
            for table_name in ("states", "ledger")
        )
    )
    return replay.finalize_order_states(
        replay.replay_from_snapshot(snapshot, deliveries_df.filter(~in_snapshot), as_of)
    )


def rebuild_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the customer ``read_model`` from the full log, to verify or replace the streaming version."""
    read_model_df = projection.rebuild_read_model(
        read_table(spark, data_dir, "order_events")
    )
    return Output(spark, output_dir).publish({"read_model": read_model_df})[
        "read_model"
    ]


def check_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each event for an order's reservation job, and report the state before and after it."""
    events_df = _events(spark, data_dir, "order_id", "event_type", "occurred_at")
    sort_columns = ["occurred_at", "delivery_id"]
    transitions_df = lifecycles.check_transitions(
        events_df, "order_id", sort_columns, lifecycles.RESERVATION_LIFECYCLE
    )
    return transitions_df.select(
        "event_id", "order_id", "accepted", "state_before", "state_after", "is_terminal"
    )


def fold_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's events into units added, units removed and a combined flag bitmask."""
    events_df = _events(spark, data_dir, "customer_id", "quantity_delta", "flags")
    return events.fold_counters(events_df, ["customer_id"], "quantity_delta", "flags")


def every_nth(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Sample every n-th delivery per customer in event-time order, starting with the first."""
    deliveries_df = read_table(spark, data_dir, "order_events").select(
        "delivery_id", "customer_id", "occurred_at"
    )
    return relational.sample_every_nth(
        deliveries_df, ["customer_id"], ["occurred_at", "delivery_id"], n
    )


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag percentiles per day and event type, for monitoring the backlog and tuning timeouts."""
    return events.lag_percentiles(read_table(spark, data_dir, "order_events"))


def reconcile_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored orders with the log, reporting missing, phantom, duplicate and mistimed submission events."""
    events_df = _events(spark, data_dir, "order_id", "event_type", "occurred_at")
    return events.reconcile_submissions(
        read_table(spark, data_dir, "order_headers"), events_df
    )


def outbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of public events that entered the outbox, were published, and were still pending."""
    events_df = _events(spark, data_dir, "event_type", "received_at", "published_at")
    return events.outbox_backlog(events_df, timedelta(hours=1))


def audit_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate delivery that an idempotent consumer drops, with its delay and any changed fields.

    A changed field means that a producer reused an event ID and that consumers silently ignored the change.
    """
    return events.audit_redeliveries(
        read_table(spark, data_dir, "order_events"), events.EVENT_FIELDS
    )


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return events.deduplicate_deliveries(
        read_table(spark, data_dir, "order_events"), *columns
    )
