"""Streaming jobs over the event log.

Rerun any job with the same ``output_dir`` to resume after an interruption or to process files added to the log since
the last run. The log is read in place, in bounded micro-batches. Jobs that depend on delivery order first sort the
table if its files are out of order or if it must be split into a given number of ``batches``. These jobs fail if a
new delivery has a lower ID than one already processed. Results do not depend on batch size.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from recordloom.operators.lifecycles import RESERVATION_LIFECYCLE
from recordloom.sources.outputs import Output
from recordloom.streaming import counters, guards, messaging, projection
from recordloom.streaming.feeds import stream_table, replay_table
from recordloom.streaming.inbox import Inbox
from recordloom.streaming.recovery import SagaRecovery
from recordloom.streaming.reordering import EventReorderer
from recordloom.streaming.sagas import SagaTracker

_HOUR = timedelta(hours=1)


def stream_running_sum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each customer's delivery count and net units in the ``sums`` table, using bounded micro-batches."""
    output = Output(spark, output_dir)
    deliveries_df = stream_table(output, data_dir, "order_events", files_per_batch)
    return counters.publish_aggregate(
        counters.aggregate_customer_totals(deliveries_df),
        output,
        "sums",
        ["customer_id"],
    )


def interval_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count deliveries by hourly event-time window and event type, tracking late arrivals separately.

    A window's row in ``counts`` is final one hour after the window ends. Later arrivals are added to ``corrections``.
    """
    output = Output(spark, output_dir)
    deliveries_df = stream_table(output, data_dir, "order_events", files_per_batch)
    return counters.IntervalCounter(output, width=_HOUR, delay=_HOUR).run(deliveries_df)


def dedupe_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
    delay_hours: int = 24,
    scope: str | None = None,
) -> DataFrame:
    """Write each event to the ``inbox`` exactly once, regardless of how often or how late it is redelivered.

    Streaming state holds the event IDs from the last ``delay_hours``; older IDs are looked up in a table. If an
    integer column, such as order_id, is known to be the same across all deliveries of an event, pass it as ``scope``
    so that each batch reads only the relevant key ranges of that table.
    """
    output = Output(spark, output_dir)
    inbox = Inbox(
        output,
        [scope, "event_id"] if scope else ["event_id"],
        delay=delay_hours * _HOUR,
    )
    columns = [
        "event_id",
        "delivery_id",
        "event_type",
        "order_id",
        "customer_id",
        "occurred_at",
        "payload",
    ]
    return messaging.ingest_into_inbox(
        _replay_deliveries(output, data_dir, batches, *columns, *inbox.keys), inbox
    ).select(*columns)


def relay_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Publish unsent order and inventory events to the ``public`` directory at least once, and mark them as ``sent``."""
    output = Output(spark, output_dir)
    columns = [
        "event_id",
        "event_type",
        "order_id",
        "customer_id",
        "occurred_at",
        "published_at",
        "total",
    ]
    return messaging.relay_outbox(
        _replay_deliveries(output, data_dir, batches, *columns),
        output,
        f"{output.folder}/public",
    )


def track_sagas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Classify each submitted order's saga as completed, needing compensation, timed out after one day, or pending.

    ``SagaTracker.follow_ups`` lists the orders that need attention and can be queried while the stream is running.
    """
    output = Output(spark, output_dir)
    columns = ["event_id", "event_type", "order_id", "occurred_at"]
    return SagaTracker(output).run(
        _replay_deliveries(output, data_dir, batches, *columns)
    )


def recover_sagas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
    timeout_hours: float = 24,
) -> DataFrame:
    """Time out sagas while the stream runs, resolve them when their result arrives, however late, and log each action.

    ``SagaRecovery.needing_attention`` lists the timed-out sagas that are still awaiting a result.
    """
    output = Output(spark, output_dir)
    columns = ["event_id", "event_type", "order_id", "occurred_at"]
    return SagaRecovery(output, timeout_hours * _HOUR).run(
        _replay_deliveries(output, data_dir, batches, *columns)
    )


def maintain_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Incrementally upsert the customer ``read_model`` from the stream, and return the stored table."""
    output = Output(spark, output_dir)
    deliveries_df = _replay_deliveries(
        output, data_dir, batches, "event_id", *projection.EVENT_COLUMNS
    )
    return projection.CustomerProjection(output).run(deliveries_df)


def reorder_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Assign sequence numbers to each order's events by event time, and flag events that arrive over an hour late."""
    output = Output(spark, output_dir)
    reorderer = EventReorderer(output)
    reorderer.run(
        _replay_deliveries(
            output, data_dir, batches, "event_id", "order_id", "occurred_at"
        )
    )
    reorderer.flush()
    return reorderer.read().select(
        "event_id", "order_id", "occurred_at", "event_no", "too_late", "overtaken"
    )


def guard_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Accept or reject each event for an order's reservation job in arrival order, and maintain each job's state.

    ``check_transitions`` uses event-time order instead, so any difference between the two is due to out-of-order delivery.
    """
    output = Output(spark, output_dir)
    deliveries_df = _replay_deliveries(
        output, data_dir, batches, "event_id", "order_id", "event_type"
    )
    return guards.guard_transitions(
        deliveries_df, output, "order_id", RESERVATION_LIFECYCLE
    ).select(
        "event_id", "order_id", "accepted", "state_before", "state_after", "is_terminal"
    )


def _replay_deliveries(
    output: Output, data_dir: str, batches: int | None, *columns: str
) -> DataFrame:
    return replay_table(
        output,
        data_dir,
        "order_events",
        "delivery_id",
        [*columns, "received_at"],
        batches,
    )
