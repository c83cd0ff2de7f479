"""Rebuild order state by replaying events, from scratch or from a snapshot.

Each "last" value is stored with the position of the event that set it. Merging an order's states is therefore
commutative, so late events need no sorting and an order's events do not have to be processed in a single task.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from recordloom.functions.rules import decode
from recordloom.operators.events import (
    ORDER_CANCELLED,
    ORDER_CREATED,
    ORDER_SUBMITTED,
    deduplicate_deliveries,
)
from recordloom.operators.orders import CANCELLED, DRAFT, SUBMITTED
from recordloom.operators.relational import sum_or_zero
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize

STATUS_BY_EVENT_TYPE = {
    ORDER_CREATED: DRAFT,
    ORDER_SUBMITTED: SUBMITTED,
    ORDER_CANCELLED: CANCELLED,
}

_REPLAY_COLUMNS = ["order_id", "event_type", "occurred_at", "quantity_delta", "billed"]


@dataclass(frozen=True)
class Snapshot:
    """Order states and the ledger of processed events, which is used to detect later redeliveries."""

    states: DataFrame
    ledger: DataFrame


def select_replay_columns(deliveries: DataFrame) -> DataFrame:
    """Select the event log columns needed for replay."""
    return deliveries.withColumn("billed", col("total.amount")).select(
        "event_id", "delivery_id", *_REPLAY_COLUMNS
    )


def build_event_ledger(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries to one row per event, keeping only the columns needed for replay."""
    return deduplicate_deliveries(select_replay_columns(deliveries), *_REPLAY_COLUMNS)


def fold_events(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate the events that occurred up to ``as_of`` into one mergeable state per order."""
    return _merge_states(_single_event_states(ledger, as_of))


def replay_from_snapshot(
    snapshot: Snapshot, deliveries: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply new deliveries to a snapshot incrementally, producing the same states as a full replay.

    A new delivery may have a lower id than the one the snapshot recorded for the same event. Only the affected
    orders are recomputed from the ledger.
    """
    processed_df = snapshot.ledger.select(
        "event_id", struct("delivery_id", "order_id").alias("_counted")
    )
    incoming_df = build_event_ledger(deliveries).join(processed_df, "event_id", "left")
    upserts_df = materialize(
        incoming_df.filter(
            col("_counted").isNull()
            | (col("delivery_id") < col("_counted.delivery_id"))
        )
    )

    states = snapshot.states
    replacements_df = upserts_df.filter(col("_counted").isNotNull())
    if not replacements_df.isEmpty():
        stale_orders_df = replacements_df.select("_counted.order_id").distinct()
        unchanged_events_df = lookup(
            snapshot.ledger, stale_orders_df, "order_id", "semi"
        ).join(replacements_df, "event_id", "anti")
        states = states.join(stale_orders_df, "order_id", "anti").unionByName(
            _single_event_states(unchanged_events_df, as_of)
        )
    return _merge_states(states.unionByName(_single_event_states(upserts_df, as_of)))


def finalize_order_states(states: DataFrame) -> DataFrame:
    """Return the order states without the event positions used for merging."""
    return states.select(
        "order_id",
        col("order_status.value").alias("order_status"),
        "units",
        col("billed.value").alias("billed"),
        "event_count",
        col("last_event_id.value").alias("last_event_id"),
    )


def _single_event_states(ledger: DataFrame, as_of: datetime) -> DataFrame:
    def with_position(value: Column) -> Column:
        return struct("occurred_at", "delivery_id", value.alias("value"))

    status = decode(col("event_type"), STATUS_BY_EVENT_TYPE)
    return ledger.filter(col("occurred_at") <= as_of).select(
        "order_id",
        lit(1).cast("bigint").alias("event_count"),
        col("quantity_delta").cast("bigint").alias("units"),
        when(status.isNotNull(), with_position(status)).alias("order_status"),
        when(col("event_type") == ORDER_SUBMITTED, with_position(col("billed"))).alias(
            "billed"
        ),
        with_position(col("event_id")).alias("last_event_id"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    sum_aggs = (sum_or_zero(name).alias(name) for name in ("event_count", "units"))
    latest_aggs = (
        F.max(name).alias(name) for name in ("order_status", "billed", "last_event_id")
    )
    return states.groupBy("order_id").agg(*sum_aggs, *latest_aggs)
