"""Track open sagas in keyed state, with a timer for each deadline.

The state holds a fixed-size summary per order. Summaries merge by min and max, so any number of events per order
can be pre-aggregated before the shuffle, and merging the same summary twice is idempotent. Orders with adjacent IDs
are bucketed to share one state row and one Python call. Times are in microseconds.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recordloom.functions.times import to_micros
from recordloom.operators.events import (
    INVENTORY_FAILED,
    INVENTORY_RESERVED,
    ORDER_SUBMITTED,
)

# Sentinel for a missing timestamp, because pandas casts integer columns that contain nulls to float.
NEVER_MICROS = 2**62
_ORDER_BUCKET_BITS = 7


class Summary(NamedTuple):
    """An order's first-seen time, first submission time, earliest result and latest result time."""

    order_id: int
    heard: int
    started: int
    result_at: int
    result_delivery: int
    is_reserved: int
    last_result_at: int

    def merge(self, other: "Summary") -> "Summary":
        """Return a summary that covers the events of both summaries."""
        earliest_times = min(self.heard, other.heard), min(self.started, other.started)
        first_result = min(
            (summary.result_at, summary.result_delivery, summary.is_reserved)
            for summary in (self, other)
        )
        return Summary(
            self.order_id,
            *earliest_times,
            *first_result,
            max(self.last_result_at, other.last_result_at),
        )

    def deadline(self, timeout: int) -> int:
        """Return the submission time plus ``timeout``, using the first-seen time if there is no submission yet."""
        return (self.heard if self.started == NEVER_MICROS else self.started) + timeout

    def is_over(self, now: int, timeout: int) -> bool:
        """Return whether the saga has a result between its start and deadline, or has reached its deadline."""
        return (
            self.started <= self.result_at < self.deadline(timeout)
            or self.deadline(timeout) <= now
        )


_SUMMARY_FIELDS_DDL = ", ".join(f"{name} bigint" for name in Summary._fields)
SUMMARY_SCHEMA = f"{_SUMMARY_FIELDS_DDL}, clock timestamp"


def summarize_saga_events(events: DataFrame, clock: int) -> DataFrame:
    """Aggregate saga events that have arrived by ``clock`` into one ``Summary`` row per order."""
    occurred_at = unix_micros("occurred_at")
    is_start = col("event_type") == ORDER_SUBMITTED
    is_reserved = (
        (col("event_type") == INVENTORY_RESERVED).cast("bigint").alias("is_reserved")
    )
    first_result = F.min(
        when(~is_start, struct(occurred_at.alias("at"), "delivery_id", is_reserved))
    )
    return events.groupBy("order_id").agg(
        lit(clock).cast("bigint").alias("heard"),
        coalesce(F.min(when(is_start, occurred_at)), lit(NEVER_MICROS)).alias(
            "started"
        ),
        coalesce(first_result["at"], lit(NEVER_MICROS)).alias("result_at"),
        coalesce(first_result["delivery_id"], lit(0)).alias("result_delivery"),
        coalesce(first_result["is_reserved"], lit(0)).alias("is_reserved"),
        coalesce(F.max(when(~is_start, occurred_at)), lit(-NEVER_MICROS)).alias(
            "last_result_at"
        ),
    )


def build_clock_tick(spark: SparkSession, clock: int) -> DataFrame:
    """Build the tick row that advances the watermark, signaling that all events up to ``clock`` have been published."""
    return spark.range(1, numPartitions=1).select(
        timestamp_micros(lit(clock)).alias("clock")
    )


def track_saga_timers(stream_df: DataFrame, timeout: timedelta) -> DataFrame:
    """From a stream of summaries and ticks, emit a row for each updated or evicted order and for each ``clock``.

    An order's row has ``started_at``, the ``result`` and its time if it precedes the deadline, and ``has_left``, which
    marks eviction from state. ``is_ambiguous`` is set if results fall on both sides of the start, so the earliest one
    masks the valid one. Only ticks advance the watermark, and summaries have no event time, so none is dropped as late.
    """
    summaries = stream_df.withWatermark("clock", "0 seconds").where(
        col("clock").isNull()
    )
    buckets = summaries.withColumn(
        "neighbours", shiftright("order_id", _ORDER_BUCKET_BITS)
    ).groupBy("neighbours")
    states = buckets.applyInPandasWithState(
        partial(_step, timeout=to_micros(timeout)),
        outputStructType=f"{_SUMMARY_FIELDS_DDL}, has_left boolean",
        stateStructType=f"sagas array<struct<{_SUMMARY_FIELDS_DDL}>>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    started_at = col("started")
    result_at = col("result_at")
    has_valid_result = (
        (result_at != NEVER_MICROS)
        & (started_at <= result_at)
        & (result_at < started_at + to_micros(timeout))
    )
    result = when(col("is_reserved") == 1, INVENTORY_RESERVED).otherwise(
        INVENTORY_FAILED
    )
    updates = states.select(
        "order_id",
        _to_timestamp_if_known(started_at, started_at != NEVER_MICROS).alias(
            "started_at"
        ),
        when(has_valid_result, result).alias("result"),
        _to_timestamp_if_known(result_at, has_valid_result).alias("result_at"),
        ((result_at < started_at) & (started_at <= col("last_result_at"))).alias(
            "is_ambiguous"
        ),
        "has_left",
    )
    ticks = stream_df.dropna(subset="clock").select(unix_micros("clock").alias("clock"))
    return updates.unionByName(ticks, allowMissingColumns=True)


def _to_timestamp_if_known(micros: Column, is_known: Column) -> Column:
    return timestamp_micros(when(is_known, micros))


def _step(
    key: tuple, arriving: Iterator[pd.DataFrame], state: GroupState, *, timeout: int
) -> Iterator[pd.DataFrame]:
    sagas = {row[0]: Summary(*row) for row in state.get[0]} if state.exists else {}
    updated_ids = set()
    for pdf in arriving:
        for summary in map(
            Summary._make, zip(*(pdf[name].tolist() for name in Summary._fields))
        ):
            sagas[summary.order_id] = summary.merge(
                sagas.get(summary.order_id, summary)
            )
            updated_ids.add(summary.order_id)

    watermark_micros = 1000 * state.getCurrentWatermarkMs()
    evicted_ids = {
        order_id
        for order_id, saga in sagas.items()
        if saga.is_over(watermark_micros, timeout)
    }
    if open_sagas := [
        saga for order_id, saga in sagas.items() if order_id not in evicted_ids
    ]:
        state.update(([tuple(saga) for saga in open_sagas],))
        # A timer fires only after the watermark passes it, so set it to the last millisecond before the deadline.
        state.setTimeoutTimestamp(
            max((min(saga.deadline(timeout) for saga in open_sagas) - 1) // 1000, 1)
        )
    elif state.exists:
        state.remove()
    if updates := [
        (*sagas[order_id], order_id in evicted_ids)
        for order_id in updated_ids | evicted_ids
    ]:
        yield pd.DataFrame(updates, columns=[*Summary._fields, "has_left"])
