"""Handle saga timeouts as they occur, and recover when a late result overrides one."""

from dataclasses import dataclass
from datetime import timedelta
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from recordloom.functions.rules import is_not_true
from recordloom.functions.times import to_micros
from recordloom.operators.events import INVENTORY_RESERVED, ORDER_SUBMITTED
from recordloom.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from recordloom.plans.scans import with_preceding_max
from recordloom.plans.slices import SortKey
from recordloom.sources.outputs import Draft, Output
from recordloom.streaming.history import BatchHistory
from recordloom.streaming.inbox import InboxBatch, Inbox
from recordloom.streaming.sagas import COMPENSATE, DEFAULT_TIMEOUT, SAGA_EVENT_TYPES
from recordloom.streaming.upserts import (
    empty_dataframe,
    read_committed_rows,
    filter_history_by_keys,
)

ADVANCE, TIME_OUT = "advance", "time_out"

_LOG_POSITION_TYPE = "struct<delivery_id: bigint, clock: bigint>"
_UNSETTLED_SCHEMA = f"order_id bigint, opened {_LOG_POSITION_TYPE}, deadline bigint, timed_out {_LOG_POSITION_TYPE}"
_ACTION_SCHEMA = "order_id bigint, saga_action string, delivery_id bigint, acted_at timestamp, overturns_timeout boolean"


@dataclass(frozen=True)
class SagaRecovery:
    """Maintains an append-only ``actions`` log and a table of ``unsettled`` sagas in an output folder.

    Unlike ``SagaTracker``, which uses event time and may revise a decision, this uses arrival order and never retracts
    an action. A log position is a delivery ID and its clock, the running maximum arrival time in microseconds. A saga
    opens at its order's first submission, settles once its first result has also arrived, and times out at the first
    position in between whose clock has reached the deadline.
    """

    output: Output
    timeout: timedelta = DEFAULT_TIMEOUT

    def run(self, deliveries: DataFrame) -> DataFrame:
        """Process all available deliveries and return the full action log."""
        Inbox(self.output).consume(deliveries, self._apply)
        return read_committed_rows(self.output, "actions", _ACTION_SCHEMA)

    def needing_attention(self) -> DataFrame:
        """Return the sagas that have timed out and still have no result, as of the last committed batch."""
        timestamps = {
            "deadline": timestamp_micros("deadline"),
            "timed_out_at": timestamp_micros("timed_out.clock"),
        }
        return (
            self._unsettled()
            .dropna(subset="timed_out")
            .withColumns(timestamps)
            .select("order_id", *timestamps)
        )

    def _apply(self, batch: InboxBatch, draft: Draft) -> None:
        positions, metrics = materialize_with_metrics(
            self._moments(batch),
            start=coalesce(F.min("clock"), lit(0)),
            end=coalesce(F.max("clock"), lit(0)),
            tick_count=count_if("is_tick"),
            untimed_count=count_if(
                col("is_tick") & col("clock").eqNullSafe(col("before"))
            ),
        )
        events = batch.firsts_among(
            positions.filter(col("event_type").isNotNull()).drop("is_tick", "before")
        )
        position = struct("delivery_id", "clock").alias("at")
        sagas, saga_count = materialize_with_count(
            self._open_sagas(events.select("*", position), draft)
        )
        timeline = _build_timeline(
            sagas, positions.filter("is_tick").select(position, "before"), **metrics
        )
        evaluated = materialize(
            _with_timeouts(timeline, saga_count + metrics["tick_count"])
        )
        unsettled = evaluated.filter(col("settled").isNull()).drop(
            "settled", "saga_action"
        )
        draft.write_all(
            {
                "actions": _build_actions(evaluated),
                "unsettled": unsettled.drop("is_newly_timed_out"),
            }
        )

    def _moments(self, batch: InboxBatch) -> DataFrame:
        """Return saga event deliveries, including duplicates, and the ticks that advance the clock from ``before``."""
        is_saga_event = col("event_type").isin(*SAGA_EVENT_TYPES)
        event_columns = ("order_id", "event_type", "occurred_at")
        arrivals = batch.rows.select(
            "delivery_id",
            unix_micros("received_at").alias("received_at"),
            *(when(is_saga_event, col(name)).alias(name) for name in event_columns),
        )
        with_clock = with_preceding_max(
            arrivals,
            [],
            ["delivery_id"],
            col("received_at"),
            "_before",
            batch.row_count,
        )
        previous_clock = greatest("_before", self._clock())
        clock = greatest(previous_clock, "received_at").alias("clock")
        is_tick = is_not_true(col("received_at") <= previous_clock).alias("is_tick")
        positions = with_clock.select(
            *event_columns,
            "delivery_id",
            clock,
            previous_clock.alias("before"),
            is_tick,
        )
        return positions.filter(col("is_tick") | col("event_type").isNotNull())

    def _open_sagas(self, events: DataFrame, draft: Draft) -> DataFrame:
        """Return the sagas open at any point in this batch, with the log position where each settles, if any."""
        is_start = col("event_type") == ORDER_SUBMITTED
        deadline = unix_micros("occurred_at") + to_micros(self.timeout)
        action = when(col("event_type") == INVENTORY_RESERVED, ADVANCE).otherwise(
            COMPENSATE
        )
        first_events = events.groupBy("order_id").agg(
            F.min(when(is_start, struct("at", deadline.alias("deadline")))).alias(
                "opening"
            ),
            F.min(when(~is_start, struct("at", action.alias("saga_action")))).alias(
                "result"
            ),
        )
        milestones = BatchHistory(self.output, "milestones", "order_id")
        first_events = milestones.add(first_events, draft)
        history = filter_history_by_keys(
            milestones.read_or_empty(first_events.schema),
            first_events.select("order_id"),
        )

        combined = first_events.select(
            "order_id", col("opening.at").alias("opened"), "opening.deadline", "result"
        )
        history = history.select(
            "order_id", "result", col("opening").isNotNull().alias("was_opened")
        )
        for df in (history, self._unsettled().withColumn("is_carried", lit(True))):
            combined = combined.unionByName(df, allowMissingColumns=True)
        merged = combined.groupBy("order_id").agg(
            *(F.min(name).alias(name) for name in ("opened", "result", "timed_out")),
            min_by("deadline", "opened").alias("deadline"),
            (bool_or("is_carried") | is_not_true(bool_or("was_opened"))).alias(
                "is_open"
            ),
        )
        settled = when(
            col("result").isNotNull(), greatest("opened", "result.at")
        ).alias("settled")
        sagas = merged.filter(col("is_open") & col("opened").isNotNull())
        return sagas.select(
            "order_id", "opened", "deadline", "timed_out", settled, "result.saga_action"
        )

    def _clock(self) -> Column:
        return lit(self.output.latest_note("clock")).cast("bigint")

    def _unsettled(self) -> DataFrame:
        commits = self.output.holding("unsettled")
        return (
            self.output.read("unsettled")
            if commits
            else empty_dataframe(self.output.spark, _UNSETTLED_SCHEMA)
        )


def _build_timeline(
    sagas: DataFrame,
    ticks: DataFrame,
    start: int,
    end: int,
    tick_count: int,
    untimed_count: int,
) -> DataFrame:
    """Union deadlines and ticks, partitioned into clock periods that can be matched independently.

    A tick is exploded into every period it spans, which adds one row per period. The number of periods is about the
    square root of the tick count. A delivery with a null arrival time shares the previous tick's clock, but that
    tick's periods cannot be derived from it, so a batch containing one falls back to a single period.
    """
    period_count = 1 if untimed_count else max(isqrt(tick_count), 1)
    period_width = (end - start) // period_count + 1

    def get_period(time: Column) -> Column:
        return call_function("div", time - start, lit(period_width))

    # Sagas that have already timed out need no matching tick and would only skew the first period.
    effective_deadline = greatest("deadline", when(col("timed_out").isNull(), start))
    clock = col("at.clock")
    spanned_periods = sequence(
        get_period(greatest("before", lit(start))), get_period(clock)
    )
    exploded_ticks = ticks.select(
        "at", clock.alias("deadline"), explode(spanned_periods).alias("period")
    )
    return sagas.withColumn("period", get_period(effective_deadline)).unionByName(
        exploded_ticks, allowMissingColumns=True
    )


def _with_timeouts(timeline: DataFrame, row_count: int) -> DataFrame:
    """Mark timeouts by sorting each period by descending time and matching each deadline to the nearest preceding tick."""
    ranked_tick = when(
        col("at").isNotNull(), struct((-col("at.clock")).alias("rank"), "at")
    )
    sort_keys = [
        SortKey("deadline", descending=True),
        SortKey("order_id", nulls_first=True),
    ]
    matched = with_preceding_max(
        timeline, ["period"], sort_keys, ranked_tick, "_due", row_count
    )
    timeout_position = when(
        col("opened.clock") >= col("deadline"), col("opened")
    ).otherwise(col("_due.at"))
    is_new = (
        col("timed_out").isNull()
        & timeout_position.isNotNull()
        & is_not_true(timeout_position > col("settled"))
    )
    updates = {
        "is_newly_timed_out": is_new,
        "timed_out": when(is_new, timeout_position).otherwise(col("timed_out")),
    }
    return (
        matched.filter(col("at").isNull())
        .withColumns(updates)
        .drop("at", "period", "_due")
    )


def _build_actions(sagas: DataFrame) -> DataFrame:
    def build_action_columns(
        position: str, action: Column, overturns_timeout: Column
    ) -> list[Column]:
        position_columns = col(f"{position}.delivery_id"), timestamp_micros(
            f"{position}.clock"
        ).alias("acted_at")
        return [
            col("order_id"),
            action.alias("saga_action"),
            *position_columns,
            overturns_timeout.alias("overturns_timeout"),
        ]

    timeouts = sagas.filter("is_newly_timed_out").select(
        *build_action_columns("timed_out", lit(TIME_OUT), lit(False))
    )
    settlement_columns = build_action_columns(
        "settled", col("saga_action"), col("timed_out").isNotNull()
    )
    return timeouts.unionByName(
        sagas.dropna(subset="settled").select(*settlement_columns)
    )
