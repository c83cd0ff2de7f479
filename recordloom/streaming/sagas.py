"""Track each order's saga from submission to inventory result."""

import uuid
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from recordloom.functions.rules import first_matching_label, is_not_true
from recordloom.functions.times import add_duration
from recordloom.operators.events import (
    INVENTORY_FAILED,
    INVENTORY_RESERVED,
    ORDER_SUBMITTED,
)
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from recordloom.sources import folders
from recordloom.sources.outputs import Commit, Draft, Output
from recordloom.streaming import saga_timers
from recordloom.streaming.consumer import consuming
from recordloom.streaming.feeds import stream_files
from recordloom.streaming.history import BatchHistory
from recordloom.streaming.inbox import InboxBatch, Inbox
from recordloom.streaming.upserts import (
    KeyedTable,
    empty_dataframe,
    filter_history_by_keys,
)

COMPLETED = "completed"
COMPENSATE = "compensate"
TIMED_OUT = "timed_out"
PENDING = "pending"
DEFAULT_TIMEOUT = timedelta(hours=24)
SAGA_EVENT_TYPES = (ORDER_SUBMITTED, INVENTORY_RESERVED, INVENTORY_FAILED)

_SAGA_SCHEMA = (
    "order_id bigint, started_at timestamp, saga_state string, decided_at timestamp"
)


def correlate_saga_events(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each submitted order's start time and its first result between the start and the deadline."""
    is_start = col("event_type") == ORDER_SUBMITTED
    starts = (
        events.filter(is_start)
        .groupBy("order_id")
        .agg(F.min("occurred_at").alias("started_at"))
    )
    occurred_at = col("occurred_at")
    started_at = col("started_at")
    is_valid_result = (
        ~is_start
        & (occurred_at >= started_at)
        & (occurred_at < add_duration(started_at, timeout))
    )
    first_result = F.min(
        when(is_valid_result, struct("occurred_at", "delivery_id", "event_type"))
    )
    return (
        lookup(
            events.filter(col("event_type").isin(*SAGA_EVENT_TYPES)),
            starts,
            "order_id",
            "inner",
        )
        .groupBy("order_id", "started_at")
        .agg(
            first_result["event_type"].alias("result"),
            first_result["occurred_at"].alias("result_at"),
        )
    )


def resolve_saga_states(
    sagas: DataFrame, now: Column, timeout: timedelta, *extra_columns: str | Column
) -> DataFrame:
    """Return each correlated saga's ``saga_state`` as of ``now``, its decision time, and any ``extra_columns``."""
    deadline = add_duration(col("started_at"), timeout)
    state = first_matching_label(
        {
            COMPLETED: col("result") == INVENTORY_RESERVED,
            COMPENSATE: col("result").isNotNull(),
            TIMED_OUT: deadline <= now,
            PENDING: lit(True),
        }
    )
    decided_at = coalesce("result_at", when(deadline <= now, deadline))
    return sagas.select(
        "order_id",
        "started_at",
        state.alias("saga_state"),
        decided_at.alias("decided_at"),
        *extra_columns,
    )


@dataclass(frozen=True)
class SagaTracker:
    """Maintains the ``sagas`` and ``follow_ups`` tables under an output folder, using two concurrent streaming queries.

    The first deduplicates deliveries, stores the saga events, and publishes one summary per order and batch, followed
    by its clock, the maximum arrival time so far. The second holds open sagas in keyed state, with a timer for each
    deadline. A saga is evicted from state as soon as it is decided. If a late event arrives for it, or its summary is
    ambiguous, it is recomputed from its stored events and its follow-up is updated or retracted.
    """

    output: Output
    timeout: timedelta = DEFAULT_TIMEOUT

    def run(self, deliveries: DataFrame) -> DataFrame:
        """Process all available deliveries and return all sagas."""
        spark = self.output.spark
        decisions = self.decisions()
        summaries = stream_files(
            spark,
            folders.make_folder(spark, self._handover()),
            saga_timers.SUMMARY_SCHEMA,
        )
        with consuming(
            saga_timers.track_saga_timers(summaries, self.timeout),
            decisions,
            partial(self._record, decisions),
        ):
            is_saga_event = col("event_type").isin(*SAGA_EVENT_TYPES)
            Inbox(self.output, narrow=True).consume(
                deliveries, self._store, is_saga_event, after=self._hand_on
            )
        return self.read()

    def read(self) -> DataFrame:
        """Return all sagas as of the last committed batch, rechecking deadlines as timers only have millisecond precision."""
        decisions = self.decisions()
        deadline = add_duration(col("started_at"), self.timeout)
        is_expired = (col("saga_state") == PENDING) & (
            unix_micros(deadline) <= lit(decisions.latest_note("clock"))
        )
        state = (
            when(is_expired, TIMED_OUT).otherwise(col("saga_state")).alias("saga_state")
        )
        decided_at = (
            when(is_expired, deadline).otherwise(col("decided_at")).alias("decided_at")
        )
        return (
            _sagas_table(decisions)
            .read()
            .dropna(subset="started_at")
            .select("order_id", "started_at", state, decided_at)
        )

    def follow_ups(self) -> DataFrame:
        """Return the orders that need compensation or have timed out, as of the last committed batch."""
        return (
            _follow_ups_table(self.decisions())
            .read()
            .filter(_needs_follow_up("saga_state"))
        )

    def decisions(self) -> Output:
        """Return the second query's output. Each commit's ``follow_ups`` are those it emitted or retracted."""
        return Output(self.output.spark, f"{self.output.folder}/decisions")

    def _store(self, batch: InboxBatch, draft: Draft) -> None:
        deduplicated = batch.flagged().filter("is_first")
        self._events().add(
            deduplicated.select("order_id", "delivery_id", "event_type", "occurred_at"),
            draft,
        )

    def _hand_on(self, commit: Commit) -> None:
        """Publish the summaries, then the tick. The tick is newer and follows at once, so one batch usually reads both."""
        if (clock := commit.notes["clock"]) is None:
            return
        spark = self.output.spark
        staging_dir = f"{self._handover()}.drafts"
        summaries = saga_timers.summarize_saga_events(
            self.output.read_commits("saga_events", [commit]), clock
        )
        parts = {
            uuid.uuid4().hex: df
            for df in (summaries, saga_timers.build_clock_tick(spark, clock))
        }
        for name, df in parts.items():
            df.write.parquet(f"{staging_dir}/{name}")
        for name in parts:
            folders.rename(spark, f"{staging_dir}/{name}", f"{self._handover()}/{name}")

    def _record(self, decisions: Output, batch: DataFrame, draft: Draft) -> None:
        latest_tick = greatest(F.max("clock"), lit(decisions.latest_note("clock")))
        updates, metrics = materialize_with_metrics(
            batch, self.output.spark, clock=latest_tick, count=count("order_id")
        )
        clock = metrics["clock"]
        table = _sagas_table(decisions)
        draft.note(clock=clock)
        if not metrics["count"]:
            return

        updates = updates.dropna(subset="order_id")
        previous = table.read(only=updates.select("order_id"))
        previous = previous.selectExpr(
            "order_id", "saga_state AS state_before", "has_left AS had_left"
        )
        needs_recompute = col("had_left") | col("is_ambiguous")
        updates, recompute_count = materialize_with_count(
            lookup(updates, previous, "order_id"), needs_recompute
        )
        if recompute_count:
            # Materialize these because they are reused and are usually much smaller than their inputs.
            to_recompute = materialize(
                updates.filter(needs_recompute).drop(
                    "started_at", "result", "result_at"
                )
            )
            events = materialize(
                filter_history_by_keys(
                    self._events().read(), to_recompute.select("order_id")
                )
            )
            recomputed = materialize(
                to_recompute.join(
                    correlate_saga_events(events, self.timeout), "order_id", "left"
                )
            )
            updates = updates.filter(is_not_true(needs_recompute)).unionByName(
                recomputed
            )

        now = timestamp_micros(lit(clock).cast("bigint"))
        was_evicted = greatest("had_left", "has_left")
        sagas = resolve_saga_states(
            updates, now, self.timeout, "state_before", was_evicted.alias("has_left")
        )
        follow_ups = sagas.filter(
            _needs_follow_up("saga_state") | _needs_follow_up("state_before")
        )
        draft.write_all(
            table.upsert(sagas) | _follow_ups_table(decisions).upsert(follow_ups)
        )

    def _events(self) -> BatchHistory:
        return BatchHistory(self.output, "saga_events", "order_id")

    def _handover(self) -> str:
        return f"{self.output.folder}/handover"


def _needs_follow_up(state_column: str) -> Column:
    return col(state_column).isin(COMPENSATE, TIMED_OUT)


def _sagas_table(decisions: Output) -> KeyedTable:
    """Return the table of all orders with a saga event, including whether each was ever evicted from state."""
    return KeyedTable(
        decisions,
        "sagas",
        ["order_id"],
        empty_dataframe(decisions.spark, f"{_SAGA_SCHEMA}, has_left boolean"),
    )


def _follow_ups_table(decisions: Output) -> KeyedTable:
    return KeyedTable(
        decisions,
        "follow_ups",
        ["order_id"],
        empty_dataframe(decisions.spark, _SAGA_SCHEMA),
    )
