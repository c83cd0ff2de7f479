"""Reorder each order's events by event time."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_micros,
)

from recordloom.functions.rules import first_matching_label
from recordloom.functions.times import add_duration
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from recordloom.plans.scans import with_row_number, with_preceding_max
from recordloom.sources.outputs import Commit, Draft, Output
from recordloom.streaming.inbox import Inbox
from recordloom.streaming.upserts import (
    KeyedTable,
    empty_dataframe,
    read_committed_rows,
)

DEFAULT_DELAY = timedelta(hours=1)

_EVENT_SCHEMA = "event_id string, order_id bigint, occurred_at timestamp, delivery_id bigint, overtaken boolean"
_PROGRESS_SCHEMA = "order_id bigint, latest_seen timestamp, released_count bigint, latest_released timestamp"


@dataclass(frozen=True)
class EventReorderer:
    """Maintains the ``ordered``, ``held`` and ``too_late`` tables in an output folder.

    An event is buffered until arrival time is more than ``delay`` past its event time, after which any earlier event
    would be too late. If the arrival clock moves backwards and an earlier event is still accepted, the released events
    after it are renumbered, so the result does not depend on that clock or on batch boundaries. Otherwise a batch
    reads no previously released events, only one ``progress`` row per affected order.

    A commit is marked ``only_adds`` (append-only) unless it renumbers events or may contain duplicates. As long as all
    commits are append-only, ``ordered`` has one version of each event and can be read without merging its parts.
    """

    output: Output
    delay: timedelta = DEFAULT_DELAY

    def run(self, deliveries: DataFrame) -> None:
        """Process all available deliveries. The most recent events remain buffered."""
        Inbox(self.output, narrow=True).consume_firsts(deliveries, self._apply)

    def flush(self) -> None:
        """Release all buffered events once the stream has ended."""
        buffered = self._held()
        if buffered_count := buffered.count():
            with self.output.commit("flush") as draft:
                draft.write("held", buffered.limit(0))
                draft.note(only_adds=True)
                self._release(
                    buffered,
                    buffered_count,
                    buffered.limit(0),
                    self._progress_of(buffered),
                    draft,
                    may_cut_in=True,
                )

    def read(self) -> DataFrame:
        """Return released events with their ``event_no``, and ``too_late`` events with a null ``event_no``."""
        ordered = self._ordered().read().withColumn("too_late", lit(False))
        late = read_committed_rows(self.output, "too_late", _EVENT_SCHEMA).withColumn(
            "too_late", lit(True)
        )
        return ordered.unionByName(late, allowMissingColumns=True)

    def _apply(self, batch: DataFrame, draft: Draft) -> None:
        max_received_at = F.max(unix_micros("received_at"))
        buffered = self._held()
        arrivals, metrics = materialize_with_metrics(
            batch,
            self.output.spark,
            clock=max_received_at,
            row_count=count("*"),
            id_count=count("event_id"),
        )
        # The inbox cannot detect a duplicate that has no event ID or shares its delivery ID with a first delivery.
        draft.note(
            only_adds=metrics["row_count"]
            == metrics["id_count"]
            == draft.commit.notes["first_count"]
        )
        progress = self._progress_of(
            arrivals.select("order_id").union(buffered.select("order_id"))
        )
        lateness_cutoff = add_duration(col("occurred_at"), self.delay)
        route = first_matching_label(
            {
                "too_late": col("received_at") > lateness_cutoff,
                "released": unix_micros(lateness_cutoff) < lit(metrics["clock"]),
                "held": lit(True),
            }
        )
        pending = _flag_out_of_order(arrivals, metrics["row_count"], progress)
        pending = pending.unionByName(
            lookup(buffered, progress, "order_id"), allowMissingColumns=True
        )
        is_due = route == "released"
        observation = Observation()
        pending = pending.select(
            *buffered.columns, "received_at", "latest_released"
        ).observe(
            observation,
            count_if(is_due).alias("due"),
            count_if(is_due & _is_too_late()).alias("cutting_in"),
        )
        routed = draft.write_routed(
            pending,
            route,
            dict.fromkeys(["too_late", "released", "held"], buffered.columns),
        )
        unreleased = routed["too_late"].unionByName(routed["held"])
        counts = observation.get
        self._release(
            routed["released"],
            counts["due"],
            unreleased,
            progress,
            draft,
            may_cut_in=counts["cutting_in"] > 0,
        )

    def _release(
        self,
        due: DataFrame,
        due_count: int,
        unreleased: DataFrame,
        progress: DataFrame,
        draft: Draft,
        may_cut_in: bool,
    ) -> None:
        """Append due events to each order's sequence, renumbering an order only if one predates its released events.

        The ``unreleased`` events, which are buffered or too late, only update ``latest_seen``.
        """
        sequence_offsets = progress
        out_of_order = lookup(due, progress, "order_id", "inner").filter(_is_too_late())
        if may_cut_in and not out_of_order.isEmpty():
            draft.note(only_adds=False)
            orders_to_renumber = materialize(out_of_order.select("order_id").distinct())
            previously_released = (
                self._ordered().read(only=orders_to_renumber).drop("event_no")
            )
            due, due_count = materialize_with_count(
                due.unionByName(previously_released)
            )
            sequence_offsets = progress.join(orders_to_renumber, "order_id", "anti")

        numbered = with_row_number(
            due, ["order_id"], ["occurred_at", "delivery_id"], "event_no", due_count
        )
        event_no = col("event_no") + coalesce("released_count", lit(0))
        sequenced = lookup(numbered, sequence_offsets, "order_id").withColumn(
            "event_no", event_no
        )
        released = self._store(sequenced, draft)

        progress_rows = released.selectExpr(
            "order_id", "event_no AS released_count", "occurred_at AS latest_released"
        )
        progress_rows = progress_rows.withColumn("latest_seen", col("latest_released"))
        for df in (
            progress,
            unreleased.selectExpr("order_id", "occurred_at AS latest_seen"),
        ):
            progress_rows = progress_rows.unionByName(df, allowMissingColumns=True)
        new_progress = progress_rows.groupBy("order_id").agg(
            *(F.max(name).alias(name) for name in progress.columns[1:])
        )
        draft.write_all(self._progress().upsert(new_progress))

    def _store(self, events: DataFrame, draft: Draft) -> DataFrame:
        """Write the numbered events and return only those rows, even if the commit rewrites the whole table."""
        ordered = self._ordered(draft.commit)
        if not ordered.is_rewrite_due():
            return draft.write_all(ordered.upsert(events))[ordered.name]
        events = materialize(events.select(*ordered.initial.columns))
        draft.write_all(ordered.upsert(events))
        return events

    def _progress_of(self, events: DataFrame) -> DataFrame:
        return materialize(self._progress().read(only=events.select("order_id")))

    def _progress(self) -> KeyedTable:
        return KeyedTable(
            self.output,
            "progress",
            ["order_id"],
            empty_dataframe(self.output.spark, _PROGRESS_SCHEMA),
        )

    def _held(self) -> DataFrame:
        return (
            self.output.read("held")
            if self.output.holding("held")
            else empty_dataframe(self.output.spark, _EVENT_SCHEMA)
        )

    def _ordered(self, *pending_commits: Commit) -> KeyedTable:
        empty_df = empty_dataframe(
            self.output.spark, f"{_EVENT_SCHEMA}, event_no bigint"
        )
        is_append_only = all(
            commit.notes.get("only_adds")
            for commit in (*self.output.commits, *pending_commits)
        )
        return KeyedTable(
            self.output,
            "ordered",
            ["order_id", "event_id"],
            empty_df,
            keys_are_unique=is_append_only,
        )


def _is_too_late() -> Column:
    return col("occurred_at") < col("latest_released")


def _flag_out_of_order(
    arrivals: DataFrame, row_count: int, progress: DataFrame
) -> DataFrame:
    with_max = with_preceding_max(
        arrivals,
        ["order_id"],
        ["delivery_id"],
        col("occurred_at"),
        "_latest_in_batch",
        row_count,
    )
    is_out_of_order = col("occurred_at") < greatest(
        "occurred_at", "_latest_in_batch", "latest_seen"
    )
    return lookup(with_max, progress, "order_id").withColumn(
        "overtaken", is_out_of_order
    )
