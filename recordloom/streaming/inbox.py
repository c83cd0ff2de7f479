"""Streaming deduplication with bounded state that detects duplicates however late they arrive.

There are two tiers. The state store holds a key until arrival time has advanced ``delay`` past its arrival, and
catches the duplicates within that window, which are the vast majority. Keys that pass are either new or very late,
and are looked up in the ``seen`` table, among the keys that may have been evicted from the state store.

The stateful operator only emits key markers ("tickets"), never data rows, so the watermark cannot drop data. A key
whose rows are all behind the watermark has bypassed the state store, and is looked up in the entire table.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from recordloom.functions.times import to_micros
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize, materialize_with_metrics
from recordloom.sources.outputs import Draft, Output
from recordloom.streaming.consumer import AfterCommit, ApplyBatch, consume
from recordloom.streaming.history import BatchHistory
from recordloom.streaming.upserts import filter_history_by_keys

DEFAULT_DELAY = timedelta(hours=24)

_ARRIVAL_BYTES = 8


@dataclass(frozen=True)
class InboxBatch:
    """The relevant ``rows`` of a batch, including duplicates. They are materialized, so reading them needs no join.

    ``claims`` holds the ``arrival`` of each row subject to deduplication, and ``firsts`` that of each key's first
    occurrence. If all rows are subject to deduplication, ``in_one_join`` can flag them with a single shuffle join.
    """

    rows: DataFrame
    row_count: int
    arrival: str
    claims: DataFrame
    firsts: DataFrame
    in_one_join: bool = False

    def flagged(self) -> DataFrame:
        """Return all rows with an ``is_first`` flag. Rows not in ``claims`` or with a null arrival count as first."""
        if self.in_one_join:
            return self.rows.withColumn(
                "is_first", coalesce(self._is_first(), lit(False))
            )
        # Duplicates are rare, so the planner can usually broadcast them and avoid shuffling the rows.
        duplicates = (
            self.claims.filter(col(self.arrival).isNotNull())
            .join(self.firsts, self.arrival, "anti")
            .distinct()
        )
        duplicate_flags = materialize(duplicates).withColumn("is_first", lit(False))
        return lookup(self.rows, duplicate_flags, self.arrival).fillna(
            True, ["is_first"]
        )

    def firsts_among(self, claiming: DataFrame) -> DataFrame:
        """Remove duplicates from ``claiming``, a subset of the rows subject to deduplication, with one shuffle join.

        The result is materialized so that a downstream sort does not share a task with the join's sort buffers.
        """
        return materialize(claiming.filter(self._is_first()))

    def _is_first(self) -> Column:
        return col(self.arrival).isNull() | col(self.arrival).isin(self.firsts)


@dataclass(frozen=True)
class Inbox:
    """Finds each key's first occurrence in a stream that is ordered by ``arrival`` and has a ``received_at`` column.

    ``delay`` trades state size against reads of ``seen``. It never affects the result, and cannot change after the
    first start. If the first of the ``keys`` is an integer that increases over time, such as an order id, a batch
    reads only the matching key ranges of ``seen``.

    A batch shuffles its rows when there are too many duplicates to broadcast. Set ``narrow`` if the rows hold only a
    few ids and timestamps: a task can then fit the first occurrences too, so duplicates are not computed separately.
    """

    output: Output
    keys: Sequence[str] = ("event_id",)
    arrival: str = "delivery_id"
    delay: timedelta = DEFAULT_DELAY
    narrow: bool = False

    def __post_init__(self) -> None:
        if self.delay < timedelta(0) or self.delay.microseconds:
            raise ValueError(
                f"the delay must be whole seconds and not negative, unlike {self.delay}"
            )
        if self.output.latest_note("delay") not in (None, to_micros(self.delay)):
            raise ValueError(
                f"the stream in {self.output.folder} was started with another delay than {self.delay}"
            )

    def consume(
        self,
        stream: DataFrame,
        apply_batch: Callable[[InboxBatch, Draft], object],
        relevant: Column | None = None,
        claiming: Column | None = None,
        after: AfterCommit | None = None,
    ) -> None:
        """Consume the stream, passing each batch's ``relevant`` rows to ``apply_batch`` as an ``InboxBatch``.

        ``claiming`` selects the rows subject to deduplication. Both conditions default to all rows. Each commit
        records ``clock``, the latest ``received_at`` of any row so far in microseconds, and ``first_count``, the
        number of first occurrences in its batch.
        """
        allow_single_join = self.narrow and claiming is None
        relevant, claiming = (
            lit(True) if condition is None else condition
            for condition in (relevant, claiming)
        )
        clock = coalesce(unix_micros("received_at"), lit(0)).alias("_clock")
        required = {*self.keys, self.arrival, "received_at"}
        columns = (
            name if name in required else when(relevant, col(name)).alias(name)
            for name in stream.columns
        )
        data_rows = stream.select(
            *columns, clock, claiming.alias("_claims"), relevant.alias("_is_relevant")
        )
        key_markers = self._tickets(stream.filter(claiming).select(*self.keys, clock))

        def process_batch(batch: DataFrame, draft: Draft) -> None:
            batch_df, metrics = materialize_with_metrics(
                batch, self.output.spark, **self._figures()
            )
            draft.note(
                clock=metrics["clock"],
                horizon=metrics["horizon"],
                delay=to_micros(self.delay),
            )
            new_keys = self._firsts(batch_df.filter("_claims"), metrics["stragglers"])
            observation = Observation()
            new_keys = new_keys.observe(
                observation, count(self.arrival).alias("first_count")
            )
            firsts = self._seen().add(new_keys, draft).select(self.arrival)
            draft.note(**observation.get)
            in_one_join = allow_single_join and not self._can_broadcast(
                metrics["claim_count"] - observation.get["first_count"]
            )
            # Key markers are stored in separate files, which this filter lets the scan skip.
            relevant_df = batch_df.filter("_is_relevant").select(*stream.columns)
            claims = batch_df.filter("_is_relevant AND _claims").select(self.arrival)
            apply_batch(
                InboxBatch(
                    relevant_df,
                    metrics["row_count"],
                    self.arrival,
                    claims,
                    firsts,
                    in_one_join,
                ),
                draft,
            )

        consume(
            data_rows.unionByName(key_markers, allowMissingColumns=True),
            self.output,
            process_batch,
            after,
        )

    def consume_firsts(
        self, stream: DataFrame, apply_batch: ApplyBatch, relevant: Column | None = None
    ) -> None:
        """Consume only the first occurrence of each key, provided that row is ``relevant``."""

        def apply_deduplicated(batch: InboxBatch, draft: Draft) -> None:
            apply_batch(batch.flagged().filter("is_first").drop("is_first"), draft)

        self.consume(stream, apply_deduplicated, relevant)

    def _seen(self) -> BatchHistory:
        return BatchHistory(self.output, "seen", self.keys[0])

    def _can_broadcast(self, arrival_count: int) -> bool:
        threshold = (
            self.output.spark._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        return arrival_count * _ARRIVAL_BYTES <= threshold

    def _horizon(self) -> int:
        """Return the last committed horizon, an upper bound on Spark's watermark, which starts at 0."""
        return self.output.latest_note("horizon") or 0

    def _figures(self) -> dict[str, Column]:
        """Return the metrics to collect while materializing a batch.

        ``stragglers`` counts the late rows that are subject to deduplication and may have bypassed the state store.
        """
        claimed_at = when(col("_claims"), col("_clock"))
        horizon = self._horizon()
        return {
            "row_count": count_if("_is_relevant"),
            "claim_count": count(claimed_at),
            "clock": greatest(
                F.max(unix_micros("received_at")), lit(self.output.latest_note("clock"))
            ),
            "horizon": greatest(
                F.max(claimed_at) - to_micros(self.delay), lit(horizon)
            ),
            "stragglers": count_if(claimed_at <= horizon),
        }

    def _tickets(self, claims: DataFrame) -> DataFrame:
        """Emit one marker row per key not in the state store. Hot keys are pre-aggregated before the shuffle."""
        keys = list(self.keys)
        column_names = claims.columns

        def keep_latest_per_key(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                latest = (
                    pa.table(batch)
                    .group_by(keys, use_threads=False)
                    .aggregate([("_clock", "max")])
                )
                yield from latest.select([*keys, "_clock_max"]).rename_columns(
                    column_names
                ).to_batches()

        latest_df = claims.mapInArrow(keep_latest_per_key, claims.schema).withColumn(
            "_clock", timestamp_micros("_clock")
        )
        deduped_df = latest_df.withWatermark(
            "_clock", f"{to_micros(self.delay)} microseconds"
        ).dropDuplicatesWithinWatermark(keys)
        return deduped_df.select(*keys, lit(True).alias("_claims"))

    def _firsts(self, claims: DataFrame, late_count: int) -> DataFrame:
        """Return the keys first seen in this batch, with their first arrival and earliest possible state eviction."""
        horizon = self._horizon()
        delay_micros = to_micros(self.delay)
        is_first_batch = not self.output.holding("seen")
        has_marker = bool_or(col("_clock").isNull())
        if is_first_batch:
            # An empty state store emits a marker for every key that reaches it, so the markers need not be read.
            claims = claims.filter(col("_clock").isNotNull())
            has_marker = F.max("_clock") > horizon
        per_key = claims.groupBy(*self.keys).agg(
            F.min(self.arrival).alias(self.arrival),
            when(has_marker, F.min("_clock") + delay_micros)
            .otherwise(0)
            .alias("held_until"),
            (has_marker | (F.max("_clock") <= horizon)).alias("may_be_new"),
        )
        candidates = per_key.filter("may_be_new").drop("may_be_new")
        if is_first_batch:
            return candidates
        candidates = materialize(candidates)
        seen = self._seen().read()
        history_to_check = (
            seen if late_count else seen.filter(col("held_until") <= horizon)
        )
        existing_keys = filter_history_by_keys(
            history_to_check.select(*self.keys), candidates.select(*self.keys)
        )
        return candidates.join(existing_keys, list(self.keys), "anti")
