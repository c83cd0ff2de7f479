"""Running totals and windowed counts that never drop late data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, window

from recordloom.functions.times import interval_start, to_micros, add_duration
from recordloom.operators.relational import sum_or_zero
from recordloom.plans.lineage import materialize
from recordloom.sources.outputs import Draft, Output
from recordloom.streaming.consumer import consume
from recordloom.streaming.upserts import (
    KeyedTable,
    empty_dataframe,
    read_committed_rows,
)

_GROUP = ["interval_start", "event_type"]
_COUNTS = ["on_time_count", "late_count"]
_COUNT_SCHEMA = "interval_start timestamp, event_type string, on_time_count bigint, late_count bigint"


def aggregate_customer_totals(deliveries: DataFrame) -> DataFrame:
    """Return the delivery count and net units per customer. Accepts a streaming or batch DataFrame."""
    aggregations = count("*").alias("deliveries"), sum_or_zero("quantity_delta").alias(
        "net_units"
    )
    return deliveries.groupBy("customer_id").agg(*aggregations)


def publish_aggregate(
    aggregate: DataFrame, output: Output, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Run a streaming aggregation, upsert each batch's updated groups into a table, and return that table."""
    table = KeyedTable(
        output, table_name, keys, empty_dataframe(output.spark, aggregate.schema)
    )
    consume(
        aggregate, output, lambda batch, draft: draft.write_all(table.upsert(batch))
    )
    return table.read()


@dataclass(frozen=True)
class IntervalCounter:
    """Counts deliveries per event-time interval and event type, in the ``counts`` and ``corrections`` tables.

    Each interval is a tumbling window in the state store. Once event time is ``delay`` past its end, the window
    closes and is evicted, and its row in ``counts`` is final. Rows for a closed window are appended to
    ``corrections`` as increments. So are rows whose event time is more than ``delay`` after their arrival: they must
    not advance the watermark, or a single skewed clock would close all windows.

    A delivery is late if it is received ``delay`` or more after its interval ends. This depends only on the row,
    so the combined totals of the two tables are independent of batch boundaries.
    """

    output: Output
    width: timedelta
    delay: timedelta

    def run(self, deliveries: DataFrame) -> DataFrame:
        """Process all available deliveries, which may arrive in any order, and return all counts."""
        window_start = interval_start(col("occurred_at"), self.width)
        is_late = col("received_at") >= add_duration(
            window_start, self.width + self.delay
        )
        is_plausible = col("occurred_at") <= add_duration(
            col("received_at"), self.delay
        )
        increments = dict(
            zip(_COUNTS, [(~is_late).cast("bigint"), is_late.cast("bigint")])
        )
        flagged_df = deliveries.withColumns(
            {"interval_start": window_start, "is_plausible": is_plausible, **increments}
        )

        window_totals = (
            flagged_df.filter("is_plausible")
            .withWatermark("occurred_at", f"{to_micros(self.delay)} microseconds")
            .groupBy(
                window("occurred_at", f"{to_micros(self.width)} microseconds"),
                "event_type",
            )
            .agg(*(F.sum(name).alias(name) for name in _COUNTS))
            .select("window.start", "event_type", lit(True), *_COUNTS, lit(True))
        )
        row_increments = flagged_df.select(
            *_GROUP, "is_plausible", *_COUNTS, lit(False).alias("is_window")
        )
        consume(row_increments.union(window_totals), self.output, self._apply)
        return self.read()

    def read(self) -> DataFrame:
        """Return the counts as of the last committed batch, including corrections."""
        combined_df = (
            self._table()
            .read()
            .unionByName(read_committed_rows(self.output, "corrections", _COUNT_SCHEMA))
        )
        return combined_df.groupBy(*_GROUP).agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )

    def _apply(self, batch: DataFrame, draft: Draft) -> None:
        """Upsert the totals of open windows and append the remaining counts as corrections.

        A window accepts either all or none of its rows in a batch, so one that emits no updated totals has closed.
        """
        totals = (
            coalesce(F.max(when(col("is_window"), col(name))), F.sum(name))
            for name in _COUNTS
        )
        groups = (
            batch.groupBy(*_GROUP, "is_plausible")
            .agg(bool_or("is_window"), *totals)
            .drop("is_plausible")
        )
        groups = materialize(
            groups.toDF(*_GROUP, "is_open", *_COUNTS), self.output.spark
        )
        corrections = groups.filter("NOT is_open").drop("is_open")
        draft.write_all(
            {
                "corrections": corrections,
                **self._table().upsert(groups.filter("is_open")),
            }
        )

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.output,
            "counts",
            _GROUP,
            empty_dataframe(self.output.spark, _COUNT_SCHEMA),
        )
