"""Per-key running counters where each row, in order, is applied only if the counter is within that row's bounds.

This fold covers reserving stock while it is available, incrementing a version only if the expected one is current,
and assigning a revision number to a rollback only if its target exists. A window function cannot express it, because
each decision depends on which earlier rows were rejected.

Each key's rows are collected into an array and folded with built-in Spark functions. Only histories whose row count
exceeds the array limit are streamed through Python instead.

The slices of a skewed key are first run speculatively, in parallel, from guessed start values. Each trial reports the
final counter for every start within a fixed radius of the guess, plus the full range of starts that lead to the same
decisions as the guess. One trial therefore usually resolves a slice even if the guess was wrong. Guesses affect only
the number of passes, and each pass reads only a narrow projection of the unresolved slices.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from recordloom.functions.arrays import chunk_array, scan_left
from recordloom.functions.arrow_rows import iter_row_tuples
from recordloom.plans.lineage import materialize
from recordloom.plans.slices import SLICE_COLUMN, Order, SlicedRows, slice_skewed_keys

MAX_FOLDED_ROWS_SETTING = "spark.recordloom.maxFoldedRows"
DEFAULT_MAX_FOLDED_ROWS = 65_536

_TRIAL_RADIUS = 48
_CHUNK_ROWS = 64
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_COUNTER_INPUT_COLUMNS = ["_start", "_step", "_at_least", "_at_most"]


def with_guarded_counter(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    start: Column,
    step: Column,
    at_least: Column,
    at_most: Column | None = None,
) -> DataFrame:
    """Add ``is_applied`` and ``counter_after`` to every row.

    A row is applied, adding its ``step``, if the counter is between ``at_least`` and ``at_most``. A null bound means
    unbounded, and a row with a null step is never applied. ``start`` must be the same for all rows of a key.
    """
    input_exprs = [
        coalesce(start, lit(0)),
        coalesce(step, lit(0)),
        coalesce(at_least, lit(_LOWEST)),
        lit(_HIGHEST) if at_most is None else coalesce(at_most, lit(_HIGHEST)),
    ]
    moves = rows.withColumns(
        {
            name: expr.cast("bigint")
            for name, expr in zip(_COUNTER_INPUT_COLUMNS, input_exprs)
        }
    )
    row_count = rows.count()
    sliced = slice_skewed_keys(moves, keys, order, row_count)
    initialized_df = (
        _with_slice_starts(sliced, _resolve_slice_starts(sliced))
        if sliced.split_hashes
        else sliced.rows
    )
    is_applied = step.isNotNull() & _is_in_range()
    counter_after = col("_counter") + when(is_applied, col("_step")).otherwise(0)
    folded_df = _fold(initialized_df, sliced, row_count).withColumns(
        {"is_applied": is_applied, "counter_after": counter_after}
    )
    return folded_df.drop(SLICE_COLUMN, "_counter", *_COUNTER_INPUT_COLUMNS)


def _is_in_range() -> Column:
    return col("_counter").between(col("_at_least"), col("_at_most"))


def _fold(rows: DataFrame, sliced: SlicedRows, row_count: int) -> DataFrame:
    """Add ``_counter``, the counter value before each row is applied."""
    group_cols = [*sliced.keys, SLICE_COLUMN, "_start"]
    order = sliced.sort_columns()
    max_rows = int(
        rows.sparkSession.conf.get(
            MAX_FOLDED_ROWS_SETTING, str(DEFAULT_MAX_FOLDED_ROWS)
        )
    )
    if (
        row_count <= max_rows
        or rows.groupBy(*group_cols)
        .agg(count("*").alias("_n"))
        .filter(col("_n") > max_rows)
        .isEmpty()
    ):
        return _fold_arrays(rows, group_cols, order)
    flagged_df = rows.withColumn(
        "_is_long", count("*").over(Window.partitionBy(*group_cols)) > max_rows
    )
    short_df, long_df = (
        flagged_df.filter(col("_is_long") == is_long).drop("_is_long")
        for is_long in (False, True)
    )
    return _fold_arrays(short_df, group_cols, order).unionByName(
        _fold_streaming(long_df, group_cols, order)
    )


def _fold_arrays(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Compute the counter at the start of each chunk of a history, then within each chunk, using a single shuffle."""

    def apply_row(counter: Column, row: Column) -> Column:
        return when(
            counter.between(row["_at_least"], row["_at_most"]), counter + row["_step"]
        ).otherwise(counter)

    def apply_chunk(counter: Column, chunk: Column) -> Column:
        return aggregate(chunk, counter, apply_row)

    payload_cols = [name for name in rows.columns if name not in group_cols]
    numbered_df = rows.withColumn(
        "_place", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    history = array_sort(
        collect_list(struct("_place", *payload_cols)),
        lambda a, b: a["_place"] - b["_place"],
    )
    chunks_df = numbered_df.groupBy(*group_cols).agg(history.alias("_part"))
    chunks_df = chunks_df.withColumns(
        {"_part": chunk_array(col("_part"), _CHUNK_ROWS), "_counter": col("_start")}
    )
    for fold_func in (apply_chunk, apply_row):
        counters = F.slice(
            scan_left(col("_part"), col("_counter"), fold_func), 1, size("_part")
        )
        chunks_df = chunks_df.select(
            *group_cols,
            inline(arrays_zip("_part", counters)).alias("_part", "_counter"),
        )
    return chunks_df.select(*group_cols, "_part.*", "_counter").select(
        *rows.columns, "_counter"
    )


def _fold_streaming(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Fold histories batch by batch, so memory use does not grow with their length."""

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, counter = None, 0
        for batch in batches:
            counters = []
            group_keys = iter_row_tuples(batch, group_cols)
            for group_key, (start, step, at_least, at_most) in zip(
                group_keys, iter_row_tuples(batch, _COUNTER_INPUT_COLUMNS)
            ):
                if group_key != current_key:
                    current_key, counter = group_key, start
                counters.append(counter)
                if at_least <= counter <= at_most:
                    counter += step
            yield batch.append_column("_counter", pa.array(counters, pa.int64()))

    sorted_df = rows.repartition(*group_cols).sortWithinPartitions(*group_cols, *order)
    return sorted_df.mapInArrow(
        fold_partition, StructType([*rows.schema, StructField("_counter", LongType())])
    )


@dataclass(frozen=True)
class _SliceTrial:
    """Result of a speculative run: ``ends`` has the final counter for each start within ``_TRIAL_RADIUS`` of ``start``.

    Any start between ``lowest_start`` and ``highest_start`` produces the same net change as ``start``.
    """

    start: int
    ends: Sequence[int]
    lowest_start: int
    highest_start: int

    @property
    def moved(self) -> int:
        """The net change in the counter when the slice begins at ``start``."""
        return self.ends[_TRIAL_RADIUS] - self.start

    def end_from(self, start: int) -> int | None:
        """Return the counter after the slice, or None if this trial does not cover ``start``."""
        if abs(start - self.start) <= _TRIAL_RADIUS:
            return self.ends[start - self.start + _TRIAL_RADIUS]
        return (
            start + self.moved
            if self.lowest_start <= start <= self.highest_start
            else None
        )


@dataclass
class _SliceSummary:
    key: str
    number: int
    first_guess: int
    trials: list[_SliceTrial] = field(default_factory=list)

    def end_from(self, start: int) -> int | None:
        """Return the counter after this slice, or None if no trial covers ``start``."""
        return next(
            (
                end
                for trial in self.trials
                if (end := trial.end_from(start)) is not None
            ),
            None,
        )

    def likely_end(self) -> int | None:
        """Return the final counter of the trial with the largest absolute change, or None if there are no trials."""
        trial = max(self.trials, key=lambda t: abs(t.moved), default=None)
        return trial and trial.start + trial.moved


_SliceStart = tuple[str, int, int]


def _resolve_slice_starts(sliced: SlicedRows) -> list[_SliceStart]:
    """Return the exact starting counter of every slice of the split keys. Only per-slice summaries are collected."""
    order = [key.name for key in sliced.order]
    split_df = sliced.rows.filter(sliced.is_split())
    moves = materialize(
        split_df.select(
            sliced.key_text().alias("_key"),
            SLICE_COLUMN,
            *order,
            *_COUNTER_INPUT_COLUMNS,
        )
    )
    ordered_lower_bound = when(
        (col("_at_least") > _LOWEST) & (col("_step") != 0), struct(*order, "_at_least")
    )
    initial_guess = coalesce(F.min(ordered_lower_bound)["_at_least"], F.min("_start"))
    slice_stats_df = moves.groupBy("_key", SLICE_COLUMN).agg(
        F.min("_start"), initial_guess
    )
    slices_by_key: dict[tuple[str, int], list[_SliceSummary]] = defaultdict(list)
    for key, slice_id, start, first_guess in sorted(slice_stats_df.collect()):
        slices_by_key[key, start].append(_SliceSummary(key, slice_id, first_guess))
    slices = {
        (summary.key, summary.number): summary
        for key_slices in slices_by_key.values()
        for summary in key_slices
    }

    while True:
        results = [
            _propagate_starts(key_slices, start)
            for (_, start), key_slices in slices_by_key.items()
        ]
        guesses = [guess for _, key_guesses in results for guess in key_guesses]
        if not guesses:
            return [
                start for resolved_starts, _ in results for start in resolved_starts
            ]
        _run_trials(moves, sliced.sort_columns(), guesses, slices)


def _propagate_starts(
    key_slices: Sequence[_SliceSummary], counter: int
) -> tuple[list[_SliceStart], set[_SliceStart]]:
    """Propagate the counter through one key's slices, and return the resolved starts and the guesses to try next.

    Each unresolved slice gets up to two guesses: the last known counter and an estimate based on earlier trials.
    """
    resolved_starts = []
    for summary in key_slices:
        resolved_starts.append((summary.key, summary.number, counter))
        if (end := summary.end_from(counter)) is None:
            break
        counter = end

    guesses, estimate = set(), counter
    for summary in key_slices[len(resolved_starts) - 1 : -1]:
        estimate = summary.first_guess if estimate is None else estimate
        guesses |= {
            (summary.key, summary.number, start)
            for start in (counter, estimate)
            if summary.end_from(start) is None
        }
        end = summary.end_from(estimate)
        estimate = summary.likely_end() if end is None else end
    return resolved_starts, guesses


def _run_trials(
    moves: DataFrame,
    order: Sequence[Column],
    guesses: Sequence[_SliceStart],
    slices: Mapping[tuple[str, int], _SliceSummary],
) -> None:
    group_cols = ["_key", SLICE_COLUMN, "_given"]

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in iter_row_tuples(
                batch, [*group_cols, *_COUNTER_INPUT_COLUMNS[1:]]
            )
        )
        for (key, slice_id, start), slice_rows in groupby(rows, lambda row: row[:3]):
            trial = asdict(_simulate_slice(start, (row[3:] for row in slice_rows)))
            yield pa.record_batch({"summary": [json.dumps([key, slice_id, trial])]})

    is_pending = (col(SLICE_COLUMN) >= min(slice_id for _, slice_id, _ in guesses)) & (
        col("_step") != 0
    )
    trial_input_df = (
        moves.filter(is_pending)
        .join(_broadcast_starts(moves.sparkSession, guesses), ["_key", SLICE_COLUMN])
        .repartition(*group_cols)
    )
    summaries_df = trial_input_df.sortWithinPartitions(*group_cols, *order).mapInArrow(
        simulate_partition, "summary string"
    )
    results = (json.loads(summary) for (summary,) in summaries_df.collect())
    trials = {
        (key, slice_id, trial["start"]): _SliceTrial(**trial)
        for key, slice_id, trial in results
    }
    for key, slice_id, start in guesses:
        slices[key, slice_id].trials.append(
            trials.get((key, slice_id, start)) or _simulate_slice(start, ())
        )


def _simulate_slice(start: int, moves: Iterable[tuple[int, int, int]]) -> _SliceTrial:
    counters = start + np.arange(-_TRIAL_RADIUS, _TRIAL_RADIUS + 1)
    delta = 0
    min_start = _LOWEST
    max_start = _HIGHEST
    for step, at_least, at_most in moves:
        counters += step * ((at_least <= counters) & (counters <= at_most))
        if start + delta < at_least:
            max_start = min(max_start, at_least - delta - 1)
        elif start + delta > at_most:
            min_start = max(min_start, at_most - delta + 1)
        else:
            min_start = max(min_start, at_least - delta)
            max_start = min(max_start, at_most - delta)
            delta = delta + step
    return _SliceTrial(start, counters.tolist(), min_start, max_start)


def _with_slice_starts(sliced: SlicedRows, starts: Sequence[_SliceStart]) -> DataFrame:
    """Overwrite ``_start`` for the slices listed in ``starts``."""
    keyed_df = sliced.rows.withColumn(
        "_key", when(sliced.is_split(), sliced.key_text())
    )
    joined_df = keyed_df.join(
        _broadcast_starts(keyed_df.sparkSession, starts), ["_key", SLICE_COLUMN], "left"
    )
    return joined_df.withColumn("_start", coalesce("_given", "_start")).select(
        *sliced.rows.columns
    )


def _broadcast_starts(spark: SparkSession, starts: Sequence[_SliceStart]) -> DataFrame:
    """Return ``starts`` as a broadcast DataFrame. It stays small, with at most two rows per slice."""
    starts_json = json.dumps(
        [dict(zip(("_key", SLICE_COLUMN, "_given"), start)) for start in starts]
    )
    starts_array = from_json(
        lit(starts_json),
        f"array<struct<_key: string, {SLICE_COLUMN}: int, _given: bigint>>",
    )
    return broadcast(spark.tvf.inline(starts_array))
