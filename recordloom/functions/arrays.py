"""Order-dependent operations on array columns, which avoid a window function and its shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    transform,
    when,
)

from recordloom.functions.rules import let


def fill_forward(values: Column) -> Column:
    """Replace each null element with the last preceding non-null element, in linear time."""

    def fill_nulls(items: Column) -> Column:
        start_markers = transform(
            items, lambda item, index: when(item.isNotNull() | (index == 0), index)
        )
        return let(
            array_compact(start_markers),
            lambda run_starts: flatten(
                transform(run_starts, _make_slicer(items, run_starts))
            ),
        )

    return let(values, fill_nulls)


def chunk_array(values: Column, size: int) -> Column:
    """Split a non-empty array into chunks of ``size`` elements. The last chunk may be shorter."""
    return transform(
        sequence(lit(1), F.size(values), lit(size)),
        lambda start: F.slice(values, start, size),
    )


def scan_left(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return the initial state followed by the accumulated state after each element.

    Each step copies all previous states, so use this only on short arrays.
    """

    def append_next_state(states: Column, value: Column) -> Column:
        return concat(states, array(step(element_at(states, -1), value)))

    return aggregate(values, array(initial), append_next_state)


def _make_slicer(items: Column, run_starts: Column):
    def fill_run(start: Column, run_index: Column) -> Column:
        end = coalesce(get(run_starts, run_index + 1), F.size(items))
        return array_repeat(get(items, start), end - start)

    return fill_run
