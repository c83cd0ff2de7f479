"""Row numbers and running aggregates that scale to skewed keys and whole tables.

Each is computed with a window over one slice, then combined with the aggregate of the same key's preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, lit, struct

from recordloom.plans.slices import SLICE_COLUMN, Order, SlicedRows, slice_skewed_keys

_CARRY = "_carry"


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_column: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each key, starting at 1. With no keys, number the whole table."""
    sliced = slice_skewed_keys(df, keys, order, row_count)
    row_number = F.row_number().over(sliced.window()) + coalesce(_CARRY, lit(0)).cast(
        "bigint"
    )
    return (
        _with_carry(sliced, count("*"), F.sum)
        .withColumn(output_column, row_number)
        .drop(SLICE_COLUMN, _CARRY)
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    output_column: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add the maximum of ``value`` over the key's preceding rows, or null for its first row.

    If ``value`` is a struct that starts with the order columns, the result is the previous row.
    """
    sliced = slice_skewed_keys(df, keys, order, row_count)
    max_in_slice = F.max(value).over(
        sliced.window().rowsBetween(Window.unboundedPreceding, -1)
    )
    with_carry_df = _with_carry(sliced, F.max(value), F.max)
    return with_carry_df.withColumn(output_column, greatest(max_in_slice, _CARRY)).drop(
        SLICE_COLUMN, _CARRY
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_column: str,
    output_column: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add the sum of the integer ``value_column`` over the key's preceding rows, or 0 for its first row."""
    sliced = slice_skewed_keys(df, keys, order, row_count)
    sum_in_slice = F.sum(value_column).over(
        sliced.window().rowsBetween(Window.unboundedPreceding, -1)
    )
    total = coalesce(sum_in_slice, lit(0)) + coalesce(_CARRY, lit(0))
    return (
        _with_carry(sliced, F.sum(value_column), F.sum)
        .withColumn(output_column, total)
        .drop(SLICE_COLUMN, _CARRY)
    )


def _with_carry(
    sliced: SlicedRows, slice_aggregate: Column, combine: Callable[[str], Column]
) -> DataFrame:
    """Add the combined aggregate of the key's preceding slices. The broadcast has one row per slice of a split key."""
    if not sliced.split_hashes:
        return sliced.rows.withColumn(_CARRY, lit(None))
    preceding_window = (
        Window.partitionBy(*sliced.keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_keys = [*sliced.keys, SLICE_COLUMN]
    carry_df = (
        sliced.rows.filter(sliced.is_split())
        .groupBy(*join_keys)
        .agg(slice_aggregate.alias(_CARRY))
        .select(
            struct(*join_keys).alias("_owner"),
            combine(_CARRY).over(preceding_window).alias(_CARRY),
        )
    )
    return sliced.rows.join(
        broadcast(carry_df), struct(*join_keys) == col("_owner"), "left"
    ).drop("_owner")
