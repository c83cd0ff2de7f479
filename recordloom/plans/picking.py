"""Deduplication to one row per key, using an aggregate so that partial aggregation reduces rows before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, plus any ``aggregates`` over that key's rows."""
    return _select_per_key(min_by, df, keys, order, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, plus any ``aggregates`` over that key's rows."""
    return _select_per_key(max_by, df, keys, order, aggregates)


def _select_per_key(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    aggregated_df = df.groupBy(*keys).agg(
        select_fn(values, sort_key).alias("_picked"), *aggregates
    )
    aggregate_columns = aggregated_df.columns[len(keys) + 1 :]
    return aggregated_df.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns),
        *aggregate_columns,
    )
