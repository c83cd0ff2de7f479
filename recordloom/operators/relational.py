"""Relational operators composed of multiple DataFrame API calls."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)

from recordloom.functions.rules import decode
from recordloom.functions.text import ascii_lower
from recordloom.plans.joins import lookup
from recordloom.plans.scans import with_row_number
from recordloom.plans.slices import Order, to_sort_keys

MAX_PAGE_SIZE = 100
MAX_GRID_AXIS_SIZE = 4096


def enrich_with_default(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    found_col: str,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left join ``lookup_df``, flag matches in ``found_col``, and fill missing or null values from ``defaults``."""
    joined_df = lookup(df, lookup_df.withColumn(found_col, lit(True)), on)
    fill_values = {found_col: False, **(defaults or {})}
    return joined_df.withColumns(
        {name: coalesce(name, lit(default)) for name, default in fill_values.items()}
    )


def split_by_existence(
    df: DataFrame, reference_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows by whether the join key exists in ``reference_df``."""
    keys_df = reference_df.select(on).distinct()
    return lookup(df, keys_df, on, "semi"), lookup(df, keys_df, on, "anti")


def lookup_ignore_case(
    df: DataFrame, key_col: str, mapping: Mapping[str, object], output_col: str
) -> DataFrame:
    """Look up ``key_col`` in ``mapping``, ignoring ASCII case, and add the result as ``output_col``."""
    lowercase_mapping = {
        key.encode().lower().decode(): value for key, value in mapping.items()
    }
    if len(lowercase_mapping) < len(mapping):
        raise ValueError("two entries of the dictionary differ only in case")
    return df.withColumn(
        output_col, decode(ascii_lower(col(key_col)), lowercase_mapping)
    )


def count_grid(
    groups_df: DataFrame,
    df: DataFrame,
    key_col: str,
    axis_col: str,
    low: int,
    high: int,
    output_col: str,
) -> DataFrame:
    """Count rows for every group and every ``axis_col`` value from ``low`` to ``high`` that occurs in ``df``.

    The range bounds the axis size, so its values are collected into one small array that each group explodes.
    The grid is never shuffled.
    """
    if not 0 <= high - low < MAX_GRID_AXIS_SIZE:
        raise ValueError(f"a grid axis has 1 to {MAX_GRID_AXIS_SIZE} values")
    in_range_df = df.filter(col(axis_col).between(low, high))
    axis_values = in_range_df.agg(collect_set(axis_col)).scalar()
    cells_df = in_range_df.groupBy(key_col, axis_col).count()
    counts_df = cells_df.groupBy(key_col).agg(
        map_from_entries(collect_list(struct(axis_col, "count"))).alias("_counts")
    )
    grid_df = (
        groups_df.select(key_col)
        .join(counts_df, key_col, "left")
        .select(key_col, "_counts", axis_values.alias("_values"))
    )
    count = coalesce(try_element_at("_counts", col(axis_col)), lit(0))
    return grid_df.withColumn(axis_col, explode("_values")).select(
        key_col, axis_col, count.alias(output_col)
    )


def sample_every_nth(
    df: DataFrame, keys: Sequence[str], order: Order, n: int = 2
) -> DataFrame:
    """Keep every nth row per key (positions 0, n, 2n, ...), adding the position as ``row_no``."""
    if n < 1:
        raise ValueError(f"n must be positive, not {n}")
    numbered_df = with_row_number(df, keys, order, "row_no").withColumn(
        "row_no", col("row_no") - 1
    )
    return numbered_df.filter(col("row_no") % n == 0)


def assign_serial_ids(
    new_df: DataFrame, existing_df: DataFrame, id_col: str, order: Order
) -> DataFrame:
    """Assign consecutive ids to new rows, starting after the maximum ``id_col`` in ``existing_df``, or at 1."""
    max_id = existing_df.agg(coalesce(F.max(id_col), lit(0))).scalar()
    return with_row_number(new_df, [], order, id_col).withColumn(
        id_col, col(id_col) + max_id
    )


@dataclass(frozen=True)
class PaginationConfig:
    """Page size settings, validated at configuration time rather than per request."""

    default: int = 20
    maximum: int = MAX_PAGE_SIZE

    def __post_init__(self) -> None:
        if not 1 <= self.maximum <= MAX_PAGE_SIZE:
            raise ValueError(
                f"the maximum page size is 1 to {MAX_PAGE_SIZE}, not {self.maximum}"
            )

    def size(self, requested_size: int | None) -> int:
        """Return the requested or default page size, clamped between 1 and ``maximum``."""
        return min(
            max(self.default if requested_size is None else requested_size, 1),
            self.maximum,
        )

    def size_column(self, requested_size: Column) -> Column:
        """Return the page size for each request, as the column equivalent of ``size``."""
        return least(
            greatest(coalesce(requested_size, lit(self.default)), lit(1)),
            lit(self.maximum),
        )


def take_page(
    df: DataFrame,
    order: Order,
    requested_size: int | None,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Return the first page. Each task keeps only its top rows, which avoids a global sort."""
    return df.orderBy(*(key.column() for key in to_sort_keys(order))).limit(
        pagination.size(requested_size)
    )


def sample_and_shuffle(
    df: DataFrame, key_col: str, seed: int, draws: int | None = None
) -> DataFrame:
    """Sample ``draws`` rows with replacement (default: the row count). ``draw_no`` gives their random order.

    Each draw hashes the seed and the draw number to a rank in the ordering of ``key_col``, which must be unique.
    The sample is therefore deterministic regardless of partitioning or task retries.
    """
    row_count = df.count()
    draws = row_count if draws is None else draws
    if draws < 0 or (draws and not row_count):
        raise ValueError(f"cannot make {draws} draws from {row_count} rows")
    rank = pmod(xxhash64(lit(seed), "id"), lit(max(row_count, 1))) + 1
    draws_df = df.sparkSession.range(1, draws + 1).select(
        col("id").alias("draw_no"), rank.alias("_rank")
    )
    return draws_df.join(with_row_number(df, [], [key_col], "_rank"), "_rank").drop(
        "_rank"
    )


def sum_or_zero(value: Column | str) -> Column:
    """Return the exact sum, ignoring nulls, or zero if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
