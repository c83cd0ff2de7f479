"""Range partitioning of skewed keys into ordered slices that can be processed in parallel.

A window or a fold sends all rows of a key to one task. This module samples the data to detect keys that are too
large for that, and picks range boundaries along their sort order. The boundaries are embedded in the plan as a
literal, so slice assignment is deterministic across scans and task retries, and needs no checkpoint.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    desc_nulls_last,
    from_json,
    get,
    lit,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from recordloom.session import shuffle_partition_count

SLICE_COLUMN = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.recordloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
MAX_BOUNDARIES = 16_384
SAMPLES_PER_SLICE = 32

_KEY_HASH = "_key_hash"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order. By default, nulls sort last in both directions."""

    name: str
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        """Return the key as a sort expression."""
        if self.descending:
            return (
                desc_nulls_first(self.name)
                if self.nulls_first
                else desc_nulls_last(self.name)
            )
        return (
            asc_nulls_first(self.name)
            if self.nulls_first
            else asc_nulls_last(self.name)
        )

    def follows(self, other: Column) -> Column:
        """Return whether the row's value sorts strictly after ``other``."""
        value = col(self.name)
        value_comparison = value < other if self.descending else value > other
        null_comparison = (
            value.isNull() < other.isNull()
            if self.nulls_first
            else value.isNull() > other.isNull()
        )
        return coalesce(value_comparison, null_comparison)


Order = Sequence[str | SortKey]


def to_sort_keys(order: Order) -> list[SortKey]:
    """Normalize ``order`` to sort keys, treating plain column names as ascending."""
    return [key if isinstance(key, SortKey) else SortKey(key) for key in order]


@dataclass(frozen=True)
class SlicedRows:
    """A DataFrame whose ``SLICE_COLUMN`` is non-decreasing in sort order within each key.

    There are at most ``MAX_BOUNDARIES`` boundaries, so any table with one row per slice of the split keys is small.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[SortKey]
    split_hashes: frozenset[int]

    def is_split(self) -> Column:
        """Return a predicate matching the rows of keys that span multiple slices."""
        return _key_hash(self.keys).isin(sorted(self.split_hashes))

    def key_text(self) -> Column:
        """Serialize the key to a JSON string that uniquely identifies it, even if it contains nulls."""
        return to_json(struct(*self.keys), _LOSSLESS_JSON_OPTIONS)

    def sort_columns(self) -> list[Column]:
        """Return the order as sort expressions."""
        return [key.column() for key in self.order]

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by key and slice."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *self.sort_columns()
        )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting across tasks is not worthwhile."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def slice_skewed_keys(
    df: DataFrame, keys: Sequence[str], order: Order, row_count: int | None = None
) -> SlicedRows:
    """Slice every key that has a disproportionate share of the rows and exceeds ``MIN_SLICE_ROWS_SETTING``.

    ``order`` must be unique within a key. ``df`` is sampled eagerly, and counted unless ``row_count`` is given, so
    materialize it first if it is expensive to compute.
    """
    spark = df.sparkSession
    order = to_sort_keys(order)
    row_count = df.count() if row_count is None else row_count
    rows_per_slice = max(
        min_slice_rows(spark),
        row_count // min(MAX_BOUNDARIES, 4 * shuffle_partition_count(spark)),
    )

    hashed_df = df.withColumn(_KEY_HASH, _key_hash(keys))
    sort_keys = [SortKey(_KEY_HASH), *order]
    sort_keys_df = hashed_df.select(*(key.name for key in sort_keys))
    boundaries = (
        _sample_boundaries(sort_keys_df, sort_keys, rows_per_slice)
        if row_count > rows_per_slice
        else []
    )
    if keys and not boundaries:
        return SlicedRows(df.withColumn(SLICE_COLUMN, lit(0)), keys, order, frozenset())

    sliced_df = hashed_df.withColumn(
        SLICE_COLUMN,
        _count_boundaries_before(
            sort_keys, _boundaries_to_array(boundaries, sort_keys_df), len(boundaries)
        ),
    ).drop(_KEY_HASH)
    return SlicedRows(
        sliced_df,
        keys,
        order,
        frozenset(json.loads(boundary)[_KEY_HASH] for boundary in boundaries),
    )


def partition_by_range(df: DataFrame, order: Order, num_partitions: int) -> DataFrame:
    """Range-partition ``df`` by ``order``.

    ``repartitionByRange`` needs an extra scan of full rows for sampling, whereas this samples only the order columns.
    """
    order, num_partitions = to_sort_keys(order), min(num_partitions, MAX_BOUNDARIES)
    sort_keys_df = df.select(*(key.name for key in order))
    boundaries = _sample_boundaries(
        sort_keys_df, order, 1 + sort_keys_df.count() // num_partitions
    )
    return df.repartitionById(
        len(boundaries) + 1,
        _count_boundaries_before(
            order, _boundaries_to_array(boundaries, sort_keys_df), len(boundaries)
        ),
    )


def _boundaries_to_array(boundaries: Sequence[str], sort_keys_df: DataFrame) -> Column:
    return from_json(
        lit(f"[{','.join(boundaries)}]"),
        ArrayType(sort_keys_df.schema),
        _LOSSLESS_JSON_OPTIONS,
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def _sample_boundaries(
    sort_keys_df: DataFrame, sort_keys: Sequence[SortKey], rows_per_slice: int
) -> list[str]:
    """Return sorted, evenly spaced range boundaries within each skewed key, as JSON strings.

    The sample has at most about ``SAMPLES_PER_SLICE * MAX_BOUNDARIES`` rows, so a single task can sort it.
    """
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sort_columns = [key.column() for key in sort_keys]
    sample_df = sort_keys_df.sample(
        fraction=stride / rows_per_slice, seed=0
    ).repartition(1)
    partition_columns = {_KEY_HASH} & set(sort_keys_df.columns)
    rank_in_key = row_number().over(
        Window.partitionBy(spark_partition_id(), *partition_columns).orderBy(
            *sort_columns
        )
    )
    boundaries_df = sample_df.withColumn("_rank", rank_in_key).filter(
        col("_rank") % stride == 0
    )
    json_df = boundaries_df.sortWithinPartitions(*sort_columns).select(
        to_json(struct(*sort_keys_df.columns), _LOSSLESS_JSON_OPTIONS)
    )
    return [boundary for (boundary,) in json_df.collect()]


def _count_boundaries_before(
    sort_keys: Sequence[SortKey], boundaries: Column, boundary_count: int
) -> Column:
    """Count the boundaries that sort before the row, using binary search."""

    def advance_search(offset: Column, step: Column) -> Column:
        boundary = get(boundaries, offset + step - 1)
        is_after_boundary = when(boundary.isNull(), False)
        for key in sort_keys:
            is_after_boundary = is_after_boundary.when(
                ~col(key.name).eqNullSafe(boundary[key.name]),
                key.follows(boundary[key.name]),
            )
        return when(is_after_boundary, offset + step).otherwise(offset)

    step_sizes = [
        1 << bit for bit in reversed(range(max(boundary_count.bit_length(), 1)))
    ]
    return aggregate(lit(step_sizes), lit(0), advance_search)
