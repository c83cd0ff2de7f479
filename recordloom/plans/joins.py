"""Joins that stay parallel under data skew.

A side is broadcast only when its measured size is within the limit, and is shuffled otherwise.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from recordloom.plans.lineage import materialize
from recordloom.session import heap_bytes, shuffle_partition_count

TILE_ROWS = 1024
MAX_BROADCAST_BYTES_SETTING = "spark.recordloom.maxAttachedBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_HASHED_ROW_BYTES = 64
# Building a broadcast takes about five times its size in memory, and a job's earlier broadcasts are not freed right away.
_HEAP_PER_BROADCAST_BYTE = 128
_SHUFFLE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Aggregate|Deduplicate|Join|Window|RepartitionByExpression) ",
    re.MULTILINE,
)


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup_df`` that has few rows per key.

    ``how`` is left, inner, semi or anti. Adaptive query execution (AQE) splits a skewed join partition across
    tasks, but only if both sides come directly from a shuffle. A table that was just aggregated by the join key
    would skip its shuffle, leaving the hot key in a single task. Joining on ``greatest(key, key)``, which has the
    same value but which the planner cannot match to the aggregate's partitioning, keeps the join splittable. A
    materialized table is joined on its plain key, so that filters on the key are pushed down to its scan.
    """
    has_shuffle = _SHUFFLE_OPERATOR_PATTERN.search(
        lookup_df._jdf.queryExecution().analyzed().treeString()
    )
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    aliased_df = lookup_df.select(
        *(
            (greatest(key, key) if has_shuffle else col(key)).alias(alias)
            for key, alias in aliases.items()
        ),
        *(name for name in lookup_df.columns if name not in aliases),
    )
    join_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    return df.join(aliased_df, join_conditions, how).drop(*aliases.values())


def attach(
    df: DataFrame, narrow_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow table to a ``df`` that is expensive to shuffle, such as one holding full documents.

    ``narrow_df`` is materialized and measured first. If it fits within ``MAX_BROADCAST_BYTES_SETTING``, it is
    broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled. The default limit is lower on a small heap.
    """
    materialized_df = materialize(narrow_df)
    return df.join(
        (
            broadcast(materialized_df)
            if is_broadcastable(materialized_df)
            else materialized_df
        ),
        on if isinstance(on, str) else [*on],
        how,
    )


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether the measured size of a materialized table is within the broadcast limit."""
    (size_bytes,) = materialized_df.agg(
        F.sum(octet_length(to_json(struct("*"))) + _HASHED_ROW_BYTES)
    ).first()
    return (size_bytes or 0) <= max_broadcast_bytes(materialized_df.sparkSession)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit for tables that grow with the input data."""
    default_limit = min(
        DEFAULT_MAX_BROADCAST_BYTES, heap_bytes(spark) // _HEAP_PER_BROADCAST_BYTE
    )
    return int(spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(default_limit)))


def flag_existing(
    df: DataFrame, existing_df: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``existing_df``. Duplicate keys never cause fan-out."""
    keys_df = existing_df.select(on).distinct().withColumn(flag_column, lit(True))
    return lookup(df, keys_df, on).withColumn(flag_column, col(flag_column).isNotNull())


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames of distinct rows that may both have many rows per key, returning every match.

    Such a key can have a small input and a huge output, which AQE cannot predict. Hot keys are therefore salted
    on both sides, splitting their matches into tiles of about ``tile_rows`` by ``tile_rows`` that run in separate
    tasks. Other keys form a single tile, and their rows are not replicated.
    """
    keys_df = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    left_salt_count, right_salt_count = (
        ceil(count_if(side) / tile_rows) for side in (col("is_left"), ~col("is_left"))
    )
    salt_counts_df = keys_df.groupBy(*on).agg(
        left_salt_count.alias("_left"), right_salt_count.alias("_right")
    )
    salt_counts_df = materialize(
        salt_counts_df.filter(col("_left") * col("_right") > 1)
    )
    if salt_counts_df.isEmpty():
        return left.join(right, [*on])

    def salt_and_replicate(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        """Assign each row one salt for its own side, and replicate it for every salt of the other side."""
        with_counts_df = lookup(df, salt_counts_df, on).fillna(
            1, [salt_column, other_salt_column]
        )
        salted_df = with_counts_df.withColumn(
            salt_column, pmod(xxhash64(*df.columns), salt_column)
        )
        replicated_df = salted_df.withColumn(
            other_salt_column, explode(sequence(lit(0), col(other_salt_column) - 1))
        )
        return replicated_df.repartition(
            shuffle_partition_count(df.sparkSession), *salt_counts_df.columns
        )

    joined_df = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), salt_counts_df.columns
    )
    return joined_df.drop("_left", "_right")
