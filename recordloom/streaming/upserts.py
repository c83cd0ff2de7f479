"""Keyed tables that support streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log1p, struct
from pyspark.sql.types import IntegralType, StructType

from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.picking import last_per_key
from recordloom.sources.outputs import Output
from recordloom.sources.tables import input_file_count

REWRITE_EVERY = 16
MAX_KEY_RANGES = 8


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def read_committed_rows(
    output: Output, name: str, schema: StructType | str
) -> DataFrame:
    """Return all rows committed to a table, or an empty DataFrame if it has no commits yet."""
    return (
        output.read_all(name)
        if output.holding(name)
        else empty_dataframe(output.spark, schema)
    )


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate of at most ``MAX_KEY_RANGES`` ranges that covers all values of an integer key in a batch.

    The predicate is pushed down to scans, where Parquet statistics skip the rest of a long history. Keys are bucketed
    by the logarithm of their distance from the maximum, so a few old keys do not force a scan of everything in between.
    """
    if not isinstance(batch.schema[key].dataType, IntegralType):
        return lit(True)
    distance = batch.agg(F.max(key)).scalar().cast("decimal(20,0)") - col(key)
    buckets = (
        batch.dropna(subset=key)
        .select(key, floor(8 * log1p(distance)).alias("_group"))
        .groupBy("_group")
    )
    ranges = sorted(row[1:] for row in buckets.agg(F.min(key), F.max(key)).collect())
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = sorted({0, *indices_by_gap[: MAX_KEY_RANGES - 1], len(ranges)})
    return reduce(
        or_,
        (
            col(key).between(ranges[a][0], ranges[b - 1][1])
            for a, b in pairwise(boundaries)
        ),
        lit(False),
    )


def filter_history_by_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows from earlier batches that match one of this batch's ``keys``."""
    if input_file_count(history):
        history = history.filter(build_key_range_filter(keys, keys.columns[0]))
    return lookup(history, keys.distinct(), keys.columns, "semi")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that starts as ``initial`` and to which each batch writes only its changed rows.

    Reads return the latest row per key. Every ``REWRITE_EVERY``-th batch compacts the table by rewriting it in full,
    which caps the number of parts a reader must merge. If the writer guarantees that ``keys_are_unique`` across all
    parts, they are simply unioned, without a shuffle.
    """

    output: Output
    name: str
    keys: Sequence[str]
    initial: DataFrame
    keys_are_unique: bool = False

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the table as of the last commit, optionally semi-joined to ``only`` on a subset of the key columns."""
        df = self._latest(self._parts())
        return df if only is None else filter_history_by_keys(df, only)

    def upsert(self, changes: DataFrame) -> dict[str, DataFrame]:
        """Return the data the next commit must write to upsert ``changes``, which must have at most one row per key."""
        changes = changes.select(*self.initial.columns)
        df = (
            self._latest([*self._parts(), materialize(changes)])
            if self.is_rewrite_due()
            else changes
        )
        return {self.name: df.sortWithinPartitions(self.keys[0])}

    def is_rewrite_due(self) -> bool:
        """Return whether the next commit rewrites the whole table."""
        return (len(self.output.holding(self.name)) + 1) % REWRITE_EVERY == 0

    def _parts(self) -> list[DataFrame]:
        commits = self.output.holding(self.name)
        compacted_count = len(commits) // REWRITE_EVERY * REWRITE_EVERY
        parts = [
            self.output.read_commits(self.name, [commit])
            for commit in commits[max(compacted_count - 1, 0) :]
        ]
        return parts if compacted_count else [self.initial, *parts]

    def _latest(self, parts: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key. The first part is usually by far the largest, so it is only anti-joined."""
        base, *updates = parts
        if not updates or self.keys_are_unique:
            return reduce(DataFrame.unionByName, parts)
        versioned = reduce(
            DataFrame.unionByName,
            (part.withColumn("_part", lit(i)) for i, part in enumerate(updates)),
        )
        latest = (
            updates[0]
            if len(updates) == 1
            else last_per_key(versioned, self.keys, ["_part"]).drop("_part")
        )
        key = struct(*self.keys)
        return base.join(
            versioned.select(key.alias("_updated")), key == col("_updated"), "anti"
        ).unionByName(latest)
