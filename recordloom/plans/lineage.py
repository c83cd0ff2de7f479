"""Lineage truncation that tolerates executor loss."""

from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from recordloom.session import run_concurrently
from recordloom.sources import folders


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the cluster's shared folder and read it back, so it is computed only once.

    Unlike a checkpoint, Parquet supports column pruning downstream and gives the planner accurate size statistics.
    If ``spark`` is given, the result is read in that session, which moves a micro-batch out of its streaming session.
    """
    path = f"{folders.create_scratch_folder(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count_if(lit(condition)).alias("rows"))),
        observation.get["rows"],
    )


def materialize_with_metrics(
    rows: DataFrame, spark: SparkSession | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute named aggregates over all its rows in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics), spark), observation.get


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
