"""Working on bundles of rows that belong together, each as one Arrow table inside a task."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordloom.session import shuffle_partition_count


def bucket_id(keys: Sequence[str], bundles: int) -> Column:
    """The bundle, from 0, that all rows of a key fall into."""
    return pmod(xxhash64(*keys), lit(bundles)).cast("int")


def map_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    bundles: int,
    compute: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Run ``compute`` on each bundle and keep the columns of ``schema``.

    A bundle is loaded whole, so the caller must have measured that its keys, and so its bundles, are small.
    """
    arrow_schema = to_arrow_schema(schema)

    def apply(bundle: pa.Table) -> pa.Table:
        # Instants arrive labelled with the session's zone, but are accepted back only when labelled UTC.
        return compute(bundle).select(arrow_schema.names).cast(arrow_schema)

    bundled = rows.withColumn("_bundle", bucket_id(keys, bundles))
    dealt_out = bundled.repartitionById(
        min(bundles, shuffle_partition_count(rows.sparkSession)), "_bundle"
    )
    return dealt_out.groupBy("_bundle").applyInArrow(apply, schema)
