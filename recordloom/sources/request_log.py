"""Helpers for reading the API request log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from recordloom.sources.tables import read_table


def read_requests(
    spark: SparkSession, data_dir: str, *columns: str, where: Column | None = None
) -> DataFrame:
    """Read ``request_id`` and the given columns from the request log, dropping duplicate rows."""
    log_df = read_table(spark, data_dir, "api_requests")
    return (
        (log_df if where is None else log_df.filter(where))
        .select("request_id", *columns)
        .distinct()
    )


def is_post_to(url: str) -> Column:
    """Return a predicate matching POST requests to exactly this URL."""
    return (col("http_method") == "POST") & (col("request_url") == url)
