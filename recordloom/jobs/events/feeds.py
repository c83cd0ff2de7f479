"""Incremental ingestion of event file feeds that an upstream system appends to."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from recordloom.functions.times import utc_date
from recordloom.sources import folders
from recordloom.sources.json_lines import to_json_line
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table
from recordloom.streaming.archive import FeedArchive

SECOND_DELIVERY_START = date(2025, 3, 16)


def archive_feed(
    spark: SparkSession,
    feed_dir: str,
    schema: str,
    output_dir: str,
    files_per_batch: int | None = None,
    timestamp_column: str = "received_at",
    date_column: str = "received_date",
) -> DataFrame:
    """Ingest new JSON lines under ``feed_dir`` exactly once into a date-partitioned archive, and return the full archive.

    The feed is read in place, ``files_per_batch`` files at a time. Rerun with any batch size to resume after an
    interruption or to ingest new files. Lines that do not match ``schema`` are available from ``FeedArchive.quarantine``.
    """
    archive = FeedArchive(
        Output(spark, output_dir), schema, timestamp_column, date_column
    )
    archive.ingest(feed_dir, files_per_batch)
    return archive.read()


def ingest_event_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 4,
) -> DataFrame:
    """Publish the event log as a feed of daily files in two deliveries, archiving the feed after each one.

    The first delivery covers the days before 16 March 2025. Returns every archived event with its run, file and batch.
    """
    base_dir = output_dir or folders.new_shared_path(spark, "output")
    events_df = read_table(spark, data_dir, "order_events")
    feed_dir = f"{base_dir}/feed"
    in_first_delivery = col("day") < SECOND_DELIVERY_START
    json_lines_df = events_df.select(
        to_json_line(struct("*")), utc_date(col("received_at")).alias("day")
    )
    for delivery_name, date_filter in (
        ("first", in_first_delivery),
        ("second", ~in_first_delivery),
    ):
        if delivery_name not in folders.list_names(spark, feed_dir):
            _publish_feed_files(
                json_lines_df.filter(date_filter), feed_dir, delivery_name
            )
        archived_df = archive_feed(
            spark,
            feed_dir,
            events_df.schema.toDDL(),
            f"{base_dir}/archive",
            files_per_batch,
        )
    event_columns = (
        "delivery_id",
        "event_id",
        "event_type",
        "order_id",
        "occurred_at",
        "total.*",
        "payload",
    )
    return archived_df.select(
        *event_columns, "received_date", "run_no", "file_name", "batch_no"
    )


def _publish_feed_files(
    json_lines_df: DataFrame, feed_dir: str, delivery_name: str
) -> None:
    """Write rebalanced files partitioned by day to a staging directory, then move them into the feed atomically."""
    staging_dir = folders.staging_path_for(feed_dir)
    json_lines_df.hint("rebalance", "day").write.partitionBy("day").text(
        staging_dir, lineSep="\n"
    )
    folders.rename(
        json_lines_df.sparkSession, staging_dir, f"{feed_dir}/{delivery_name}"
    )
