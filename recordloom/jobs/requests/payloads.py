"""Jobs that parse and validate request payloads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recordloom.functions.times import format_round_trip
from recordloom.operators import cleaning, requests, validation
from recordloom.operators.validation import REJECT_REASON, route_to_table
from recordloom.plans.joins import lookup
from recordloom.sources.outputs import Output
from recordloom.sources.request_log import is_post_to, read_requests
from recordloom.sources.tables import read_table

SEPARATORS = ",;|"


def parse_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line posted to /pairs at its first separator, and parse it as one or two integers."""
    split_df = cleaning.split_first_separator(
        _read_raw_lines(spark, data_dir), "body", SEPARATORS
    )
    return cleaning.parse_int_pairs(split_df, "body").drop("body")


def split_first_separator(
    spark: SparkSession, data_dir: str, separators: str = SEPARATORS
) -> DataFrame:
    """Split each line posted to /pairs at the first of several separators."""
    return cleaning.split_first_separator(
        _read_raw_lines(spark, data_dir), "body", separators
    ).drop("body")


def parse_int_pairs(
    spark: SparkSession, data_dir: str, fallback: int = -1
) -> DataFrame:
    """Parse each line posted to /pairs as one or two 32-bit integers, without failing on malformed lines."""
    return cleaning.parse_int_pairs(
        _read_raw_lines(spark, data_dir), "body", fallback
    ).drop("body")


def parse_json_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strictly parse the JSON bodies posted to /users into ``users``, routing invalid records to ``quarantine``."""
    requests_df = read_requests(spark, data_dir, "body", where=is_post_to("/users"))
    parsed_df = cleaning.parse_json_strict(
        requests_df, "body", {"name": "string"}, "user"
    )
    table_columns = {
        "users": ["request_id", "user_name"],
        "quarantine": ["request_id", "body", REJECT_REASON],
    }
    with Output(spark, output_dir).commit() as txn:
        written_tables = txn.write_routed(
            parsed_df.withColumn("user_name", col("user.name")),
            route_to_table("users"),
            table_columns,
        )
    return written_tables["users"].unionByName(
        written_tables["quarantine"].drop("body"), allowMissingColumns=True
    )


def merge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the tags posted to /tags to the product's tag list, preserving order and duplicates."""
    requests_df = read_requests(
        spark, data_dir, "product_id", "body", where=is_post_to("/tags")
    )
    joined_df = lookup(
        requests_df,
        read_table(spark, data_dir, "products").select("product_id", "tag_list"),
        "product_id",
    )
    merged_df = cleaning.merge_tags(joined_df, "tag_list", "body")
    return merged_df.select("request_id", "merged_tags", "tags_text", REJECT_REASON)


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate only the arguments of each order request, to surface client errors regardless of token or tenant."""
    requests_df = read_requests(spark, data_dir, "args", where=is_post_to("/orders"))
    return validation.validate_rows(requests_df, requests.argument_rules()).select(
        "request_id", "args.*", REJECT_REASON
    )


def standardize_timestamps(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Format request timestamps as round-trip ISO 8601 strings in UTC, adding a ``loaded_at`` column if given."""
    formatted_cols = {
        name: format_round_trip(col(name))
        for name in ("received_at", "sent_at", "token_expires_at")
    }
    audit_cols = {"loaded_at": format_round_trip(lit(loaded_at))} if loaded_at else {}
    return read_requests(spark, data_dir, *formatted_cols).withColumns(
        formatted_cols | audit_cols
    )


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir, "body", where=is_post_to("/pairs")).fillna(
        {"body": ""}
    )
