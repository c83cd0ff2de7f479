"""API gateway jobs that serve, validate, authenticate and route requests."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordloom.functions.digests import SAMPLE_KEY
from recordloom.functions.times import has_expired
from recordloom.operators import access, relational, requests
from recordloom.operators.validation import REJECT_REASON, accepted, route_to_table
from recordloom.plans.lineage import materialize
from recordloom.sources import json_lines
from recordloom.sources.outputs import Output
from recordloom.sources.request_log import is_post_to, read_requests
from recordloom.sources.tables import read_table
from recordloom.streaming.admission import admit_requests
from recordloom.streaming.feeds import replay_table

MAX_REQUEST_AGE = timedelta(minutes=5)
STATUS_CODES = {"ok": 200, "not-found": 404}
ROUTES = {
    "/proxy/": "http://app.example/",
    "/proxy/legacy/": "http://old.example",
    "/static/": "http://cdn.example/assets/",
}


def answer_catalog_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    default_page_size: int = 2,
    max_page_size: int = 50,
) -> DataFrame:
    """Handle GET requests for a product or the first page of products, and write ``answers`` as JSON Lines."""
    pagination = relational.PaginationConfig(default_page_size, max_page_size)
    is_catalog_request = (col("http_method") == "GET") & col("request_url").startswith(
        requests.CATALOG_PATH
    )
    requests_df = read_requests(
        spark, data_dir, "request_url", where=is_catalog_request
    )
    responses_df = materialize(
        requests.handle_catalog_requests(
            requests_df, read_table(spark, data_dir, "products"), pagination
        )
    )
    with Output(spark, output_dir).commit() as txn:
        json_lines.write_records(responses_df, txn.path("answers"))
    return responses_df


def filter_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each order request's token, tenant and arguments, and route it to ``accepted`` or ``quarantine``."""
    columns = ["received_at", "token_expires_at", "tenant_id", "product_id", "args"]
    requests_df = read_requests(spark, data_dir, *columns, where=is_post_to("/orders"))
    tenants_df = read_table(spark, data_dir, "order_headers").select(
        col("customer_id").alias("tenant_id")
    )
    validated_df = requests.filter_order_requests(requests_df, tenants_df)
    table_columns = {
        "accepted": accepted(validated_df).columns,
        "quarantine": validated_df.columns,
    }
    with Output(spark, output_dir).commit() as txn:
        written_tables = txn.write_routed(
            validated_df, route_to_table("accepted"), table_columns
        )
    combined_df = written_tables["accepted"].unionByName(
        written_tables["quarantine"], allowMissingColumns=True
    )
    return combined_df.select("request_id", "tenant_id", "http_status", REJECT_REASON)


def flag_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request with a token, flag whether the token had expired when the request was received."""
    expires_at = col("token_expires_at")
    requests_df = read_requests(
        spark, data_dir, "received_at", "token_expires_at", where=expires_at.isNotNull()
    )
    return requests_df.withColumn(
        "is_expired", has_expired(expires_at, col("received_at"))
    )


def admit_signed_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: bytes = SAMPLE_KEY,
    batches: int | None = None,
) -> DataFrame:
    """Authenticate the request log as a stream, rejecting unsigned, forged, stale and replayed requests."""
    output = Output(spark, output_dir)
    columns = [
        "received_at",
        "request_url",
        "body",
        "sender",
        "seq_no",
        "nonce",
        "sent_at",
        "auth_tag",
    ]
    stream_df = replay_table(
        output, data_dir, "api_requests", "request_id", columns, batches
    )
    return admit_requests(stream_df, output, key, MAX_REQUEST_AGE).select(
        "request_id", "sender", "verdict"
    )


def reject_replays(
    spark: SparkSession, data_dir: str, key: bytes = SAMPLE_KEY
) -> DataFrame:
    """Audit the log in batch, flagging authenticated, unexpired requests that reuse a nonce or old sequence number."""
    checked_df = requests.authenticate_requests(
        read_table(spark, data_dir, "api_requests"), key, MAX_REQUEST_AGE
    )
    return requests.flag_replays(
        materialize(requests.select_authenticated_envelopes(checked_df).distinct())
    )


def route_by_prefix(
    spark: SparkSession, data_dir: str, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Resolve each request's upstream URL using reverse proxy prefix rules."""
    return requests.route_by_prefix(
        read_requests(spark, data_dir, "request_url"), routes
    ).drop("request_url")


def lookup_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each request's logged outcome to a status code with a case-insensitive lookup."""
    requests_df = read_requests(spark, data_dir, "outcome")
    return relational.lookup_ignore_case(
        requests_df, "outcome", STATUS_CODES, "status_code"
    )


def effective_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective direct, group and public privileges after applying all grants and revokes."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return access.effective_grants(
        access.parse_grant_log(requests_df), access.parse_membership_log(requests_df)
    )
