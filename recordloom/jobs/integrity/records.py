"""Jobs that compute and verify record digests and authentication tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from recordloom.functions import digests
from recordloom.functions.digests import SAMPLE_KEY
from recordloom.functions.text import canonicalize_text
from recordloom.functions.times import utc_date
from recordloom.operators import integrity
from recordloom.operators.requests import request_message
from recordloom.sources.tables import read_table, spread

SHORT_KEY_WIDTHS = (12, 16, 20, 24, 32, 48, 64)
SHORT_TAG_BITS = 128


def fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and SHA-256 digest of each document's UTF-8 text."""
    return integrity.fingerprint(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "text"
    )


def dedupe_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by content, comparing the full text before dropping a duplicate."""
    return integrity.dedupe_content(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )


def canonical_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a digest per request that ignores byte order marks, line ending style and Unicode composition."""
    numeric_fields = [
        col("tenant_id").cast("string"),
        unix_micros("sent_at").cast("string"),
    ]
    text_fields = [
        canonicalize_text(col(name)) for name in ("http_method", "request_url", "body")
    ]
    digest = digests.record_digest([*numeric_fields, *text_fields])
    return (
        read_table(spark, data_dir, "api_requests")
        .select("request_id", digest.alias("digest"))
        .distinct()
    )


def verify_body_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each request body against the sender's declared digest to detect corruption in transit."""
    requests = read_table(spark, data_dir, "api_requests").dropna(
        how="all", subset=["body", "body_digest"]
    )
    verdict = integrity.verify_digest(coalesce("body", lit("")), col("body_digest"))
    return requests.select("request_id", verdict.alias("verdict")).distinct()


def sign_records(
    spark: SparkSession,
    data_dir: str,
    key: bytes = SAMPLE_KEY,
    short_tag_key: bytes = 5 * SAMPLE_KEY,
) -> DataFrame:
    """Sign each delivery with a full HMAC tag for one receiver and a truncated tag under a second receiver's key."""
    fields = [
        *map(col, ("event_id", "event_type", "order_id")),
        unix_micros("occurred_at"),
        col("payload"),
    ]
    message = digests.build_signing_payload(*fields)
    return spread(read_table(spark, data_dir, "order_events"), "delivery_id").select(
        "delivery_id",
        digests.hmac_hex(message, key).alias("full_tag"),
        digests.hmac_hex(message, short_tag_key, SHORT_TAG_BITS).alias("short_tag"),
    )


def verify_records(
    spark: SparkSession, data_dir: str, key: bytes = SAMPLE_KEY
) -> DataFrame:
    """Verify the authentication tag of each signed request using a constant-time comparison."""
    signed_requests = read_table(spark, data_dir, "api_requests").filter(
        col("auth_tag").isNotNull()
    )
    is_authentic = digests.has_valid_tag(request_message(), col("auth_tag"), key)
    return signed_requests.select(
        "request_id", is_authentic.alias("is_authentic")
    ).distinct()


def truncation_collisions(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = SHORT_KEY_WIDTHS
) -> DataFrame:
    """Count collisions among truncated event ID digests, alongside the birthday-problem estimate."""
    return integrity.truncation_collisions(
        read_table(spark, data_dir, "order_events"), "event_id", widths
    )


def estimate_collision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, the event ID cardinality and the number of bits a truncated digest needs."""
    deliveries = read_table(spark, data_dir, "order_events").withColumn(
        "received_date", utc_date(col("received_at"))
    )
    risks = integrity.collision_risk(deliveries, "received_date", "event_id")
    return risks.withColumnRenamed("row_count", "deliveries")
