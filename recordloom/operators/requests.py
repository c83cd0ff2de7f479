"""Web gateway request handling, validation, routing and authentication, applied in batch to a request log."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    substr,
    unix_micros,
    when,
)

from recordloom.functions.digests import has_valid_tag, build_signing_payload
from recordloom.functions.rules import decode, first_matching_label
from recordloom.functions.text import ascii_lower, is_blank, parse_int32
from recordloom.functions.times import has_expired, to_micros, micros_between
from recordloom.functions.urls import query_parameter, url_path
from recordloom.operators.relational import PaginationConfig, take_page
from recordloom.operators.validation import REJECT_REASON, Rule, validate_rows
from recordloom.plans.joins import flag_existing, lookup
from recordloom.plans.scans import with_preceding_max

CATALOG_PATH = "/products"
DENIED_COLOR = "red"
MAX_QUANTITY = 100
HTTP_OK = 200
HTTP_BAD_REQUEST = 400
HTTP_NOT_FOUND = 404
ACCESS_STATUSES = {"unauthorized": 401, "unknown_tenant": 403}
ACCEPTED = "accepted"
NONCE_KEY = ["sender", "nonce"]


def handle_catalog_requests(
    requests: DataFrame, products: DataFrame, pagination: PaginationConfig
) -> DataFrame:
    """Handle lookups by id and first-page listings, returning one row per product or error."""
    url = col("request_url")
    product = struct("product_id", "product_name", "price")

    product_id = parse_int32(substr(url_path(url), lit(len(CATALOG_PATH) + 2)))
    id_requests_df = requests.filter(url.startswith(f"{CATALOG_PATH}/")).withColumn(
        "product_id", product_id.cast("bigint")
    )
    id_responses_df = lookup(
        id_requests_df,
        products.select("product_id", product.alias("product")),
        "product_id",
    ).select(
        "request_id",
        lit(1).alias("item_no"),
        when(col("product").isNull(), HTTP_NOT_FOUND)
        .otherwise(HTTP_OK)
        .alias("http_status"),
        "product.*",
    )

    # Every page is a prefix of the largest page, which has at most `pagination.maximum` products.
    first_products_df = take_page(
        products, ["product_id"], pagination.maximum, pagination
    )
    largest_page_df = first_products_df.agg(sort_array(collect_list(product)))
    take_param = query_parameter(url, "take")
    is_bad_request = (take_param != "") & parse_int32(take_param).isNull()
    page = F.slice(
        largest_page_df.scalar(), 1, pagination.size_column(parse_int32(take_param))
    )
    listings_df = requests.filter(url_path(url) == CATALOG_PATH).select(
        "request_id",
        when(is_bad_request, HTTP_BAD_REQUEST).otherwise(HTTP_OK).alias("http_status"),
        when(is_bad_request, array(lit(None))).otherwise(page).alias("page"),
    )
    items_df = listings_df.select("*", posexplode("page").alias("position", "product"))
    list_responses_df = items_df.select(
        "request_id", (col("position") + 1).alias("item_no"), "http_status", "product.*"
    )
    return id_responses_df.unionByName(list_responses_df)


def argument_rules() -> list[Rule]:
    """Return the validation rules for order request arguments, in evaluation order."""
    quantity = col("args.quantity")
    return [
        Rule("name_required", ~is_blank(col("args.buyer"))),
        Rule("color_denied", ~ascii_lower(col("args.color")).eqNullSafe(DENIED_COLOR)),
        Rule("quantity_not_positive", quantity >= 1),
        Rule("quantity_over_limit", quantity <= MAX_QUANTITY),
    ]


def filter_order_requests(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add the ``reject_reason`` and ``http_status`` of the first check that fails: token, tenant, then arguments."""
    access_rules = [
        Rule("unauthorized", ~has_expired(col("token_expires_at"), col("received_at"))),
        Rule("unknown_tenant", col("_is_tenant")),
    ]
    validated_df = validate_rows(
        flag_existing(requests, tenants, "tenant_id", "_is_tenant"),
        access_rules,
        argument_rules(),
    )
    reason = col(REJECT_REASON)
    status = coalesce(
        when(reason.isNull(), HTTP_OK),
        decode(reason, ACCESS_STATUSES),
        lit(HTTP_BAD_REQUEST),
    )
    return validated_df.withColumn("http_status", status).drop("_is_tenant")


def route_by_prefix(requests: DataFrame, routes: Mapping[str, str]) -> DataFrame:
    """Add the longest ``matched_prefix`` and the ``upstream_url`` that a reverse proxy would forward to.

    If the upstream ends in a slash, it replaces the prefix; otherwise the full request URL is appended to it.
    """
    url = col("request_url")
    prefix = col("matched_prefix")
    sorted_prefixes = sorted(routes, key=len, reverse=True)
    matched_df = requests.withColumn(
        "matched_prefix",
        first_matching_label({p: url.startswith(p) for p in sorted_prefixes}),
    )
    upstream = decode(prefix, routes)
    forwarded_path = when(
        upstream.endswith("/"), substr(url, length(prefix) + 1)
    ).otherwise(url)
    return matched_df.withColumn("upstream_url", concat(upstream, forwarded_path))


def request_message() -> Column:
    """Build the signing payload. It covers the sequence number, nonce and timestamp so none can be tampered with."""
    envelope = col("sender"), col("seq_no"), col("nonce"), unix_micros("sent_at")
    return build_signing_payload(*envelope, col("request_url"), col("body"))


def authenticate_requests(
    requests: DataFrame, key: bytes, max_age: timedelta
) -> DataFrame:
    """Run the stateless checks and add ``verdict``: unsigned, bad_tag, stale, or null for an authentic request."""
    sender, seq_no, nonce, sent_at, tag = map(
        col, ("sender", "seq_no", "nonce", "sent_at", "auth_tag")
    )
    verdict = first_matching_label(
        {
            "unsigned": greatest(
                *(field.isNull() for field in (sender, seq_no, nonce, sent_at, tag))
            ),
            "bad_tag": ~has_valid_tag(request_message(), tag, key),
            "stale": F.abs(micros_between(sent_at, col("received_at")))
            > to_micros(max_age),
        }
    )
    return requests.withColumn("verdict", verdict)


def select_authenticated_envelopes(checked_df: DataFrame) -> DataFrame:
    """Select the columns needed for replay protection from requests that passed ``authenticate_requests``."""
    return checked_df.filter(col("verdict").isNull()).select(
        "request_id", "sender", "seq_no", "nonce"
    )


def flag_replays(requests: DataFrame) -> DataFrame:
    """Compute each request's ``replay_verdict`` against all requests from the same sender with a lower id.

    Pass only authenticated requests, since forged ones could lock a sender out.
    """
    first_use_df = requests.groupBy(*NONCE_KEY).agg(
        F.min("request_id").alias("_first_use")
    )
    joined_df = lookup(with_highest_sequence(requests), first_use_df, NONCE_KEY)
    verdict = replay_verdict(
        col("request_id") == col("_first_use"), col("highest_seq_no")
    )
    return joined_df.select("request_id", "sender", verdict.alias("verdict"))


def with_highest_sequence(requests: DataFrame) -> DataFrame:
    """Add the ``highest_seq_no`` among the sender's earlier requests."""
    return with_preceding_max(
        requests, ["sender"], ["request_id"], col("seq_no"), "highest_seq_no"
    )


def replay_verdict(is_first_use: Column, highest_seq_no: Column) -> Column:
    """Classify a request as reused_nonce, old_sequence or accepted."""
    reject_conditions = {
        "reused_nonce": ~is_first_use,
        "old_sequence": col("seq_no") <= highest_seq_no,
    }
    return first_matching_label({**reject_conditions, ACCEPTED: lit(True)})
