"""Reference models for JSON payload handling and HMAC authentication, using the Python standard library."""

import hmac
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from recordloom.functions.digests import SAMPLE_KEY
from tests.models.common import (
    ascii_lower,
    parse_json,
    parse_object_or_none,
    unique_keys,
)
from tests.support.awkward import build_request_message
from tests.support.tables import load, load_deduplicated

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_JSON_TYPES |= dict.fromkeys([int, float], "number")


def upcast_events(data_dir):
    for event in load(data_dir, "order_events"):
        payload = parse_object_or_none(event.payload)
        if event.schema_version not in (1, 2, 3):
            yield event.delivery_id, None, None, None, "unknown_version"
        elif payload is None:
            yield event.delivery_id, None, None, None, "bad_payload"
        else:
            shipping = _value_if_type(payload.get("shipping"), dict) or {}
            express_flag = {"Y": True, "N": False}.get(
                _value_if_type(payload.get("express"), str)
            )
            channel, city, express = {
                1: (payload.get("src"), payload.get("city"), False),
                2: (payload.get("channel"), payload.get("city"), express_flag),
                3: (
                    payload.get("channel"),
                    shipping.get("city"),
                    shipping.get("express"),
                ),
            }[event.schema_version]
            yield event.delivery_id, _value_if_type(channel, str), _value_if_type(
                city, str
            ), _value_if_type(express, bool), None


def profile_event_schemas(data_dir):
    def iter_field_types(value, pointer=""):
        for key, child in value.items() if isinstance(value, dict) else ():
            child_pointer = pointer + "/" + key.replace("~", "~0").replace("/", "~1")
            yield child_pointer, _JSON_TYPES[type(child)]
            yield from iter_field_types(child, child_pointer)

    first_deliveries = {
        event.event_id: event
        for event in reversed(
            load_deduplicated(data_dir, "order_events", "delivery_id")
        )
    }
    schemas_by_version = defaultdict(list)
    for event in first_deliveries.values():
        if (payload := parse_object_or_none(event.payload)) is not None:
            schemas_by_version[event.schema_version].append(
                dict(iter_field_types(payload))
            )
    previous_profile = {}
    for version, schemas in sorted(schemas_by_version.items()):
        current_profile = {}
        for pointer in set(previous_profile).union(*schemas):
            types = [schema[pointer] for schema in schemas if pointer in schema]
            non_null_types = sorted(
                json_type for json_type in types if json_type != "null"
            )
            dominant_type = max(non_null_types, key=non_null_types.count, default=None)
            is_common = 2 * len(types) > len(schemas)
            previous_type, was_common = previous_profile.get(pointer, (None, False))
            type_change = (
                "retyped"
                if dominant_type and previous_type and dominant_type != previous_type
                else "unchanged"
            )
            change = [["stray", "removed"], ["added", type_change]][is_common][
                was_common
            ]
            yield version, pointer, dominant_type, len(types), types.count("null"), len(
                non_null_types
            ) - non_null_types.count(dominant_type), change
            current_profile |= {pointer: (dominant_type, is_common)} if types else {}
        previous_profile = current_profile


def parse_json_strict(data_dir):
    for request in _load_post_requests(data_dir, "/users"):
        reason = _get_user_validation_error(request.body)
        yield request.request_id, (
            None if reason else parse_object_or_none(request.body)["name"]
        ), reason


def merge_tags(data_dir):
    existing_tags = {
        product.product_id: product.tag_list for product in load(data_dir, "products")
    }
    for request in _load_post_requests(data_dir, "/tags"):
        added_tags = _parse_added_tags(request.body)
        if added_tags is None:
            yield request.request_id, None, None, "bad_payload"
        else:
            tags = [
                tag
                for tag in existing_tags.get(request.product_id) or []
                if tag is not None
            ] + added_tags
            yield request.request_id, tags, ", ".join(tags), None


def sign_records(data_dir):
    for event in load(data_dir, "order_events"):
        micros = (
            event.occurred_at - datetime.fromtimestamp(0, timezone.utc)
        ) // timedelta(microseconds=1)
        message = f"{event.event_id}\n{event.event_type}\n{event.order_id}\n{micros}\n{event.payload or ''}".encode()
        full_tag, long_key_tag = (
            hmac.digest(key, message, "sha256").hex()
            for key in (SAMPLE_KEY, SAMPLE_KEY * 5)
        )
        yield event.delivery_id, full_tag, long_key_tag[:32]


def verify_records(data_dir):
    for request in load_deduplicated(data_dir, "api_requests", "request_id"):
        if request.auth_tag is not None:
            yield request.request_id, _has_valid_signature(request)


def reject_replays(data_dir):
    requests_by_sender = defaultdict(list)
    for request in load_deduplicated(data_dir, "api_requests", "request_id"):
        if None in (
            request.sender,
            request.seq_no,
            request.nonce,
            request.sent_at,
        ) or not _has_valid_signature(request):
            continue
        if abs(request.received_at - request.sent_at) > timedelta(minutes=5):
            continue
        prior_requests = requests_by_sender[request.sender]
        if any(prior.nonce == request.nonce for prior in prior_requests):
            outcome = "reused_nonce"
        else:
            outcome = (
                "old_sequence"
                if any(prior.seq_no >= request.seq_no for prior in prior_requests)
                else "accepted"
            )
        prior_requests.append(request)
        yield request.request_id, request.sender, outcome


def _has_valid_signature(request):
    return request.auth_tag == hmac.digest(
        SAMPLE_KEY, build_request_message(**vars(request)), "sha256"
    )


def _load_post_requests(data_dir, url):
    requests = load_deduplicated(data_dir, "api_requests", "request_id")
    return [
        request
        for request in requests
        if (request.http_method, request.request_url) == ("POST", url)
    ]


def _value_if_type(value, expected_type):
    return value if isinstance(value, expected_type) else None


def _get_user_validation_error(body):
    for reason, pairs_hook in (("malformed", tuple), ("duplicate_key", unique_keys)):
        try:
            document = parse_json(body, pairs_hook)
        except ValueError:
            return reason
    if not isinstance(document, dict):
        return "null_document" if document is None else "not_object"
    if set(document) != {"name"}:
        return "unknown_field" if document else "missing_field"
    return None if isinstance(document["name"], str) else "wrong_type"


def _parse_added_tags(body):
    try:
        members = parse_json(body, tuple)
    except ValueError:
        return None
    if not isinstance(members, tuple):
        return None
    tag_lists = [value for key, value in members if ascii_lower(key) == "tags"]
    is_valid = all(
        isinstance(tags, list) and all(isinstance(tag, str) for tag in tags)
        for tags in tag_lists
    )
    return sum(tag_lists, []) if is_valid else None
