"""Tests for merging settings without Python UDFs, and for upcasting and profiling versioned payloads. All payloads are synthetic."""

import json
import random
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import inline, inline_outer, raise_error

from recordloom.functions import leaf_rows, merge_patch
from recordloom.jobs.events.versions import profile_event_schemas, upcast_events
from recordloom.operators.event_schemas import CURRENT_SCHEMA, VERSION_MAPPINGS
from recordloom.sources.outputs import Output
from tests.support.results import assert_job_result
from tests.support.tables import assert_same_rows, frame, collect_tuples, write_tables


def write_event_log(tmp_path, *payloads):
    events = [
        {
            "delivery_id": i,
            "event_id": f"e{i}",
            "schema_version": version,
            "payload": payload,
        }
        for i, (version, payload) in enumerate(payloads)
    ]
    return write_tables(tmp_path, order_events=events)


def generate_random_patch(rng, depth):
    leaf_values = [
        None,
        True,
        False,
        0,
        -1.25,
        10**30,
        "",
        'é"\n😀',
        [],
        [None, {"a": None}],
        {},
    ]
    keys = rng.sample(["a", "A", "b", "", "a/b", "~0", "é😀", "any"], rng.randint(0, 4))
    return {
        key: (
            generate_random_patch(rng, depth - 1)
            if depth and rng.random() < 0.5
            else rng.choice(leaf_values)
        )
        for key in keys
    }


def leaves(df):
    return [
        (*row[:-2], json.dumps(json.loads(row[-2] or "0"), sort_keys=True), row[-1])
        for row in collect_tuples(df)
    ]


def test_typical_documents_merge_natively_and_match_python_udf():
    rng = random.Random(5)
    patch_lists = [
        [json.dumps(generate_random_patch(rng, 4)) for _ in range(rng.randint(1, 6))]
        + [None]
        for _ in range(300)
    ]
    patch_lists += [
        ['{"a":' * leaf_rows.MAX_NATIVE_DEPTH + "1" + "}" * leaf_rows.MAX_NATIVE_DEPTH]
    ]
    patch_lists += [[json.dumps(dict.fromkeys(range(9999), 1))] * 2]
    df = frame("no int, layers array<string>", enumerate(patch_lists))
    expected = leaves(df.select("no", inline(merge_patch.merged_leaves("layers"))))

    def fail_on_udf_fallback(layers):
        return raise_error("merged in Python").cast(
            merge_patch.merged_leaves.returnType
        )

    with mock.patch.object(leaf_rows, "merged_leaves", fail_on_udf_fallback):
        assert_same_rows(
            leaves(leaf_rows.explode_merged_leaves(df, "layers")), expected
        )


def test_invalid_and_edge_case_documents_match_python_udf():
    deep_doc = (
        '{"a":' * (leaf_rows.MAX_NATIVE_DEPTH + 1)
        + "1"
        + "}" * (leaf_rows.MAX_NATIVE_DEPTH + 1)
    )
    documents = [
        "[]",
        "null",
        "",
        '{"a":1,"a":1}',
        "{} x",
        '{"a":',
        deep_doc,
        '{"a":1e23}',
        r'{"a":"\ud800"}',
        "{}",
    ]
    df = frame(
        "no int, layers array<string>",
        enumerate(['{"b":1}', document] for document in documents),
    )
    actual = leaf_rows.explode_merged_leaves(df, "layers")
    assert_same_rows(
        leaves(actual),
        leaves(df.select("no", inline_outer(merge_patch.merged_leaves("layers")))),
    )


def test_upcast_supports_new_version_and_field_via_arguments(spark, tmp_path):
    v4_mapping = {
        "channel": {"from": ["/origin/name", "/channel"], "default": "unknown"},
        "city": "/ship~1to/city",
        "express": {"from": "/speed", "type": "int", "codes": {0: False, 1: True}},
        "fee": {"from": "/fee_cents", "type": "bigint", "factor": "0.01"},
    }
    data_dir = write_event_log(
        tmp_path,
        (
            4,
            '{"origin":{"name":"app"},"channel":"old","ship/to":{"city":"Oslo"},"speed":1,"fee_cents":250}',
        ),
        (4, '{"origin":{"name":5},"speed":"1","fee_cents":1}'),
        (4, '{"fee_cents":"free"}'),
        (1, '{"src":"web","fee":0.5}'),
        (5, "{}"),
    )
    assert (
        upcast_events(spark, data_dir)
        .filter("reject_reason = 'unknown_version'")
        .count()
        == 4
    )
    fields = f"{CURRENT_SCHEMA}, fee decimal(9,2) NOT NULL"
    assert sorted(
        collect_tuples(
            upcast_events(
                spark,
                data_dir,
                fields=fields,
                mappings={**VERSION_MAPPINGS, "4": v4_mapping},
            )
        )
    ) == [
        (0, "app", "Oslo", True, Decimal("2.50"), None),
        (1, "unknown", None, None, Decimal("0.01"), None),
        (2, None, None, None, None, "missing_fee"),
        (3, "web", None, False, Decimal("0.50"), None),
        (4, None, None, None, None, "unknown_version"),
    ]
    for invalid_mapping in (
        {"town": "/city"},
        {"city": "city"},
        {"city": {"form": "/city"}},
    ):
        with pytest.raises(ValueError):
            upcast_events(spark, data_dir, mappings={4: invalid_mapping})


def test_schema_profile_reports_breaking_changes_and_quarantines_invalid_payloads(
    spark, tmp_path, output_dir
):
    data_dir = write_event_log(
        tmp_path,
        *[(1, '{"id":1,"old":[{"inside":1}],"kept":null}')] * 3,
        *[(7, '{"id":"1","new":{"a/b":true},"kept":2}')] * 3,
        (7, '{"id":1.5,"rare":{}}'),
        # Two distinct schemas that would collide as naive schema strings, and one nested too deeply for schema inference.
        *[
            (9, '{"a":1,"b":1}'),
            (9, '{"a: BIGINT, b":1}'),
            (9, '{"d":' * 300 + "1" + "}" * 300),
        ],
        *[(8, None), (8, "[1]"), (8, '{"a":{"b":1,"b":1}}')],
    )
    assert_job_result(
        "profile_event_schemas",
        profile_event_schemas(spark, data_dir, output_dir),
        data_dir,
    )
    output = Output(spark, output_dir)
    breaking_changes = collect_tuples(
        output.read("breaking_changes")
        .filter("schema_version = 7")
        .select("pointer", "field_change")
    )
    assert sorted(breaking_changes) == [("/id", "retyped"), ("/old", "removed")]
    assert_same_rows(
        collect_tuples(output.read("quarantine").select("payload")),
        zip([None, "[1]", '{"a":{"b":1,"b":1}}']),
    )
