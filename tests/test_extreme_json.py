"""Check that valid JSON is processed normally regardless of nesting depth, number length or key length.

All payloads and settings here are synthetic test data.
"""

import json
from decimal import Decimal

import pytest

from recordloom.sources.outputs import Output
from tests.support.results import TABLE_JOBS
from tests.support.tables import assert_same_rows, collect_tuples, write_tables

LONG_KEY = "k" * 60_000
BASE_VALUES_JSON = '{"image":{"repository":"r","tag":"1"},"service":{"port":80}}'


def nested(leaf):
    return '{"a":' * 5000 + leaf + "}" * 5000


# Three valid values, then one with a duplicate key and one with a syntax error, both at the deepest nesting level.
EXTREME_JSON_VALUES = [
    nested("1"),
    "7" * 2000,
    f'{{"{LONG_KEY}":1,"{LONG_KEY}2":1}}',
    nested('{"b":1,"b":2}'),
    nested("01"),
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    def build_post_requests(url, first_id, template):
        request = {"http_method": "POST", "request_url": url}
        return [
            {**request, "request_id": i, "body": template % value}
            for i, value in enumerate(EXTREME_JSON_VALUES, first_id)
        ]

    action = {
        "namespace_name": "n",
        "release_name": "r",
        "kind": "upgrade",
        "chart": "c",
        "chart_version": "1",
    }
    overrides = [
        *(f'{{"x":{value}}}' for value in EXTREME_JSON_VALUES),
        f'{{"image":{{"{LONG_KEY}":1}}}}',
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("extreme"),
        order_events=[
            {
                "delivery_id": i,
                "schema_version": 1,
                "payload": f'{{"x":{value},"src":"web"}}',
            }
            for i, value in enumerate(EXTREME_JSON_VALUES)
        ],
        api_requests=build_post_requests(
            "/tags", 0, '{"tags":["b"],"x":%s,"tags":["a"]}'
        )
        + build_post_requests("/users", 10, '{"name":%s}'),
        chart_versions=[
            {
                "package_id": 1,
                "chart": "c",
                "chart_version": "1",
                "default_values": BASE_VALUES_JSON,
            }
        ],
        release_actions=[
            {**action, "action_id": i, "reuse_values": i == 1, "overrides": text}
            for i, text in enumerate(overrides)
        ],
    )
    return lambda job_name, *columns: sorted(
        collect_tuples(TABLE_JOBS[job_name](spark, data_dir).select(*columns))
    )


def test_parses_extreme_payloads(result):
    upcast_rows = result("upcast_events", "delivery_id", "channel", "reject_reason")
    assert [row[1:] for row in upcast_rows] == [("web", None)] * 3 + [
        (None, "bad_payload")
    ] * 2
    assert [tags for _, tags in result("merge_tags", "request_id", "merged_tags")] == [
        ["b", "a"]
    ] * 4 + [None]
    reasons = [
        reason
        for _, reason in result("parse_json_strict", "request_id", "reject_reason")
    ]
    assert reasons == ["wrong_type"] * 3 + ["duplicate_key", "malformed"]


def test_merges_and_validates_extreme_settings(result):
    leaves = [
        row
        for row in result("merge_layers", "action_id", "pointer")
        if row[1].startswith("/x")
    ]
    assert leaves == [
        (0, "/x" + "/a" * 5000),
        (1, "/x"),
        (2, f"/x/{LONG_KEY}"),
        (2, f"/x/{LONG_KEY}2"),
    ]
    assert result("validate_documents", "*") == [
        (3, "", "syntax"),
        (4, "", "syntax"),
        (5, f"/image/{LONG_KEY}", "additionalProperties"),
    ]


def test_deploys_and_diffs_revisions_with_extreme_values(result):
    deployed = result("deploy_releases", "action_id", "revision", "image")
    assert [row[1:] for row in deployed] == [(1, "r:1"), (2, "r:1"), (3, "r:1")] + [
        (None, None)
    ] * 3
    expected_changes = [
        (2, "/x" + "/a" * 5000),
        (2, "/x"),
        (3, "/x"),
        (3, f"/x/{LONG_KEY}"),
        (3, f"/x/{LONG_KEY}2"),
    ]
    assert_same_rows(result("diff_revisions", "revision", "pointer"), expected_changes)


def test_parses_21_million_character_string_without_truncation(spark, tmp_path):
    text = "é" + "x" * 21_000_000
    request = {"http_method": "POST", "request_id": 1}
    event = {
        "schema_version": 3,
        "payload": json.dumps({"shipping": {"city": text, "express": True}}),
    }
    post_requests = [
        {**request, "request_url": "/users", "body": json.dumps({"name": text})},
        {
            **request,
            "request_id": 2,
            "request_url": "/tags",
            "body": json.dumps({"tags": ["a", text]}),
        },
    ]
    data_dir = write_tables(tmp_path, order_events=[event], api_requests=post_requests)
    expr_by_job = {
        "upcast_events": "city",
        "parse_json_strict": "user_name",
        "merge_tags": "merged_tags[1]",
    }
    for job_name, expr in expr_by_job.items():
        lengths_df = TABLE_JOBS[job_name](spark, data_dir).selectExpr(
            f"length({expr})", "reject_reason"
        )
        assert collect_tuples(lengths_df) == [(len(text), None)]


def test_preserves_numeric_precision(spark, tmp_path, output_dir):
    numbers = [
        "7" * 400,
        "1e-400",
        "9007199254740993.0",
        "1e23",
        "9007199254740992",
        "0." + "3" * 50,
        "-1.5E+9999",
    ]
    action = {
        "namespace_name": "n",
        "release_name": "r",
        "kind": "upgrade",
        "chart": "c",
        "chart_version": "1",
    }
    replica_counts = ["4.00000000000000000001", "40e-1", "1e400", "50.0"]
    overrides = [f'{{"x":{number}}}' for number in numbers] + [
        f'{{"replicaCount":{count}}}' for count in replica_counts
    ]
    data_dir = write_tables(
        tmp_path,
        chart_versions=[
            {
                "package_id": 1,
                "chart": "c",
                "chart_version": "1",
                "default_values": BASE_VALUES_JSON,
            }
        ],
        release_actions=[
            {**action, "action_id": i, "reuse_values": False, "overrides": text}
            for i, text in enumerate(overrides)
        ],
    )
    leaves_df = (
        TABLE_JOBS["merge_layers"](spark, data_dir)
        .filter("pointer = '/x'")
        .orderBy("action_id")
    )
    actual = [
        (Decimal(json_value), number)
        for json_value, number in collect_tuples(
            leaves_df.select("json_value", "number_value")
        )
    ]
    assert actual == [(Decimal(number), float(number)) for number in numbers]

    TABLE_JOBS["deploy_releases"](spark, data_dir, output_dir)
    history = collect_tuples(
        Output(spark, output_dir).read("history").orderBy("action_id").select("values")
    )
    assert [
        json.loads(values, parse_float=Decimal)["x"] for (values,) in history[:7]
    ] == list(map(Decimal, numbers))
    assert (
        TABLE_JOBS["diff_revisions"](spark, data_dir).filter("pointer = '/x'").count()
        == 7
    )

    violations = collect_tuples(
        TABLE_JOBS["validate_documents"](spark, data_dir).select(
            "action_id", "rule_name"
        )
    )
    assert sorted(violations) == [(7, "type"), (9, "maximum")]
    schema = {"properties": {"replicaCount": {"maximum": 4}, "x": {"maximum": 0}}}
    maximum_violations = collect_tuples(
        TABLE_JOBS["validate_documents"](spark, data_dir, schema).select("action_id")
    )
    assert {action_id for (action_id,) in maximum_violations} == set(range(11)) - {6, 8}
