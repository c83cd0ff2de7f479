"""Tests that check jobs against hand-computed results on small inputs. All names, keys and tags are synthetic."""

import hmac
from decimal import Decimal

import pytest

from recordloom.functions.digests import SAMPLE_KEY
from tests.support.awkward import build_request_message
from tests.support.results import TABLE_JOBS
from tests.support.tables import assert_same_rows, at, collect_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_tuples(
        TABLE_JOBS[name](spark, write_tables(tmp_path, **tables))
    )


def rows(columns, *values, **defaults):
    return [defaults | dict(zip(columns.split(), row)) for row in values]


def events(*values):
    """Build deliveries, numbered from 0, from (event_id, order_id, event_type, occurred hour, received hour) tuples."""
    delivery_rows = [
        (delivery_id, *row[:3], at(hours=row[3]), at(hours=row[4]))
        for delivery_id, row in enumerate(values)
    ]
    return rows(
        "delivery_id event_id order_id event_type occurred_at received_at",
        *delivery_rows,
        customer_id=1,
    )


def test_apply_changes(run):
    price = Decimal("5.00")
    existing_lines = rows(
        "line_id quantity", (10, 1), (20, 2), (30, 3), order_id=1, unit_amount=price
    )
    nodes = rows(
        "graph_id node_no entity_key is_deleted quantity is_committed",
        (2, 1, None, False, 7, True),
        (1, 9, 0, False, 8, True),
        (1, 1, 0, True, 9, True),
        (1, 2, 10, True, 4, True),
        (2, 2, 10, False, 5, True),
        (2, 3, 20, True, 6, True),
        (2, 4, 99, False, 6, True),
        (3, 1, 30, True, 6, False),
        entity_type="OrderLine",
        order_id=2,
    )
    assert sorted(
        run("apply_changes", order_lines=existing_lines, entity_nodes=nodes)
    ) == [
        (10, 2, None, 5, None, None, False),
        (20, 1, None, 2, price, None, True),
        (30, 1, None, 3, price, None, False),
        (31, 2, None, 8, None, None, False),
        (32, 2, None, 7, None, None, False),
    ]


def test_effective_grants(run):
    requests = rows(
        "request_id tenant_id http_method request_url",
        (1, 1, "PUT", "/grants/t/ALL/ann"),
        (2, 1, "DELETE", "/grants/t/RULE/ann"),
        (3, 1, "DELETE", "/grants/t/DELETE/ann"),
        (4, 1, "PUT", "/grants/t/SELECT/PUBLIC"),
        (5, 1, "PUT", "/grants/t/DELETE/@ops"),
        (6, 1, "PUT", "/members/@ops/ann"),
        (7, 1, "PUT", "/members/@ops/bob"),
        (8, 1, "DELETE", "/members/@ops/bob"),
        (9, 1, "PUT", "/grants/t/select/cy"),
        (10, 2, "PUT", "/members/@ops/bob"),
    )
    assert sorted(run("effective_grants", api_requests=requests)) == [
        (1, "ann", "t", "DELETE", False, True, False),
        (1, "ann", "t", "INSERT", True, False, False),
        (1, "ann", "t", "SELECT", True, False, True),
        (1, "ann", "t", "UPDATE", True, False, False),
        (1, "bob", "t", "SELECT", False, False, True),
    ]


def test_check_transitions(run):
    log = events(
        ("start", 1, "OrderSubmitted", 2, 2),
        ("early result", 1, "InventoryReserved", 1, 3),
        ("second start", 1, "OrderSubmitted", 2, 3),
        ("start", 1, "OrderCancelled", 0, 3),
        ("other", 1, "LineAdded", 3, 3),
        ("failure", 1, "InventoryReservationFailed", 4, 4),
        ("cancel", 1, "OrderCancelled", 5, 5),
    )
    assert_same_rows(
        run("check_transitions", order_events=log),
        [
            ("early result", 1, False, "Pending", "Pending", False),
            ("start", 1, True, "Pending", "Running", False),
            ("second start", 1, False, "Running", "Running", False),
            ("failure", 1, True, "Running", "Failed", True),
            ("cancel", 1, False, "Failed", "Failed", True),
        ],
    )


def test_recover_sagas(run):
    log = events(
        ("a", 1, "OrderSubmitted", 0, 0),
        ("b", 2, "InventoryReservationFailed", 1, 1),
        ("c", 2, "OrderSubmitted", 1, 2),
        ("b", 2, "InventoryReserved", 1, 24),
        ("d", 3, "OrderSubmitted", 0, 5),
        ("e", 4, "OrderSubmitted", 6, 6),
        ("f", 4, "InventoryReserved", 7, 30),
        ("g", 1, "InventoryReserved", 1, 31),
        ("h", 1, "OrderSubmitted", 1, 99),
    )
    assert sorted(run("recover_sagas", order_events=log)) == [
        (1, "advance", 7, at(hours=31), True),
        (1, "time_out", 3, at(hours=24), False),
        (2, "compensate", 2, at(hours=2), False),
        (3, "time_out", 4, at(hours=24), False),
        (4, "advance", 6, at(hours=30), True),
        (4, "time_out", 6, at(hours=30), False),
    ]


def test_admit_signed_requests(run):
    cases = [
        ("a", 5, "n1", 0, True, "accepted"),
        ("a", 99, "n2", 0, False, "bad_tag"),
        ("a", 98, "n2", -6, True, "stale"),
        ("a", 6, "n2", 5, True, "accepted"),
        ("a", 9, "n1", 0, True, "reused_nonce"),
        ("a", 8, "n3", 0, True, "old_sequence"),
        ("a", 10, "n3", 0, True, "reused_nonce"),
        ("A", 1, "n1", 0, True, "accepted"),
        ("a", 11, None, 0, True, "unsigned"),
    ]
    requests = []
    for request_id, (sender, seq_no, nonce, minutes, has_valid_key, _) in enumerate(
        cases
    ):
        request = {
            "sender": sender,
            "seq_no": seq_no,
            "nonce": nonce,
            "sent_at": at(minutes=minutes),
        }
        request |= {
            "request_id": request_id,
            "received_at": at(),
            "request_url": "/",
            "body": None,
        }
        tag = hmac.digest(
            SAMPLE_KEY if has_valid_key else b"guess",
            build_request_message(**request),
            "sha256",
        )
        requests += [{**request, "auth_tag": tag}] * 2
    verdicts = [
        verdict
        for *_, verdict in sorted(run("admit_signed_requests", api_requests=requests))
    ]
    assert verdicts == [case[-1] for case in cases]


def test_interval_counts(run):
    log = events(
        ("a", 1, "A", 0, 1.99),
        ("a", 1, "A", 0.99, 2),
        ("b", 1, "A", 1, 2),
        ("c", 1, "a", 1, 0),
    )
    assert sorted(run("interval_counts", order_events=log)) == [
        (at(), "A", 1, 1),
        (at(hours=1), "A", 1, 0),
        (at(hours=1), "a", 1, 0),
    ]


def test_configure_dependencies(run):
    layers = [
        '{"db": {"size": 2, "on": false}, "tags": {"x": false}, "global": {"zone": "a"}}',
        '{"cache": {"size": null, "on": true}, "db": 7, "off": false}',
    ]
    subcharts = rows(
        "subchart_id alias_name condition_path tag_list",
        (1, "", "db.on", None),
        (2, "cache", "cache.on", ["x"]),
        (3, None, "absent", ["x", "y"]),
        (4, None, "off", None),
        action_id=1,
        chart="db",
        chart_version="1",
    )
    configured = run(
        "configure_dependencies",
        release_subcharts=subcharts,
        release_values=rows("layer_id layer_values", *enumerate(layers), action_id=1),
        chart_versions=rows(
            "package_id chart chart_version default_values",
            (1, "db", "1", '{"size": 1}'),
        ),
    )
    assert sorted(configured) == [
        (1, 1, "db", "/global/zone", "a", None),
        (1, 1, "db", "/on", "false", None),
        (1, 1, "db", "/size", None, 2),
        (2, 1, "cache", "/global/zone", "a", None),
        (2, 1, "cache", "/on", "true", None),
    ]


def test_order_totals(run):
    headers = rows("order_id", (1,), (2,), (3,), (4,), customer_id=7, currency="CNY")
    lines = rows(
        "order_id quantity unit_currency",
        *(
            (1, 2, "CNY"),
            (1, 2_000_000_000, "CNY"),
            (3, 0, "cny"),
            (4, 0, "CNY"),
            (4, 1, "CNY"),
            (9, 1, "CNY"),
        ),
        unit_amount=Decimal("0.35"),
    )
    assert sorted(run("order_totals", order_headers=headers, order_lines=lines)) == [
        (1, 7, "CNY", 2, Decimal("700000000.70"), None),
        (2, 7, "CNY", 0, 0, None),
        (3, 7, "CNY", 1, None, "mixed_currency"),
        (4, 7, "CNY", 2, None, "bad_line"),
    ]


def test_change_quantities(run):
    headers = rows("order_id order_status", (1, "Draft"), (2, "Submitted"))
    lines = rows("line_id order_id quantity", (10, 1, 3), (20, 2, 3))
    commands = rows(
        "command_id order_id line_id quantity",
        *(
            (1, 1, 10, 5),
            (1, 1, 10, 5),
            (2, 1, 20, 0),
            (3, 2, 20, 0),
            (4, 1, 10, 8),
            (5, 1, 10, 0),
            (6, 9, 10, 1),
        ),
        kind="ChangeQuantity",
    )
    assert sorted(
        run(
            "change_quantities",
            order_commands=commands,
            order_headers=headers,
            order_lines=lines,
        )
    ) == [
        (1, 1, 10, None, 3, 5, False),
        (2, 1, 20, "unknown_line", None, None, False),
        (3, 2, 20, "not_draft", None, None, False),
        (4, 1, 10, None, 5, 8, True),
        (5, 1, 10, "bad_quantity", None, None, False),
        (6, 9, 10, "unknown_order", None, None, False),
    ]


def test_reconcile_outbox(run):
    statuses = [
        (1, "Submitted"),
        (2, "Submitted"),
        (3, "Draft"),
        (4, "Cancelled"),
        (5, "Submitted"),
    ]
    submissions = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("b", 3, 1),
        ("c", 4, 3),
        ("d", 4, 2),
        ("e", 5, 2),
        ("f", 6, 1),
    ]
    log = events(
        *(
            (event_id, order_id, "OrderSubmitted", hour, 9)
            for event_id, order_id, hour in submissions
        )
    )
    headers = rows("order_id order_status", *statuses, submitted_at=at(hours=1))
    assert sorted(run("reconcile_outbox", order_headers=headers, order_events=log)) == [
        (2, "lost_event", "Submitted", 0, None),
        (3, "phantom_event", "Draft", 1, at(hours=1)),
        (4, "double_event", "Cancelled", 2, at(hours=2)),
        (5, "time_mismatch", "Submitted", 1, at(hours=2)),
        (6, "unknown_order", None, 1, at(hours=1)),
    ]


def test_fold_counters(run):
    log = rows(
        "delivery_id event_id customer_id quantity_delta flags",
        *(
            (1, "a", 1, 2**31 - 1, 0b110),
            (2, "b", 1, 3, 0b011),
            (3, "c", 1, -2, None),
            (4, "a", 2, 9, 1),
        ),
        (5, "d", 2, None, None),
    )
    assert sorted(run("fold_counters", order_events=log)) == [
        (1, 2**31 + 2, 2, 2**31, True, 0b111, 0b010),
        (2, 0, 0, 0, False, None, None),
    ]


def test_diff_children(run):
    lines = rows("line_id order_id", (10, 1), (11, 1), (20, 2))
    nodes = rows(
        "graph_id node_no entity_type entity_key order_id",
        *((1, 1, "Order", 1, 1), (1, 2, "Order", 1, 1), (1, 3, "OrderLine", 10, 2)),
        *(
            (2, 1, "Order", 1, 1),
            (2, 2, "OrderLine", 11, 1),
            (3, 1, "OrderLine", 20, 2),
        ),
    )
    assert sorted(run("diff_children", order_lines=lines, entity_nodes=nodes)) == [
        (1, 10, 1, "Kept"),
        (1, 11, 1, "Deleted"),
        (2, 10, 1, "Deleted"),
        (2, 11, 1, "Kept"),
    ]


def test_route_by_prefix(run):
    urls = ["/proxy/a/proxy/?q=1", "/proxy/legacy/b", "/static/", "/proxy", "/Proxy/a"]
    assert sorted(
        run(
            "route_by_prefix",
            api_requests=rows("request_id request_url", *enumerate(urls)),
        )
    ) == [
        (0, "/proxy/", "http://app.example/a/proxy/?q=1"),
        (1, "/proxy/legacy/", "http://old.example/proxy/legacy/b"),
        (2, "/static/", "http://cdn.example/assets/"),
        (3, None, None),
        (4, None, None),
    ]


def test_check_unique(run):
    entries = [
        (1, 0, "Ann", 9),
        (2, 0, "ann", 9),
        (3, None, "Ann", 9),
        (4, 5, "Bo", None),
        (5, 6, "Bo", None),
    ]
    assert sorted(
        run("check_unique", students=rows("entry_id sid sname sage", *entries))
    ) == [
        ("primary_sid", 1, 0, None, None, 2),
        ("primary_sid", 3, None, None, None, 1),
        ("unique_name_age", 1, None, "Ann", 9, 2),
    ]
