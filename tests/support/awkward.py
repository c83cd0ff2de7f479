"""Generate small input tables full of edge cases. All data, including forged tags and corrupt text, is synthetic.

Every table is skewed, with one hot key holding about a third of the rows. Timestamps tie and fall exactly on
deadlines, arrival times are out of order, and every nullable column contains some nulls.
"""

import hashlib
import hmac
import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from recordloom.functions.digests import SAMPLE_KEY
from tests.support.tables import at

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

NAMES = [
    *(
        None,
        "",
        " ",
        "\t\n",
        "\xa0\u3000",
        "\ufeff",
        "\u200bAda",
        "\x1cAda\x85",
        " Ada ",
        "Ada",
        "ada",
        "Ada L",
    ),
    *(
        "Kal",
        "K\U0001f9edl\nx",
        "kal",
        "Stra\xdfe",
        "\u1fb3\u0149\u01c6",
        "e\u0301",
        "\xe9",
        "\uffff",
        "\U00010428",
    ),
    *("x" * 50, "x" * 50 + " ", "\U0001f9ed" * 50),
]
CURRENCIES = ["CNY"] * 12 + [
    "USD",
    " cny\u3000",
    "cny",
    None,
    "",
    " \t",
    "CN",
    "C1Y",
    "\u017fEK",
    "CNY\n",
    "CNYY",
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ("2.345", "2.355", "0", "-0.001", "0.005", "19.99", "5", "99999999999999.9999"),
    ),
]
QUANTITIES = [None, 0, -1, 1, 1, 2, 2, 3, 5, 100, 101, INT_MAX]
STOCK_BY_PRODUCT = {1: None, 2: -3, 3: 9, 4: 9, 5: LONG_MAX, 7: 20}
NUMERIC_STRINGS = [
    "",
    "0",
    "-1",
    "+007",
    "3",
    "99",
    "2147483648",
    "-2147483648",
    "1.0",
    "\u0663",
    " 3",
    "3\n",
    "0" * 30,
]
MALFORMED_JSON = [
    *(
        None,
        "",
        " ",
        "null",
        " null\n",
        "1",
        '"x"',
        "[]",
        "{}",
        "{",
        "{} x",
        "{}{}",
        "{}]",
        '{},"a":1',
        "{},{}",
    ),
    *(
        "{'name':'x'}",
        '{"name":"x",}',
        '{"name":NaN}',
        '{"name":01}',
        '{"name":"a\tb"}',
        "\ufeff{}",
        "{}\f",
    ),
    *(
        '{"name":"\\x"}',
        '{"name":"x"/**/}',
        '{"a":1,"a":2',
        '[{"a":1,"\\u0061":2}]',
        '{"x":{"k":1,"k":2}}',
    ),
]
INVALID_SETTINGS = [
    *({"replicaCount": count} for count in (0, 51, 50.5, "3", True)),
    *(
        {"image": image}
        for image in (
            None,
            "x",
            {"tag": ""},
            {"tag": None},
            {"digest": 1},
            {"a/b~": {}},
        )
    ),
    *(
        {"service": service}
        for service in ([], {"type": "nodeport"}, {"type": 1}, {"port": 65536})
    ),
]
PAGE_FRAGMENTS = [
    *(
        "\n",
        "\n",
        "\n",
        "\r\n",
        " ",
        "\t",
        "\x1a",
        "\x1ad",
        "\\",
        "\u2028",
        "\U0001f9ed",
        "\xa0",
        "MATH0TOKEN",
    ),
    *(
        "Cache ",
        "cache",
        " retry ",
        "INDEX",
        "\u7f13\u5b58",
        "\u212a",
        "\xc9t\xe9",
        "x\xb2",
        "e\u0301",
        "a_b",
    ),
    *(
        "`",
        "``",
        "```",
        "\n```\n",
        "\n```py \n",
        "\n````\n",
        "\n ```\n",
        "\n~~~\n",
        "\n```\r\n",
        "`$a$`",
    ),
    *("$", "$", "$$", "\\$", " $ x $ ", "$$y\n$$"),
    *(
        "\n# Cache\n",
        "\n## retry index \n",
        "\n###\t\n",
        "\n#### d\n",
        "\n##### e\n",
        "\n###### f\n",
        "\n#g\n",
    ),
    *(
        "](a.md)",
        "](b.md)",
        "](/docs/a.md#top)",
        "](../b.md)",
        "](sub/c.md)",
        "](a)",
        "](/)",
        "](..)",
        "](#x)",
    ),
    *(
        "](<my file.sql>)",
        "]( <x.CS> )",
        "](../../x.cs#L3#4)",
        "](x.cs#)",
        "](%E7%BC%93+.txt)",
        "](%ff.txt)",
    ),
    *(
        "](100%.sh)",
        "](%+1.sh)",
        "](%EF%BF%BD.sh)",
        "](a%2Fb/%2e%2E/~!*'.yml)",
        "](Dockerfile)",
        "](./Dockerfile)",
    ),
    *(
        "](HTTP://x.example/a.cs)",
        "](ftp://x.example/a.cs)",
        "](x.\u017fh)",
        "](<>)",
        "]( )",
        "](<<a.md>>)",
        "](",
    ),
]
MENU_LINES = [
    *(
        "- **One**",
        "  - **Two** \r",
        "- ****",
        "- **a**b**",
        "\ufeff- [A](a.md)",
        "\t- [B](<b c.md>)",
        "- [](a.md)",
    ),
    *(
        "- [W](HTTPS://x.example)",
        "- [T](#top)",
        "- [A](a.md) x",
        "* [A](a.md)",
        "",
        "- [S]( )",
        "- **a\rb\x85**",
    ),
]


def tables(seed):
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = _RandomSampler(seed)
    rows_by_table = {
        **_generate_shop_tables(_RandomSampler(seed)),
        **_generate_school_tables(_RandomSampler(seed)),
        **_generate_release_tables(_RandomSampler(seed)),
        **_generate_subchart_tables(_RandomSampler(seed)),
        "order_events": _events(_RandomSampler(seed)),
        "api_requests": _generate_requests(_RandomSampler(seed)),
        "site_files": _generate_site_files(_RandomSampler(seed)),
        "orders": _generate_order_feed(rng),
        "documents": [
            {"doc_id": doc_id, "text": rng.hot("copy", NAMES)}
            for doc_id in range(-5, 55)
        ],
    }
    rows_by_table["entity_nodes"] = _generate_nodes(
        rng, rows_by_table["order_headers"], rows_by_table["order_lines"]
    )
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


class _RandomSampler(random.Random):
    def of(self, *choices):
        return self.choice(choices)

    def hot(self, hot_value, other_values):
        """Return ``hot_value`` a third of the time, otherwise a random choice from ``other_values``."""
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def mostly(self, common_value, *edge_cases):
        return common_value if self.random() < 0.8 else self.choice(edge_cases)

    def ids(self, count):
        """Return ascending, non-contiguous IDs, ranging from negative values to values above 2**53."""
        return sorted(self.sample(range(-50, 5000), count - 2)) + [2**53 + 1, 2**53 + 2]

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 10)


def _generate_shop_tables(rng):
    products = [
        {
            "product_id": product_id,
            "product_name": rng.choice(NAMES),
            "price": Decimal(rng.of("0.00", "5.00", "19.99")),
            "stock": STOCK_BY_PRODUCT.get(product_id, 500),
            "tag_list": rng.of(None, [], [None], ["old", None, "old"]),
        }
        for product_id in [-1, *range(1, 12), INT_MAX + 1]
    ]
    headers = [
        {
            "order_id": order_id,
            "customer_id": rng.hot(1, range(2, 8)),
            "currency": "CNY" if order_id == 1 else rng.mostly("CNY", "USD", "cny"),
            "order_status": (
                "Draft"
                if order_id == 1
                else rng.of(*["Draft", "Submitted"] * 3, "Cancelled", "draft")
            ),
            "created_at": at(hours=4 if order_id == 1 else rng.randrange(3)),
            "submitted_at": rng.mostly(at(hours=rng.randrange(4)), None),
            "row_version": rng.randrange(3),
        }
        for order_id in range(1, 61)
    ]
    lines = [
        {
            "line_id": line_id,
            "order_id": (order_id := rng.hot(1, range(12, 66))),
            "product_id": rng.hot(7, range(1, 13)),
            "quantity": rng.mostly(rng.randint(1, 6), 0, -1, INT_MAX),
            "unit_amount": Decimal(
                rng.mostly("5.00", "-1.00", "0.50", "9999999999999999.99")
            ),
            "unit_currency": "CNY" if order_id == 1 or rng.random() < 0.93 else "USD",
        }
        for line_id in {0, *rng.ids(220)}
    ]
    commands = [
        _generate_command(rng, position, command_id, lines)
        for position, command_id in enumerate(rng.ids(600))
    ]
    return {
        "products": products,
        "order_headers": headers,
        "order_lines": lines,
        "order_commands": rng.with_repeats(commands),
    }


def _generate_command(rng, position, command_id, lines):
    order_id = rng.hot(1, [*range(2, 25), *range(58, 70)])
    order_line_ids = [
        line["line_id"] for line in lines if line["order_id"] == order_id
    ][:2] or [None]
    return {
        "command_id": command_id,
        "order_id": order_id,
        "kind": rng.of(
            "Create",
            "AddLine",
            "AddLine",
            "ChangeQuantity",
            "ChangeQuantity",
            "Submit",
            "submit",
        ),
        "issued_at": at(hours=rng.randrange(4) + (position > 500)),
        "expected_version": rng.mostly(
            position // 60 + rng.randrange(3), None, -LONG_MAX - 1, LONG_MAX
        ),
        "customer_id": rng.mostly(rng.randrange(1, 8), None),
        "line_id": rng.mostly(
            rng.choice(order_line_ids), None, rng.choice(lines)["line_id"]
        ),
        "product_id": rng.mostly(rng.hot(7, range(1, 13)), None),
        "quantity": rng.choice(QUANTITIES),
        "amount": rng.choice(AMOUNTS),
        "currency": rng.choice(CURRENCIES),
    }


def _events(rng):
    payloads = [
        '{"src":"web","city":"\\u7f13\\n","channel":7,"express":"Y"}',
        ' {"channel":"app","city":null,"express":"N","shipping":{"city":"X","express":false}}\r\n',
        '{"Channel":"web","src":["a"],"express":true,"shipping":{"city":1,"express":"true"}}',
        '{"channel":"","express":"y","shipping":"{\\"city\\":\\"X\\"}"}',
    ]
    event_types = ["OrderSubmitted"] * 3 + [
        "InventoryReserved",
        "InventoryReservationFailed",
        "PaymentAuthorized",
    ]
    event_types += ["OrderCreated", "OrderCancelled", "LineAdded", "ordersubmitted"]
    arrival_lags = [
        *(timedelta(hours=hours) for hours in (-200, 0, 1, 2)),
        timedelta(hours=1, microseconds=1),
    ]
    events = []
    for delivery_id in rng.ids(700):
        order_id = rng.hot(1, range(2, 70))
        occurred_at = at(
            days=(7, 14, 22, 29)[order_id % 4],
            hours=rng.of(0, 0, 1, 24, 29),
            microseconds=rng.of(0, 1),
        )
        total = {
            "amount": rng.of(None, Decimal("9999999999999999.99")),
            "currency": rng.of(None, "CNY", "cny"),
        }
        events.append(
            {
                "delivery_id": delivery_id,
                "event_id": rng.hot(
                    "flood", [f"{rng.of('e', 'E')}{rng.randrange(500)}"] * 50 + [""]
                ),
                "event_type": rng.choice(event_types),
                "order_id": order_id,
                "customer_id": rng.hot(1, range(2, 40)),
                "occurred_at": occurred_at,
                "received_at": occurred_at + rng.choice(arrival_lags),
                "published_at": rng.of(None, occurred_at),
                "quantity_delta": rng.of(None, 0, 3, -2, INT_MAX, -INT_MAX - 1),
                "total": rng.mostly(total, None),
                "flags": rng.of(None, None, 3, 6, -LONG_MAX - 1),
                "schema_version": rng.mostly(rng.randint(1, 3), 0, 4),
                "payload": rng.choice(rng.of(payloads, payloads, MALFORMED_JSON)),
            }
        )
    return events


def _generate_nodes(rng, headers, lines):
    customer_by_order = {
        header["order_id"]: header["customer_id"] for header in headers
    }
    nodes = []
    for graph_id, node_count in [
        (9, 120),
        *((graph_id, rng.randint(1, 9)) for graph_id in range(10, 58)),
    ]:
        is_committed = rng.mostly(True, False, None)
        for node_no in range(node_count):
            line = rng.hot(lines[0], lines)
            links = [
                {"node_no": rng.mostly(rng.randrange(node_count + 1), None)}
                for _ in range(rng.randrange(8))
            ]
            nodes.append(
                {
                    "graph_id": graph_id,
                    "node_no": node_no,
                    "is_root": rng.random() < (0.9 if node_no == 0 else 0.08),
                    "caller_id": rng.mostly(
                        customer_by_order.get(line["order_id"], 1), 99
                    ),
                    "is_committed": is_committed if rng.random() < 0.97 else None,
                    "entity_type": rng.of(
                        *["OrderLine"] * 4, "Order", "Category", "category"
                    ),
                    "entity_key": rng.mostly(line["line_id"], None, 0, -77777),
                    **{
                        flag: rng.random() < 0.3
                        for flag in ("is_new", "is_changed", "is_deleted")
                    },
                    "order_id": rng.mostly(line["order_id"], None, 2),
                    "product_id": rng.mostly(line["product_id"], None, 3, 4),
                    "quantity": rng.mostly(line["quantity"], *QUANTITIES),
                    "unit_amount": rng.mostly(
                        line["unit_amount"], None, Decimal("0.00"), Decimal("-0.05")
                    ),
                    "unit_currency": rng.mostly("CNY", None, "cny", ""),
                    "links": rng.mostly(links, None, [None, *links]),
                }
            )
    return nodes


def _generate_school_tables(rng):
    class_ids = [
        -LONG_MAX - 1,
        -4,
        0,
        1001,
        1003,
        1004,
        1010,
        1011,
        2**53 + 1,
        LONG_MAX,
    ]
    students = [
        {
            "entry_id": entry_id,
            "sid": rng.hot(0, [None, -1, *range(1, 40), 2**40]),
            "sname": rng.hot("Ada", NAMES),
            "sage": rng.mostly(
                rng.of(5, 6, 17, 18, 120, 121),
                None,
                -1,
                0,
                255,
                256,
                INT_MAX,
                -INT_MAX - 1,
            ),
            "gender": rng.mostly(rng.of("male", "female", None), "Male", ""),
            "cid": rng.hot(1001, [None, -4, 0, 1002, 1003, 1004, 1010, 1011]),
            "birth": rng.of(
                None, datetime(2010, 3, 14, 2, 30), datetime(1969, 12, 31, 23, 59, 59)
            ),
        }
        for entry_id in rng.ids(300)
    ]
    classes = [{"cid": cid, "cname": rng.choice(NAMES[1:])} for cid in class_ids]
    return {"school_classes": classes, "students": students}


def _generate_requests(rng):
    requests = []
    for position, request_id in enumerate(rng.ids(1200)):
        method, url, body = _generate_api_call(rng)
        digest = hashlib.sha256((body or "").encode()).hexdigest()
        received_at = at(days=8, hours=5, minutes=position)
        clock_skew = timedelta(minutes=rng.of(-5, 0, 5), microseconds=rng.of(0, 1))
        request_args = {
            "buyer": rng.choice(NAMES),
            "color": rng.of(None, "teal", "rEd", "red "),
            "quantity": rng.choice(QUANTITIES),
        }
        request = {
            "request_id": request_id,
            "received_at": received_at,
            "tenant_id": rng.hot(1, [None, 1, 2, 99]),
            "http_method": rng.mostly(method, method, method, "get"),
            "request_url": url,
            "product_id": rng.of(None, *range(1, 14)),
            "args": rng.mostly(request_args, None),
            "body": body,
            "body_digest": rng.of(
                None,
                digest,
                f"sha256:{digest.upper()}",
                f"SHA256:{digest}",
                f"{digest}\n",
                digest[:62],
                digest[::-1],
            ),
            "token_expires_at": rng.mostly(
                received_at + timedelta(microseconds=1), None, received_at
            ),
            "sender": rng.hot("gateway", [None, "a", "A", "b", ""]),
            "seq_no": rng.mostly(position // 10, None, 0, -1),
            "nonce": rng.hot("same", [None, *map(str, range(300))]),
            "sent_at": rng.mostly(received_at + clock_skew, None),
            "outcome": rng.of(None, "ok", "OK", "o\u212a", "Not-Found", "ok "),
        }
        auth_tag = hmac.digest(SAMPLE_KEY, build_request_message(**request), "sha256")
        requests.append(
            {
                **request,
                "auth_tag": rng.mostly(
                    auth_tag, None, b"", auth_tag[:16], auth_tag[::-1]
                ),
            }
        )
    return rng.with_repeats(requests)


def build_request_message(sender, seq_no, nonce, sent_at, request_url, body, **_):
    """Serialize a request's fields into the bytes that its sender signs."""
    epoch_micros = sent_at and (
        sent_at - datetime.fromtimestamp(0, timezone.utc)
    ) // timedelta(microseconds=1)
    fields = (sender, seq_no, nonce, epoch_micros, request_url, body)
    return "\n".join("" if field is None else str(field) for field in fields).encode()


def _generate_api_call(rng):
    number = rng.choice(NUMERIC_STRINGS)
    user = rng.of("ann", "bob", "cy", "PUBLIC", "@ops")
    group = rng.of("@ops", "@dev", "ops", "PUBLIC")
    user_bodies = [
        '{"name":" A\\u00e9\\""}',
        '{"name":""}\n',
        '{"name":null}',
        '{"name":1}',
    ]
    user_bodies += [
        '{"name":"x","n\\u0061me":"y"}',
        '{"Name":"x"}',
        '{"n\\u0061me":"x"}',
    ]
    tag_bodies = [
        '{"tags":["b","a",""],"z":1,"TAGS":["\\"", "b"],"tags":[]}',
        '{"tags":"[\\"a\\"]"}',
        '{"tags":["a",null]}',
    ]
    tag_bodies += [
        '{"tags":null}',
        '{"tags":[["a"]]}',
        '{"t\\u0061gs":["\\ud83e\\udded"],"tag\u017f":1}',
        '{"x":{"tags":1}}',
    ]
    pair_body = (
        number
        + rng.of(",", ",", ",", ";", "|", ",1,", "")
        + rng.of("", "5", "-2147483649")
    )
    privilege = rng.of("SELECT", "RULE", "ALL", "select")
    return rng.of(
        ("GET", f"/products/{number}{rng.of('', '', '?x=/', '/')}", None),
        (
            "GET",
            rng.of(
                "/products", "/productsx", "/products?retake=5", "/products?a?take=5"
            ),
            None,
        ),
        (
            "GET",
            f"/products?{rng.of('', 'a=1&', 'take&')}take={number}{rng.of('', '&take=4')}",
            None,
        ),
        ("POST", "/users", rng.choice(rng.of(user_bodies, MALFORMED_JSON))),
        ("POST", "/tags", rng.choice(rng.of(tag_bodies, MALFORMED_JSON))),
        ("POST", "/pairs", rng.mostly(pair_body, None, "\U0001f9ed;a,b")),
        ("POST", "/pairs", rng.of("\v1\f,\r+2\t", "\xa01,2", "1 2", ",")),
        (
            "POST",
            rng.mostly("/orders", "/orders?x"),
            rng.of("\ufeff\ufeffe\u0301\r\r\n", "\xe9\n\n", ""),
        ),
        (
            rng.mostly("PUT", "DELETE"),
            f"/grants/{rng.of('t', 'u', '')}/{privilege}/{rng.of(user, group)}",
            None,
        ),
        (
            rng.mostly("PUT", "DELETE"),
            f"/members/{group}/{user}{rng.mostly('', '/')}",
            None,
        ),
        (
            "GET",
            rng.of(
                "/proxy",
                "/proxy/",
                "/proxy/a/proxy/?q",
                "/proxy/legacy/x",
                "/static/\xe9",
                "/Static/",
            ),
            None,
        ),
    )


def _generate_release_tables(rng):
    defaults = {
        "image": {"repository": "r", "tag": "1"},
        "service": {"port": 80},
        "a": {"b": {"c": 1}, "x": [None]},
    }
    versions = [
        "1.9.0",
        "1.10.0",
        "1.10.0+b1",
        "01.10.0",
        "1.10.1-rc.1",
        "v2.0.0",
        "2.0.0",
        "0.0.0",
        "1.2.3\n",
    ]
    chart_versions = [
        (chart, version) for chart in ("web", "db-") for version in versions
    ]
    packages = [
        {
            "package_id": package_id,
            "chart": chart,
            "chart_version": version,
            "default_values": rng.mostly(
                json.dumps(defaults), None, "{", '{"image":1}'
            ),
        }
        for package_id, (chart, version) in enumerate(
            rng.sample(chart_versions, len(chart_versions))
        )
    ]
    ranges = [
        None,
        "",
        "1.10.0",
        "~1.9.0",
        "~1.10.1",
        "1.x.x",
        "1.10.x",
        "x.x.x",
        "1.x.3",
        "<0.0.0",
        "<=1.10.0-0",
    ]
    ranges += [
        ">=1.9.0 <2.0.0-0",
        ">1.10.0-0 <=1.10.0",
        ">1.9.0  <2.0.0",
        ">2.0.0",
        "1.1234567890.x",
        "1.9.0\n",
    ]

    def random_dependency():
        return {
            "chart": rng.mostly("web", None, "db-", "none"),
            "version_range": rng.choice(ranges),
            "is_enabled": rng.mostly(True, False, None),
            "locked_version": rng.mostly(None, "", "9.9.9"),
        }

    def random_patch():
        return (
            rng.choice(MALFORMED_JSON)
            if rng.random() < 0.04
            else rng.of(None, _generate_patch(rng))
        )

    actions = [
        {
            "action_id": action_id,
            "namespace_name": rng.mostly("prod", "test"),
            "release_name": rng.hot(
                "web",
                [
                    "web",
                    "a",
                    "b",
                    "my-web",
                    "r" * 62,
                    "r" * 62 + "-x",
                    "\U0001f9ed" * 70,
                ],
            ),
            "kind": rng.of(
                "install",
                "upgrade",
                "upgrade",
                "upgrade",
                "rollback",
                "rollback",
                "test",
            ),
            "acted_at": at(),
            "chart": rng.mostly("web", None, "db-", "db-"),
            "chart_version": rng.mostly(rng.choice(versions), None, "1.9.0"),
            "target_revision": rng.mostly(
                rng.randint(1, 2 + position // 5), None, 0, -1, 1, INT_MAX
            ),
            "reuse_values": rng.random() < 0.7,
            "parent_values": random_patch(),
            "value_files": rng.of(None, [], [random_patch(), random_patch()]),
            "overrides": random_patch(),
            "name_override": rng.mostly(None, "", "a--"),
            "fullname_override": rng.mostly(None, "", "shared"),
            "dependencies": rng.of(
                None, [], [random_dependency(), None, random_dependency()]
            ),
        }
        for position, action_id in enumerate(rng.ids(300))
    ]
    packages.append(
        {
            "package_id": 99,
            "chart": "sound",
            "chart_version": "1",
            "default_values": json.dumps(defaults),
        }
    )
    for action, invalid_setting in zip(actions[::15], INVALID_SETTINGS):
        action.update(
            kind="upgrade",
            chart="sound",
            chart_version="1",
            value_files=None,
            overrides=json.dumps(invalid_setting),
        )
    return {"chart_versions": packages, "release_actions": actions}


def _generate_subchart_tables(rng):
    names = ["web", "sound", "Web", "a.b/c", "global", "tags", "\u7f13"]
    flag_values = [True, False, False, None, "true", 0]

    def random_section():
        return rng.mostly(
            json.loads(_generate_patch(rng))
            | {"on": rng.choice(flag_values), "global": {"own": 1}},
            None,
            [],
            1,
        )

    def random_layer():
        tags = {
            "tags": rng.mostly(
                {rng.of("x", "y", ""): rng.choice(flag_values)}, None, []
            )
        }
        return json.dumps(
            rng.of({}, tags) | {name: random_section() for name in rng.sample(names, 3)}
        )

    subcharts = [
        {
            "subchart_id": subchart_id,
            "action_id": rng.hot(1, range(2, 40)),
            "chart": rng.mostly("web", None, "db-", "none"),
            "chart_version": rng.of("1.9.0", "1.10.0", "2.0.0", "0.0.0"),
            "alias_name": rng.of(None, "", *names),
            "condition_path": rng.of(
                None, "", "web.on", "sound.on", "web.on.x", "tags.", "a.b/c.on"
            ),
            "tag_list": rng.of(None, [], [None], ["x"], ["x", "y", "x"], ["on", ""]),
        }
        for subchart_id in rng.ids(250)
    ]
    layers = [
        {
            "layer_id": layer_id,
            "action_id": (action_id := rng.of(1, 1, 2, 2, rng.randrange(3, 38))),
            "layer_values": (
                rng.choice(MALFORMED_JSON)
                if action_id > 1 and rng.random() < 0.05
                else random_layer()
            ),
        }
        for layer_id in rng.ids(750)
    ]
    return {"release_subcharts": subcharts, "release_values": layers}


def _generate_patch(rng):
    def random_tree(depth):
        if depth == 0 or rng.random() < 0.4:
            return rng.of(
                None, {}, [], [1, {"k": None}], '\u7f13"', True, False, 0, 1.5, 1e22, ""
            )
        return {
            key: random_tree(depth - 1)
            for key in rng.sample(["b", "c", "x/y", "~0", "", "a.b"], 2)
        }

    valid_settings = [
        {"replicaCount": 4.0},
        {"replicaCount": None},
        {"image": {"tag": "2"}},
        {"image": {"digest": ""}},
    ]
    valid_settings += [
        {"image": {"digest": "sha256:0"}},
        {"service": {"type": "NodePort", "port": 6.5535e4}},
    ]
    schema_fields = rng.mostly(rng.choice(valid_settings), *INVALID_SETTINGS)
    return json.dumps(
        {"a": random_tree(3)} | schema_fields, ensure_ascii=rng.of(True, False)
    )


def _generate_site_files(rng):
    paths = [
        "docs/home.md",
        "docs/_sidebar.md",
        "docs/a.md",
        "docs/b.md",
        "docs/sub/c.md",
        "b.md",
        "x/docs/home.md",
    ]
    edge_case_paths = [
        ".keep",
        "_nav.md",
        "a.MD",
        "docs",
        "b.md/inner.md",
        "a b+%20\u7f13.md",
        "x.gz",
    ]
    edge_case_paths += [
        "../up.md",
        "",
        "a//b.md",
        "/rooted.md",
        "c:\\d.md",
        "new\nline.md",
    ]
    edge_case_paths += ["n" * 300 + ".md", "d/" * 2100 + "deep.md", "*?[.md", ".a.crc"]
    sites = {
        "handbook": paths + edge_case_paths,
        "a/b": paths,
        ".escaped-names": paths[:3],
        "s": paths,
        "t": paths[2:],
    }

    def random_page(path):
        fragments = rng.choices(PAGE_FRAGMENTS, k=rng.of(0, 30, 60, 120))
        return (
            "\n".join(rng.choices(MENU_LINES, k=25))
            if "_sidebar" in path
            else "".join(fragments).removeprefix("\n")
        )

    files = []
    for site, site_paths in sites.items():
        for path in site_paths:
            body = random_page(path)
            unnormalized_body = "\ufeff" + body.replace("\xe9", "e\u0301").replace(
                "\r\n", "\n"
            ).replace("\n", "\r\n")
            versions = {
                1: rng.mostly(body, None),
                2: rng.of(body, unnormalized_body, random_page(path)),
                3: rng.mostly(None, body),
            }
            files += [
                {
                    "site": site,
                    "snapshot_no": snapshot_no,
                    "file_path": path,
                    "body": text,
                }
                for snapshot_no, text in versions.items()
                if text is not None and rng.random() < 0.95
            ]
    return [
        {"file_id": file_id, **file}
        for file_id, file in zip(rng.ids(len(files)), files)
    ]


def _generate_order_feed(rng):
    prices = [None, float("nan"), float("inf"), -0.0, -0.001, 1e15, 999999999999999.9]
    prices += [2.345, 2.355, 0.005, 2.675, 1e-300]
    return [
        {
            "o_orderkey": order_key,
            "o_custkey": rng.mostly(1, None),
            "o_orderstatus": rng.mostly(rng.of("O", "F", "P"), None, "o"),
            "o_totalprice": rng.of(
                rng.choice(prices), rng.randrange(10 ** rng.randint(3, 14)) / 200
            ),
            "o_orderdate": rng.mostly(
                datetime(2025, 3, 9, 2, 30, 0, 1),
                None,
                datetime(1969, 12, 31, 23, 59, 59, 5),
            ),
        }
        for order_key in rng.ids(200)
    ]
