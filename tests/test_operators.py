"""Operator tests on small inputs: worked examples, options that no job uses, and argument validation."""

import random
from decimal import Decimal
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql.functions import array, col, lit, regexp_replace

from recordloom.functions import digests
from recordloom.jobs.orders.stock import fulfil_orders
from recordloom.operators import (
    commands,
    integrity,
    inventory,
    links,
    maintenance,
    orders,
    pages,
    relational,
    settings,
)
from recordloom.operators.lifecycles import Lifecycle
from recordloom.operators.migration import Migration
from recordloom.operators.validation import Rule, validate_rows
from recordloom.plans.slices import MIN_SLICE_ROWS_SETTING
from recordloom.session import temporary_settings
from recordloom.sources.sites import read_pages
from recordloom.sources.tables import read_tables
from tests.support.results import assert_job_result
from tests.support.tables import (
    assert_same_rows,
    at,
    frame,
    records,
    collect_tuples,
    write_tables,
)


def test_order_command_lifecycle(spark, tmp_path):
    add_line = {
        "kind": "AddLine",
        "product_id": 1,
        "quantity": 2,
        "amount": Decimal(50),
        "currency": "CNY",
    }
    cases = [
        (add_line, "unknown_order"),
        ({"kind": "Create", "customer_id": 7, "currency": "C1Y"}, "bad_currency"),
        ({"kind": "Create", "customer_id": 7, "currency": " cny "}, None),
        ({"kind": "Create", "customer_id": 8, "currency": "USD"}, "order_exists"),
        ({"kind": "Submit"}, "no_lines"),
        ({**add_line, "currency": "USD"}, "currency_mismatch"),
        (add_line, None),
        ({"kind": "Submit", "issued_at": at(minutes=-1)}, "before_creation"),
        ({"kind": "Cancel"}, "unknown_kind"),
        ({"kind": "Submit"}, None),
        ({"kind": "Submit"}, "not_draft"),
        (add_line, "not_draft"),
    ]
    rows = [
        {"command_id": i, "order_id": 1, "issued_at": at(), **command}
        for i, (command, _) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path, order_commands=rows)
    command_log, headers, lines = read_tables(
        spark, data_dir, "order_commands", "order_headers", "order_lines"
    )

    validated = commands.validate_commands(command_log, headers, lines)
    assert [row.reject_reason for row in records(validated.orderBy("command_id"))] == [
        reason for _, reason in cases
    ]
    accepted = command_log.filter(col("command_id").isin(2, 6, 9))
    next_state = commands.upsert_headers(
        headers, accepted
    ), commands.apply_line_commands(lines, accepted)
    (event,) = records(
        commands.build_submission_events(accepted, orders.summarize_orders(*next_state))
    )
    assert (event.customer_id, event.total, event.currency) == (7, 100, "CNY")


def check_fulfilment_and_count_rounds(spark, tmp_path, stock, lines):
    """Assert that ``fulfil_orders`` matches sequential fulfilment and return the number of rounds it ran."""
    headers = [
        {"order_id": order_id, "order_status": "Submitted"}
        for order_id in {line[0] for line in lines}
    ]
    data_dir = write_tables(
        tmp_path,
        products=[
            {"product_id": product_id, "stock": units}
            for product_id, units in enumerate(stock)
        ],
        order_headers=headers,
        order_lines=[
            dict(zip(("order_id", "product_id", "quantity"), line)) for line in lines
        ],
    )
    with mock.patch.object(
        inventory, "remaining_stock", wraps=inventory.remaining_stock
    ) as remaining_stock_spy:
        assert_job_result("fulfil_orders", fulfil_orders(spark, data_dir), data_dir)
    return remaining_stock_spy.call_count - 1


def test_hot_product_is_allocated_by_priority_in_few_parallel_rounds(
    spark, tmp_path, as_if_large
):
    rng = random.Random(3)
    lines = [
        (order_id, product_id, rng.randint(1, 9))
        for order_id in range(3000)
        for product_id in (0, rng.randint(1, 11))
    ]
    assert (
        check_fulfilment_and_count_rounds(
            spark, tmp_path, [7000, *range(300, 1400, 100)], lines
        )
        <= 8
    )


def test_order_dependency_chain_resolves_in_few_rounds(spark, tmp_path):
    lines = [
        (order_id, order_id + offset, 1)
        for order_id in range(1000)
        for offset in (0, 1)
    ]
    with mock.patch.object(inventory, "HEAD_LINES", 1001):
        assert (
            check_fulfilment_and_count_rounds(spark, tmp_path, [1] * 1001, lines) <= 4
        )


def test_chains_sharing_only_an_uncontended_product_resolve_in_parallel(
    spark, tmp_path
):
    num_chains = 60
    chain_length = 20
    uncontended_product_id = 0
    lines = [
        (order_id, product_id, 1)
        for order_id in range(num_chains * chain_length)
        for product_id in (
            uncontended_product_id,
            1 + order_id,
            1 + order_id + num_chains,
        )
    ]
    stock = [num_chains * chain_length, *[1] * (num_chains * (chain_length + 1))]
    with mock.patch.object(inventory, "HEAD_LINES", 201), temporary_settings(
        spark, {MIN_SLICE_ROWS_SETTING: "200"}
    ):
        assert check_fulfilment_and_count_rounds(spark, tmp_path, stock, lines) <= 2


def test_order_exceeding_head_lines_limit_is_fulfilled_atomically(spark, tmp_path):
    lines = [
        (order_id, product_id, 1)
        for order_id in range(3)
        for product_id in range(order_id, order_id + 5)
    ]
    with mock.patch.object(inventory, "HEAD_LINES", 2):
        assert check_fulfilment_and_count_rounds(spark, tmp_path, [2] * 7, lines) == 2


def test_unit_prices_are_rounded_to_minor_units_before_multiplying():
    prices = [
        ("2.50", "JPY"),
        ("3.50", " jpy\u3000"),
        ("1.25", "KWD"),
        ("1.25", "XTS"),
        ("9" * 16 + ".99", "USD"),
    ]
    rows = [
        (1, 2**31 - 1 if currency == "USD" else 10, Decimal(amount), currency)
        for amount, currency in prices
    ]
    lines = frame(
        "order_id bigint, quantity int, unit_amount decimal(18,2), unit_currency string",
        rows,
    )
    assert_same_rows(
        collect_tuples(
            orders.sum_minor_unit_totals(
                orders.convert_lines_to_minor_units(
                    lines, {"JPY": 0, "KWD": 3, "XTS": 1}
                )
            )
        ),
        [
            (1, "JPY", 0, 2, 60, 0),
            (1, "KWD", 3, 1, 12_500, 0),
            (1, "XTS", 1, 1, 120, Decimal("-0.50")),
            (1, "USD", 2, 1, (10**18 - 1) * (2**31 - 1), 0),
        ],
    )


def test_large_order_is_nested_in_bounded_records_that_merge_and_flatten_losslessly(
    spark, awkward_dir
):
    headers, lines = read_tables(spark, awkward_dir, "order_headers", "order_lines")
    nested = orders.nest_orders(headers, lines, lines_per_record=5)
    assert max(len(record.order_items) for record in records(nested)) == 5
    assert_same_rows(
        collect_tuples(orders.merge_order_parts(nested)),
        collect_tuples(orders.nest_orders(headers, lines).drop("part_no")),
    )

    flat_headers, flat_lines = orders.flatten_orders(nested)
    assert_same_rows(collect_tuples(flat_headers), collect_tuples(headers))
    assert_same_rows(
        collect_tuples(flat_lines),
        collect_tuples(lines.join(headers, "order_id", "semi").select(*lines.columns)),
    )


@pytest.mark.parametrize("rate", ["0", "1", "0.13", "0.0000001"])
def test_tax_is_never_rounded(rate):
    amount = Decimal("9999999999999999.99")
    quantity = 2**31 - 1
    lines = frame("unit_amount decimal(18,2), quantity int", [(amount, quantity)])
    (line,) = records(orders.gross_prices(lines, Decimal(rate)))
    assert (
        Fraction(line.gross_line) == Fraction(amount) * (1 + Fraction(rate)) * quantity
    )


@pytest.mark.parametrize("rate", ["-0.01", "1.01", "NaN", "0.00000001"])
def test_invalid_tax_rate_is_rejected(rate):
    with pytest.raises(ValueError, match="tax rate"):
        orders.gross_prices(
            frame("unit_amount decimal(18,2), quantity int", []), Decimal(rate)
        )


def test_validation_runs_outer_rules_first_fails_nulls_and_skips_rules_with_missing_columns():
    df = frame("quantity int", [(None,), (0,), (2,), (100,), (101,)])
    outer_rules = [
        Rule("no_color", col("color").isNotNull(), needs=["color"]),
        Rule("too_few", col("quantity") > 0),
    ]
    inner_rules = [Rule("out_of_range", col("quantity").between(1, 100))]
    expected_reasons = {
        None: "too_few",
        0: "too_few",
        2: None,
        100: None,
        101: "out_of_range",
    }
    assert (
        dict(collect_tuples(validate_rows(df, outer_rules, inner_rules)))
        == expected_reasons
    )


def test_page_sizes_are_clamped():
    config = relational.PaginationConfig(default=2, maximum=50)
    assert [config.size(requested) for requested in (None, 0, -5, 7, 999)] == [
        2,
        1,
        1,
        7,
        50,
    ]
    for maximum in (0, 101):
        with pytest.raises(ValueError):
            relational.PaginationConfig(maximum=maximum)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def sample(df, seed):
        return sorted(
            collect_tuples(relational.sample_and_shuffle(df, "id", seed, draws=30))
        )

    df = spark.range(500, numPartitions=1)
    assert sample(df, seed=1) == sample(df.repartition(7), seed=1) != sample(df, seed=2)


def test_update_where_uses_original_values_and_skips_null_conditions():
    df = frame("a int, b int", [(1, 2), (None, 3)])
    swapped = maintenance.update_where(
        df, col("a") < col("b"), {"a": col("b"), "b": col("a")}
    )
    assert_same_rows(collect_tuples(swapped), [(2, 1), (None, 3)])
    with pytest.raises(ValueError, match="no column named c"):
        maintenance.update_where(df, lit(True), {"c": lit(1)})


def test_applying_captured_changes_reproduces_target_snapshot():
    before = frame("k int, v int", [(1, 1), (2, None), (3, None), (4, 4)])
    after = frame("k int, v int", [(1, None), (2, None), (4, 4), (5, None)])
    changes = maintenance.capture_row_changes(before, after, ["k"])
    assert dict(collect_tuples(changes.select("k", "operation"))) == {
        1: "UPDATE",
        3: "DELETE",
        5: "INSERT",
    }
    rebuilt = before.join(changes, "k", "anti").union(
        changes.filter("new IS NOT NULL").select("k", "new.*")
    )
    assert_same_rows(collect_tuples(rebuilt), collect_tuples(after))


def test_migration_rejects_missing_or_duplicate_columns_and_tracks_defaults():
    migration = (
        Migration(frame("a int, b int", [])).set_default("a", "1").rename("a", "c")
    )
    assert migration.defaults == {"c": "1"} and migration.drop("c").defaults == {}
    invalid_steps = [
        ("drop", "a"),
        ("retype", "a", "date"),
        ("rename", "b", "C"),
        ("add", "b", "int"),
    ]
    for method_name, *args in invalid_steps:
        with pytest.raises(ValueError):
            getattr(migration, method_name)(*args)


def test_dedupe_keeps_distinct_content_on_hash_collision():
    documents = frame("id int, text string", [(1, "ab"), (2, "cd"), (3, "ab")])
    with mock.patch.object(digests, "sha256_hex", lambda content: lit("collision")):
        deduplicated = integrity.dedupe_content(documents, "id", "text")
    assert_same_rows(
        collect_tuples(deduplicated.select("id", "copies")), [(1, 2), (2, 1)]
    )


def test_manifest_digest_is_malformed_unless_32_bytes():
    digest = "ab" * 32
    manifest = frame(
        "path string, sha256 string",
        [("cut", digest[:62]), ("none", None), ("upper", digest.upper())],
    )
    verdicts = integrity.verify_manifest(
        manifest, manifest.withColumn("sha256", lit(digest)), ["path"]
    )
    assert dict(collect_tuples(verdicts.select("path", "verdict"))) == {
        "cut": "malformed",
        "none": "malformed",
        "upper": "ok",
    }


def test_cyclic_lifecycle_is_rejected():
    with pytest.raises(ValueError):
        Lifecycle(
            "Idle", {("Idle", "start"): "Busy", ("Busy", "stop"): "Idle"}
        ).longest_run()


def test_unsupported_schema_keywords_are_rejected():
    with pytest.raises(ValueError, match="pattern"):
        schema = {"properties": {"a": {"pattern": "x"}}}
        settings.with_validated_document(
            frame("text string", []), array("text"), schema, "found"
        )


def test_formula_extraction_round_trips(spark, awkward_dir):
    originals = read_pages(spark, awkward_dir).withColumn(
        "text", regexp_replace("body", "MATH", "")
    )
    extracted = pages.extract_formulas(
        originals.withColumn("original", col("text")), "text"
    )
    restored = records(
        extracted.withColumn(
            "restored", pages.restore_formulas(col("text"), col("math"))
        )
    )
    assert any(page.math for page in restored)
    assert all(page.restored == page.original for page in restored)


def test_skip_code_leaves_links_in_code_unchanged():
    df = frame(
        "file_path string, body string",
        [("a/b/doc.md", "[x](../x.cs#L3) `[y](<my file.sql>)` [z](next.md)")],
    )
    (including_code,), (excluding_code,) = (
        records(links.rewrite_source_links(df, "https://code.example", skip_code=skip))
        for skip in (False, True)
    )
    assert "`[y](https://code.example/a/b/my%20file.sql)`" in including_code.page_text
    assert (
        excluding_code.page_text
        == "[x](https://code.example/a/x.cs#L3) `[y](<my file.sql>)` [z](next.md)"
    )
    assert (including_code.rewritten, excluding_code.rewritten) == (2, 1)


def test_headings_below_split_depth_stay_in_parent_section():
    sections = pages.split_sections(
        frame("body string", [("# A\nx\n## B\ny\n### C\nz",)]), depth=2
    )
    assert collect_tuples(sections) == [(1, 1, "A", "x"), (2, 2, "B", "y\n### C\nz")]
