"""Test the side outputs that jobs publish and how reruns use them."""

import json
from collections import Counter
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import collect_list, sort_array

from recordloom.jobs.changes import saves
from recordloom.jobs.events import history, versions
from recordloom.jobs.integrity import files
from recordloom.jobs.orders import commands, stock
from recordloom.jobs.releases import deployments
from recordloom.jobs.requests import gateway, payloads
from recordloom.jobs.school import statements, tables
from recordloom.jobs.sites import content, search
from recordloom.operators import search as indexing
from recordloom.sources import catalog
from recordloom.sources.outputs import Output
from tests.models.orders import get_stock_levels
from tests.models.releases import get_deployed_values
from tests.support.conditions import stop_at_commit
from tests.support.results import assert_job_result
from tests.support.tables import (
    assert_same_rows,
    at,
    frame,
    load,
    load_deduplicated,
    records,
    collect_tuples,
    write_tables,
)


def site(*pages):
    """Build ``site_files`` rows from (snapshot, path, body) tuples."""
    columns = ("snapshot_no", "file_path", "body")
    return [
        {"file_id": file_id, "site": "s", **dict(zip(columns, page))}
        for file_id, page in enumerate(pages)
    ]


def test_commands_are_applied_once_or_quarantined_after_restart(
    spark, awkward_dir, output_dir
):
    with stop_at_commit(1, after=False):
        commands.process_order_commands(spark, awkward_dir, output_dir)
    assert not Output(spark, output_dir).commits
    result_df = commands.process_order_commands(spark, awkward_dir, output_dir)
    assert_job_result("process_order_commands", result_df, awkward_dir)

    output = Output(spark, output_dir)
    orders_before = load(awkward_dir, "order_headers")
    orders_after = records(output.read("orders"))
    line_ids = [line.line_id for line in records(output.read("lines"))]
    applied_count = sum(order.row_version for order in orders_after) - sum(
        order.row_version for order in orders_before
    )
    assert applied_count + output.read("quarantine").count() == len(
        load_deduplicated(awkward_dir, "order_commands", "command_id")
    )
    assert len(set(line_ids)) == len(line_ids)

    submitted_before, submitted_after = (
        {order.order_id for order in orders if order.order_status == "Submitted"}
        for orders in (orders_before, orders_after)
    )
    assert sorted(event.order_id for event in records(output.read("outbox"))) == sorted(
        submitted_after - submitted_before
    )


def test_reservations_reconcile_with_stock_and_failures_are_compensated(
    spark, awkward_dir, output_dir
):
    outcomes = records(stock.fulfil_orders(spark, awkward_dir, output_dir))
    output = Output(spark, output_dir)
    remaining_stock = get_stock_levels(awkward_dir)
    for reservation in records(output.read("reservations")):
        remaining_stock[reservation.product_id] -= reservation.units
    assert_same_rows(collect_tuples(output.read("stock")), remaining_stock.items())
    failed_orders = [
        (order.order_id,) for order in outcomes if order.outcome != "InventoryReserved"
    ]
    assert failed_orders and len(
        {event.event_id for event in records(output.read("result_events"))}
    ) == len(outcomes)
    assert_same_rows(
        collect_tuples(output.read("compensations").select("order_id")), failed_orders
    )


def test_row_version_increments_once_per_applied_update(spark, awkward_dir, output_dir):
    outcomes = records(commands.apply_versioned(spark, awkward_dir, output_dir))
    applied_counts = Counter(
        update.order_id for update in outcomes if update.outcome == "applied"
    )
    output = Output(spark, output_dir)
    headers = load(awkward_dir, "order_headers")
    expected_versions = [
        (order.order_id, order.row_version + applied_counts[order.order_id])
        for order in headers
    ]
    assert_same_rows(
        collect_tuples(output.read("orders").select("order_id", "row_version")),
        expected_versions,
    )
    assert output.read("conflicts").count() == sum(
        update.outcome == "conflict" for update in outcomes
    )


def test_published_lines_have_final_quantities(spark, awkward_dir, output_dir):
    changes = records(commands.change_quantities(spark, awkward_dir, output_dir))
    quantities = {
        line.line_id: line.quantity for line in load(awkward_dir, "order_lines")
    }
    quantities |= {
        change.line_id: change.new_quantity for change in changes if change.is_final
    }
    assert_same_rows(
        collect_tuples(
            Output(spark, output_dir).read("lines").select("line_id", "quantity")
        ),
        quantities.items(),
    )


def test_rejected_nodes_and_batches_are_reported_with_reasons(
    spark, awkward_dir, output_dir
):
    saves.save_entity_graphs(spark, awkward_dir, output_dir)
    saves.apply_valid_batches(spark, awkward_dir, output_dir)
    output = Output(spark, output_dir)
    reasons = {node.reject_reason for node in records(output.read("quarantine"))}
    assert reasons == {"unknown_line", "unknown_order", "not_owner", "missing_value"}
    assert {row.entity_state for row in records(output.read("pending"))} == {
        "Added",
        "Modified",
        "Deleted",
    }
    assert {batch.outcome for batch in records(output.read("batches"))} == {
        "applied",
        "invalid",
        "not_committed",
    }


def test_quarantine_preserves_raw_payloads(spark, awkward_dir, output_dir):
    cases = [
        (versions.upcast_events, "order_events", "delivery_id", "payload"),
        (payloads.parse_json_strict, "api_requests", "request_id", "body"),
    ]
    for job, table, key_col, payload_col in cases:
        rejected_df = (
            job(spark, awkward_dir, output_dir)
            .filter("reject_reason IS NOT NULL")
            .select(key_col)
        )
        raw_payloads = {
            getattr(row, key_col): getattr(row, payload_col)
            for row in load(awkward_dir, table)
        }
        quarantine_df = (
            Output(spark, output_dir).read("quarantine").select(key_col, payload_col)
        )
        assert_same_rows(
            collect_tuples(quarantine_df),
            [
                (row_id, raw_payloads[row_id])
                for (row_id,) in collect_tuples(rejected_df)
            ],
        )


def test_replay_reuses_stored_snapshot(spark, awkward_dir, output_dir):
    history.replay_events(spark, awkward_dir, output_dir)
    assert_job_result(
        "replay_events",
        history.replay_events(spark, awkward_dir, output_dir),
        awkward_dir,
    )
    assert len(Output(spark, output_dir).commits) == 1


def test_reload_overwrites_school_tables(spark, awkward_dir, sample_dir, output_dir):
    tables.load_school_tables(spark, awkward_dir, output_dir, namespace="reloaded")
    result_df = tables.load_school_tables(
        spark, sample_dir, output_dir, namespace="reloaded"
    )
    assert_job_result("load_school_tables", result_df, sample_dir)
    assert spark.table("reloaded.classes").count() == len(
        load(sample_dir, "school_classes")
    )
    column_metadata = collect_tuples(Output(spark, output_dir).read("columns"))
    assert (
        len(column_metadata) == 9
        and ("reloaded.students", "sname", "varchar(50)", None, "name")
        in column_metadata
    )

    catalog.insert_into("reloaded.students", frame("sid bigint", [(-1,)]))
    assert collect_tuples(
        spark.table("reloaded.students").filter("sid = -1").select("gender")
    ) == [("male",)]
    tables.drop_school_tables(spark, "reloaded")
    assert "reloaded" not in catalog.list_namespaces(spark)


def test_migrated_table_applies_defaults_to_new_inserts(spark, awkward_dir):
    tables.evolve_schema(spark, awkward_dir, namespace="migrated")
    catalog.insert_into("migrated.students", frame("entry_id bigint", [(-999,)]))
    inserted_df = spark.table("migrated.students").filter("entry_id = -999")
    assert collect_tuples(inserted_df.select("birthday", "is_enrolled")) == [
        (date(1900, 1, 1), True)
    ]


def test_rolled_back_transaction_leaves_no_commit_or_data_files(
    spark, awkward_dir, output_dir
):
    statements.maintain_school_tables(spark, awkward_dir, output_dir)
    commits = Output(spark, output_dir).commits
    assert [commit.label for commit in commits] == [
        "rename class",
        "close class",
        "remove five-year-olds",
    ]
    assert {folder.name for folder in Path(output_dir, "data").iterdir()} == {
        commit.attempt for commit in commits
    }


def test_catalog_requests_validate_page_size_and_write_json_responses(
    spark, awkward_dir, output_dir
):
    with pytest.raises(ValueError, match="maximum page size"):
        gateway.answer_catalog_requests(spark, "no such folder", max_page_size=101)
    responses_df = gateway.answer_catalog_requests(
        spark, awkward_dir, output_dir, default_page_size=9, max_page_size=3
    )
    json_files = Path(Output(spark, output_dir).path("answers")).glob("*.json")
    item_numbers = [
        json.loads(line)["itemNo"]
        for file in json_files
        for line in file.read_bytes().splitlines()
    ]
    assert len(item_numbers) == responses_df.count() and max(item_numbers) == 3


def test_checksum_changes_only_when_values_change(spark, awkward_dir, output_dir):
    deployments.deploy_releases(spark, awkward_dir, output_dir)
    output = Output(spark, output_dir)
    revisions = sorted(
        records(output.read("history")), key=lambda revision: revision.action_id
    )
    assert {
        revision.action_id: json.loads(revision.values) for revision in revisions
    } == get_deployed_values(awkward_dir)
    json_checksum_pairs = {
        (json.dumps(json.loads(revision.values), sort_keys=True), revision.checksum)
        for revision in revisions
    }
    assert (
        len(json_checksum_pairs)
        == len(dict(json_checksum_pairs))
        == len({checksum for _, checksum in json_checksum_pairs})
        < len(revisions)
    )

    latest_action_ids = {
        (revision.namespace_name, revision.release_name): revision.action_id
        for revision in revisions
    }
    assert sorted(
        revision.action_id for revision in records(output.read("current"))
    ) == sorted(latest_action_ids.values())
    reasons = {action.reject_reason for action in records(output.read("quarantine"))}
    assert reasons == {
        "unknown_kind",
        "unknown_package",
        "bad_document",
        "invalid_values",
        "unknown_revision",
    }


def test_content_store_deduplicates_across_snapshots(spark, tmp_path, output_dir):
    first_dir = write_tables(
        tmp_path / "1", site_files=site((1, "a", "same"), (1, "b", "same"))
    )
    second_dir = write_tables(
        tmp_path / "2", site_files=site((2, "c", "same"), (2, "d", "new"))
    )
    results = [
        files.content_address(spark, data_dir, output_dir)
        for data_dir in (first_dir, second_dir, second_dir)
    ]
    stored_df = (
        Output(spark, output_dir)
        .read_all("contents")
        .select("body", "first_snapshot_no")
    )
    assert_same_rows(collect_tuples(stored_df), [("same", 1), ("new", 2)])
    assert sorted(file.first_snapshot_no for file in records(results[-1])) == [1, 2]


def test_publish_folder_preserves_page_paths(spark, tmp_path, output_dir):
    docs_dir = tmp_path / "sites" / "handbook" / "1" / "docs"
    docs_dir.mkdir(parents=True)
    for name, text in {
        "a.md": "$x$ `$y$` [s](s.sql)",
        "_empty.md": "",
        "s.sql": "$z$",
    }.items():
        (docs_dir / name).write_text(text)

    content.publish_folder(
        spark, str(tmp_path / "sites"), output_dir, "https://code.example", site_depth=2
    )
    published_dir = Path(Output(spark, output_dir).path("site"), "handbook/1/docs")
    expected_pages = {
        "a.md": "MATH0TOKEN `$y$` [s](https://code.example/docs/s.sql)",
        "_empty.md": "",
    }
    assert {
        file.name: file.read_text() for file in published_dir.iterdir()
    } == expected_pages

    (tmp_path / "sites" / "README").write_text("")
    files.manifest_of_folder(spark, str(tmp_path / "sites"), output_dir)
    manifest_df = Output(spark, output_dir).read("manifest").select("path", "algorithm")
    assert {("README", "sha256"), ("handbook/1/docs/_empty.md", "sha256")} < set(
        collect_tuples(manifest_df)
    )


def test_verify_folder_reports_differences_from_stored_manifest(
    spark, tmp_path, output_dir
):
    root = tmp_path / "sites"
    (root / "s" / "1").mkdir(parents=True)
    for path in ("README", "s/1/.same", "s/1/edited", "s/1/moved"):
        (root / path).write_text("text")
    files.manifest_of_folder(spark, str(root), output_dir)
    assert files.verify_folder(spark, str(root), output_dir).isEmpty()

    (root / "s/1/edited").write_text("text\n")
    (root / "s/1/moved").rename(root / "moved")
    report_df = files.verify_folder(spark, str(root), output_dir).select(
        "path", "verdict"
    )
    assert dict(collect_tuples(report_df)) == {
        "s/1/edited": "mismatch",
        "s/1/moved": "missing",
        "moved": "unexpected",
    }


def test_index_is_reused_for_24_hours_unless_pages_change(spark, tmp_path, output_dir):
    def build_and_count_commits(text, hours):
        data_dir = write_tables(tmp_path / text, site_files=site((1, "a.md", text)))
        index_df = search.build_search_index(
            spark, data_dir, output_dir, now=at(hours=hours)
        )
        assert [posting.term for posting in records(index_df)] == [text]
        return len(Output(spark, output_dir).commits)

    assert [
        build_and_count_commits(*run)
        for run in (("one", 0), ("one", 23), ("one", 24), ("two", 24))
    ] == [1, 1, 2, 3]


def test_refresh_indexes_only_new_and_changed_pages(spark, tmp_path, output_dir):
    old_pages = [
        (1, "same.md", "kept"),
        (1, "edited.md", "before"),
        (1, "gone.md", "lost"),
    ]
    new_pages = [
        (2, "same.md", "kept"),
        (2, "edited.md", "after"),
        (2, "added.md", "fresh"),
    ]
    data_dir = write_tables(tmp_path, site_files=site(*old_pages, *new_pages))
    with stop_at_commit(2, after=False):
        search.refresh_search_index(spark, data_dir, output_dir)
    with mock.patch.object(
        indexing, "page_postings", wraps=indexing.page_postings
    ) as page_postings_spy:
        search.refresh_search_index(spark, data_dir, output_dir)

    (call,) = page_postings_spy.call_args_list
    assert sorted(page.file_path for page in records(call.args[0])) == [
        "added.md",
        "edited.md",
    ]
    terms_df = (
        Output(spark, output_dir).read("index").select(sort_array(collect_list("term")))
    )
    assert collect_tuples(terms_df) == [(["after", "fresh", "kept"],)]


def test_refresh_rebuilds_index_when_indexed_snapshot_has_changed(
    spark, tmp_path, output_dir
):
    pages = [
        (1, "a.md", "word"),
        (2, "a.md", "word word"),
        (1, "late.md", "word other"),
        (2, "late.md", "other"),
    ]
    for available_pages in (pages[:2], pages):
        changes_df = search.refresh_search_index(
            spark, write_tables(tmp_path, site_files=site(*available_pages)), output_dir
        )
    assert sorted(collect_tuples(changes_df)) == [
        ("s", "other", 1, 1, 0),
        ("s", "word", 1, 2, 0),
    ]


def test_snapshot_is_not_reused_after_backfill(
    spark, awkward_dir, tmp_path, output_dir
):
    events = [vars(event) for event in load(awkward_dir, "order_events")]
    history.replay_events(
        spark, write_tables(tmp_path, order_events=events[::2]), output_dir
    )
    replayed_df = history.replay_events(
        spark, write_tables(tmp_path, order_events=events), output_dir
    )
    assert_job_result("replay_events", replayed_df, awkward_dir)


def test_every_dependency_is_configured_disabled_or_quarantined(
    spark, awkward_dir, output_dir
):
    deployments.configure_dependencies(spark, awkward_dir, output_dir)
    enabled, disabled, quarantined = (
        records(Output(spark, output_dir).read(name))
        for name in ("values", "switched_off", "quarantine")
    )
    subchart_ids = sorted(
        row.subchart_id for row in load(awkward_dir, "release_subcharts")
    )
    assert (
        sorted(row.subchart_id for row in enabled + disabled + quarantined)
        == subchart_ids
    )
    assert {row.switched_off_by for row in disabled} == {"condition", "tags"}
    assert {row.reject_reason for row in quarantined} == {
        "unknown_package",
        "bad_document",
    }
