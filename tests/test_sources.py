"""Test outputs, directory trees, JSON Lines, databases and the catalog."""

import hashlib
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from recordloom.plans.lineage import materialize, materialize_all
from recordloom.sources import catalog, file_trees, folders, json_lines
from recordloom.sources.catalog import ColumnDefinition
from recordloom.sources.outputs import Output
from tests.support.conditions import stop_at_commit
from tests.support.tables import assert_same_rows, at, frame, records, collect_tuples


def make_int_df(*values):
    return frame("n int", [(value,) for value in values])


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = folders.shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(make_int_df(1)).inputFiles())


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outer_df = materialize(make_int_df(1))
    with folders.scratch_scope(spark):
        scoped_files = [
            file
            for df in materialize_all(make_int_df(2), make_int_df(3))
            for file in df.inputFiles()
        ]
    assert scoped_files and not any(
        folders.list_names(spark, file) for file in scoped_files
    )
    assert collect_tuples(outer_df) == [(1,)]


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_interrupted_or_aborted_commits_are_not_visible(spark, output_dir):
    Output(spark, output_dir).publish({"a": make_int_df(1), "b": make_int_df(2)})
    with stop_at_commit(2, after=False):
        Output(spark, output_dir).publish({"a": make_int_df(3), "b": make_int_df(4)})
    with Output(spark, output_dir).commit() as transaction:
        transaction.write("a", make_int_df(5))
        transaction.abandon()

    output = Output(spark, output_dir)
    assert (collect_tuples(output.read("a")), collect_tuples(output.read_all("b"))) == (
        [(1,)],
        [(2,)],
    )
    output.publish({"a": make_int_df(6)})
    assert (
        collect_tuples(output.read("a")),
        sorted(collect_tuples(output.read_all("a"))),
    ) == ([(6,)], [(1,), (6,)])
    with pytest.raises(LookupError):
        output.read("c")


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, output_dir):
    writer = Output(spark, output_dir)
    stale_writer = Output(spark, output_dir)
    writer.publish({"a": make_int_df(1)})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"a": make_int_df(2)})
    assert collect_tuples(Output(spark, output_dir).read("a")) == [(1,)]


def test_write_routed_selects_rows_and_columns_per_table(spark, output_dir):
    df = frame("route string, a int, b int", [("x", 1, 2), ("y", 3, 4)])
    with Output(spark, output_dir).commit() as transaction:
        transaction.write_routed(
            df, col("route"), {"x": ["a"], "y": ["b", "a"], "z": ["b"]}
        )
    assert [collect_tuples(Output(spark, output_dir).read(name)) for name in "xyz"] == [
        [(1,)],
        [(4, 3)],
        [],
    ]


def test_digest_files_hashes_every_file_regardless_of_chunk_size(spark, tmp_path):
    files = {f"wide/{i}/page.md": b"x" * i for i in range(40)}
    files |= {".hidden/_nav.md": b"", "a b/100%25 \u7f13.gz": bytes(range(256)) * 9}
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content)

    listing_df = file_trees.list_tree(spark, str(tmp_path))
    expected = [
        (path.split("/"), len(content), hashlib.sha256(content).hexdigest())
        for path, content in files.items()
    ]
    for chunk_bytes in (7, file_trees.CHUNK_BYTES):
        assert_same_rows(
            collect_tuples(
                file_trees.digest_files(listing_df, str(tmp_path), chunk_bytes)
            ),
            expected,
        )


def test_invalid_filesystem_paths_round_trip_without_escaping_root(spark, tmp_path):
    paths = [
        ["plain", "a.md"],
        ["plain"],
        ["..", "out.md"],
        ["a/b"],
        [""],
        ["n" * 300],
        ["nul\0"],
        ["plain", "b.md"],
    ]
    files = [(segments, repr(segments).encode()) for segments in paths]
    root = str(tmp_path / "root")
    file_trees.write_tree(frame("names array<string>, content binary", files), root)

    assert_same_rows(
        collect_tuples(file_trees.read_files(file_trees.list_tree(spark, root), root)),
        files,
    )
    assert Path(root, "plain/a.md").is_file()
    assert all(
        path.is_relative_to(root) for path in tmp_path.rglob("*") if path.is_file()
    )
    with pytest.raises(FileExistsError):
        file_trees.write_tree(frame("names array<string>, content binary", []), root)


def test_json_lines_use_camel_case_keys_and_unquoted_numbers(tmp_path):
    df = frame(
        "order_id bigint, unit_amount decimal(18,4), issued_at timestamp",
        [(2**63 - 1, Decimal("0.5"), at())],
    )
    json_lines.write_records(df, str(tmp_path / "lines"))
    (line,) = "".join(
        file.read_text() for file in (tmp_path / "lines").glob("*.json")
    ).splitlines()
    assert (
        line
        == '{"orderId":9223372036854775807,"unitAmount":0.5000,"issuedAt":"2025-03-01T00:00:00.0000000+00:00"}'
    )


def test_json_lines_requiring_type_coercion_fail_schema_validation(spark, tmp_path):
    valid_lines = [
        '{"n":1,"amount":0.25,"at":"2025-03-01T01:00:00+01:00","text":""}',
        '{"n":null}',
    ]
    invalid_lines = [
        '{"n":"1"}',
        '{"n":1.5}',
        '{"n":2147483648}',
        '{"amount":0.125}',
        '{"at":"2025"}',
    ]
    invalid_lines += ['{"text":1}', "[]", "{"]
    (tmp_path / "records.json").write_text("\n".join(valid_lines + invalid_lines))
    schema = StructType.fromDDL("n int, amount decimal(9,2), at timestamp, text string")
    rows_by_line = {
        row.line: row
        for row in records(json_lines.read_records(spark, str(tmp_path), schema))
    }
    assert [line for line, row in rows_by_line.items() if row.fits] == valid_lines
    assert list(vars(rows_by_line[valid_lines[0]]).values())[:4] == [
        1,
        Decimal("0.25"),
        at(),
        "",
    ]


def test_table_lifecycle(spark, tmp_path):
    columns = [
        ColumnDefinition("n", "int", comment="it's a \\ number"),
        ColumnDefinition("kind", "string", "'plain'"),
    ]
    catalog.create_namespace(spark, "trial")
    catalog.create_table(spark, "trial.things", columns, str(tmp_path / "first"))
    catalog.insert_into("trial.things", make_int_df(1))
    assert collect_tuples(spark.table("trial.things")) == [(1, "plain")]
    column_metadata = collect_tuples(
        catalog.describe_table(spark, "trial.things").drop("table_name")
    )
    assert [ColumnDefinition(*column) for column in column_metadata] == columns

    catalog.truncate_table(spark, "trial.things", str(tmp_path / "second"))
    assert spark.table("trial.things").isEmpty()
    assert catalog.list_tables(spark, "trial") == ["trial.things"]

    for _ in range(2):
        catalog.drop_table(spark, "trial.things")
        catalog.drop_namespace(spark, "trial")
    assert "trial" not in catalog.list_namespaces(spark)
    assert list((tmp_path / "first").glob("*.parquet"))


def test_drop_table_rejects_managed_table(spark):
    make_int_df(1).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="would delete"):
        catalog.drop_table(spark, "somebody_elses")


def test_views_and_routines_can_be_replaced_and_dropped_idempotently(spark):
    for df in (make_int_df(1), make_int_df(1, 2)):
        catalog.create_view("trial_view", df)
        catalog.create_routine(
            spark, "trial_count", "", "BIGINT", "(SELECT count(*) FROM trial_view)"
        )
    assert collect_tuples(spark.sql("SELECT trial_count()")) == [(2,)]
    for _ in range(2):
        catalog.drop_routine(spark, "trial_count")
        catalog.drop_view(spark, "trial_view")
    assert not spark.catalog.tableExists(
        "trial_view"
    ) and not spark.catalog.functionExists("trial_count")
