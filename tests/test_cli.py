"""Tests for the command-line interface."""

from decimal import Decimal

from recordloom import cli
from recordloom.jobs import discover_jobs
from tests.support.tables import at, records


def test_job_accepts_options_and_writes_result(spark, sample_dir, output_dir):
    cli.main(["gross_prices", sample_dir, "--rate", "0.5", "--result-dir", output_dir])
    lines = records(spark.read.parquet(output_dir))
    assert lines and all(
        line.gross_unit == line.net_unit * Decimal("1.5") for line in lines
    )


def test_prints_result_by_default(sample_dir, capsys):
    cli.main(["count_rows", sample_dir])
    assert "row_count" in capsys.readouterr().out


def test_parses_options_by_type_and_reads_keys_from_files(tmp_path):
    # Dummy key, used only in this test.
    (tmp_path / "key").write_bytes(b"\0key")
    parse_args = cli.build_parser().parse_args
    assert (
        parse_args(["verify_records", "in", "--key", str(tmp_path / "key")]).key
        == b"\0key"
    )
    assert parse_args(["replay_events", "in", "--as-of", "2025-03-02"]).as_of == at(
        days=1
    )
    assert parse_args(["truncation_collisions", "in", "--widths", "8", "9"]).widths == [
        8,
        9,
    ]
    assert parse_args(["route_by_prefix", "in", "--routes", '{"/a/": "b"}']).routes == {
        "/a/": "b"
    }


def test_help_lists_all_jobs():
    assert set(discover_jobs()) <= set(cli.build_parser().format_help().split())
