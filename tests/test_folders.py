"""Tests that entry points accepting an arbitrary folder preserve file paths exactly."""

import hashlib
from pathlib import Path
from unittest import mock

import pytest

from recordloom.jobs.integrity import files
from recordloom.jobs.sites import content
from recordloom.sources import checksum_lists, file_trees
from recordloom.sources.outputs import Output
from tests.support.tables import collect_tuples

FILE_CONTENTS = {
    "README.md": "[s](s.sql)",
    "blog/01/a.md": "$x$",
    "blog/1/a.md": "[s](s.sql)",
    "a\\b\n.txt": "",
    ".z": "z",
}


@pytest.fixture
def root(tmp_path):
    for path, text in FILE_CONTENTS.items():
        (tmp_path / "root" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "root" / path).write_text(text)
    return str(tmp_path / "root")


def digest(path):
    return hashlib.sha256(FILE_CONTENTS[path].encode()).hexdigest()


def test_manifest_distinguishes_similar_folder_names(spark, root, output_dir):
    manifest = files.manifest_of_folder(spark, root, output_dir, "*.md").select(
        "path", "sha256"
    )
    assert dict(collect_tuples(manifest)) == {
        path: digest(path) for path in FILE_CONTENTS if path.endswith(".md")
    }
    Path(root, "blog/01/a.md").write_text("changed")
    report = files.verify_folder(spark, root, output_dir)
    assert collect_tuples(report.select("path", "verdict")) == [
        ("blog/01/a.md", "mismatch")
    ]


def test_publish_folder_preserves_relative_paths(spark, root, output_dir):
    content.publish_folder(spark, root, output_dir, "https://code.example")
    site_dir = Path(Output(spark, output_dir).path("site"))
    assert {
        str(file.relative_to(site_dir)): file.read_text()
        for file in site_dir.rglob("*.md")
    } == {
        "README.md": "[s](https://code.example/s.sql)",
        "blog/01/a.md": "MATH0TOKEN",
        "blog/1/a.md": "[s](https://code.example/blog/1/s.sql)",
    }


def test_glob_with_slash_matches_full_path(spark, root):
    assert collect_tuples(
        content.read_folder(spark, root, "blog/0?/*").select("path", "body")
    ) == [("blog/01/a.md", "$x$")]


@pytest.mark.parametrize("lines_per_part", [5, 2])
def test_checksum_list_is_sorted_escaped_and_passes_verification(
    spark, root, output_dir, lines_per_part
):
    with mock.patch.object(checksum_lists, "LINES_PER_PART", lines_per_part):
        files.write_checksum_list(spark, root, output_dir)
    expected_lines = [f"{digest(path)}  {path}\n" for path in sorted(FILE_CONTENTS)]
    expected_lines[2] = "\\" + digest("a\\b\n.txt") + "  a\\\\b\\n.txt\n"
    assert {file.name: file.read_text() for file in Path(output_dir).iterdir()} == {
        "SHA256SUMS": "".join(expected_lines)
    }
    report = files.check_checksum_list(spark, root, output_dir).select(
        "line_no", "path", "verdict"
    )
    assert sorted(collect_tuples(report)) == [
        (line_no, path, "ok") for line_no, path in enumerate(sorted(FILE_CONTENTS), 1)
    ]


def test_reads_checksum_lists_from_other_tools(spark, root, tmp_path):
    verdict_by_line = {
        f"{digest('.z').upper()} *.z\r": "ok",
        f"{digest('README.md')}  ./README.md": "ok",
        f"{digest('.z')}  README.md": "mismatch",
        f"{digest('.z')}  gone": "missing",
        f"{digest('.z')[1:]}  .z": "malformed",
        f"\\{digest('.z')}  bad\\escape": "malformed",
    }
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "SHA256SUMS").write_bytes("\n".join(verdict_by_line).encode())
    report = files.check_checksum_list(spark, root, str(tmp_path / "lists")).select(
        "line_no", "verdict"
    )
    assert sorted(collect_tuples(report)) == list(
        enumerate(verdict_by_line.values(), 1)
    )


def test_missing_checksum_list_raises(spark, root):
    with pytest.raises(FileNotFoundError):
        files.check_checksum_list(spark, root, root)


def test_list_tree_finds_all_files_in_large_flat_folder(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"d{i}").mkdir()
        for path in (f"d{i}/inner", f"f{i}"):
            (tmp_path / path).touch()
    with mock.patch.object(file_trees, "_BATCH_BYTES", 10_000):
        assert file_trees.list_tree(spark, str(tmp_path)).distinct().count() == 600
