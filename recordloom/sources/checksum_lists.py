"""Reading, writing and verifying SHA256SUMS files in the format used by common checksum tools.

Each line is a digest, two spaces and a path. If the path contains a backslash, line feed or carriage return, these
are escaped and the line starts with a backslash. A checksum list is a single file regardless of its length. Its
lines are sorted and formatted in parallel, so the task that writes it only concatenates the parts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from recordloom.functions.rules import first_matching_label
from recordloom.functions.text import replace
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.scans import with_row_number
from recordloom.sources import file_trees

CHECKSUM_FILE_NAME = "SHA256SUMS"
LINES_PER_PART = 1000

_CHECKSUM_LINE_PATTERN = r"(?s)\A\\?([0-9a-fA-F]{64}) [ *](.*)\z"
_VALID_ESCAPES_PATTERN = r"(?s)\A(?:[^\\]++|\\[\\nr])*+\z"


def write_checksum_files(files_df: DataFrame, root: str) -> None:
    """Write one checksum file per ``folder`` under a new root, listing each ``path`` and ``sha256`` in byte order.

    ``folder`` is an array of path segments, and is empty for the root itself.
    """
    path = col("path")
    escaped_path = replace(path, ("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"))
    line = concat(
        when(escaped_path != path, "\\").otherwise(""),
        "sha256",
        lit("  "),
        escaped_path,
        lit("\n"),
    )
    numbered_df = with_row_number(files_df, ["folder"], ["path", "sha256"], "line_no")
    sorted_lines = sort_array(collect_list(struct("line_no", line.alias("line"))))[
        "line"
    ]
    part_number = ceil(col("line_no") / LINES_PER_PART).alias("part")
    parts_df = numbered_df.groupBy("folder", part_number).agg(
        array_join(sorted_lines, "").alias("content")
    )
    path_segments = array_append("folder", CHECKSUM_FILE_NAME).alias("names")
    file_trees.write_tree(
        materialize(parts_df.select(path_segments, "part", "content")), root
    )


def read_checksum_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse checksum files under ``root`` into ``folder``, ``line_no``, ``line_text``, ``path`` and ``listed_sha256``.

    Accepts upper- or lowercase hex, a ``*`` before the path and CRLF. A malformed line has a null path and digest.
    """
    lines_df = file_trees.read_lines(
        file_trees.list_tree(spark, root, CHECKSUM_FILE_NAME), root
    )
    numbered_df = materialize(
        lines_df.withColumn("folder", F.slice("names", 1, size("names") - 1)).drop(
            "names"
        )
    )

    line_text = regexp_replace("line", r"\r\z", "")
    raw_path = regexp_extract(line_text, _CHECKSUM_LINE_PATTERN, 2)
    is_escaped = line_text.startswith("\\")
    unescaped_chunks = transform(
        split(raw_path, r"\\\\"),
        lambda chunk: replace(chunk, ("\\n", "\n"), ("\\r", "\r")),
    )
    path = when(is_escaped, array_join(unescaped_chunks, "\\")).otherwise(raw_path)
    is_valid = line_text.rlike(_CHECKSUM_LINE_PATTERN) & (
        ~is_escaped | raw_path.rlike(_VALID_ESCAPES_PATTERN)
    )
    return numbered_df.select(
        "folder",
        "line_no",
        line_text.alias("line_text"),
        when(is_valid, path).alias("path"),
        when(
            is_valid, unhex(regexp_extract(line_text, _CHECKSUM_LINE_PATTERN, 1))
        ).alias("listed_sha256"),
    )


def verify_checksums(lines: DataFrame, files_df: DataFrame) -> DataFrame:
    """Check each line against the files in its folder and add a ``verdict``: malformed, missing, ok or mismatch."""
    verdict = first_matching_label(
        {
            "malformed": col("path").isNull(),
            "missing": col("sha256").isNull(),
            "ok": unhex("sha256") == col("listed_sha256"),
            "mismatch": lit(True),
        }
    )
    joined_df = lookup(
        lines, files_df.select("folder", "path", "sha256"), ["folder", "path"]
    )
    return joined_df.select(
        *lines.drop("listed_sha256").columns, verdict.alias("verdict")
    )
