"""Integrity checks for the documentation sites' files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    size,
)

from recordloom.functions import digests
from recordloom.operators import integrity
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.sources import checksum_lists, file_trees, folders, sites
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table

_FILE_KEY = ["site", "file_path"]


def file_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored site files to a directory tree and publish its manifest."""
    root = sites.export_sites(read_table(spark, data_dir, "site_files"))
    return sites.with_site_columns(manifest_of_folder(spark, root, output_dir))


def manifest_of_folder(
    spark: SparkSession, root: str, output_dir: str | None = None, pattern: str = "*"
) -> DataFrame:
    """Publish a ``manifest`` with the exact path, size and SHA-256 digest of every file under ``root``.

    Only files matching the glob ``pattern`` are listed. The pattern is saved and reused during verification.
    """
    manifest = _read_file_digests(spark, root, pattern).withColumn(
        "algorithm", lit(digests.ALGORITHM)
    )
    with Output(spark, output_dir).commit() as txn:
        txn.note(pattern=pattern)
        return txn.write("manifest", manifest).drop("algorithm")


def verify_folder(
    spark: SparkSession, root: str, manifest_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify the files under ``root`` against the manifest that ``manifest_of_folder`` published in ``manifest_dir``.

    Publishes and returns a ``report`` of changed, missing and unexpected files.
    """
    manifest_output = Output(spark, manifest_dir)
    actual_files = _read_file_digests(
        spark, root, manifest_output.latest_note("pattern") or "*"
    )
    results = integrity.verify_manifest(
        manifest_output.read("manifest"), actual_files, ["path"]
    )
    return Output(spark, output_dir).publish(
        {"report": results.filter(col("verdict") != "ok")}
    )["report"]


def exchange_checksum_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_snapshot: int = 1,
    target_snapshot: int = 2,
) -> DataFrame:
    """Publish a SHA256SUMS file per site for the base snapshot and verify the target snapshot against each entry.

    The ``lists`` directory and a ``report`` of failed entries are published in one commit.
    """
    site_files = read_table(spark, data_dir, "site_files").filter(
        col("snapshot_no").isin(base_snapshot, target_snapshot)
    )
    file_digests = sites.with_site_columns(
        _read_file_digests(spark, sites.export_sites(site_files))
    )
    files = materialize(
        file_digests.withColumns({"folder": array("site"), "path": col("file_path")})
    )
    with Output(spark, output_dir).commit() as txn:
        checksum_lists.write_checksum_files(
            _filter_snapshot(files, base_snapshot), txn.path("lists")
        )
        entries = checksum_lists.read_checksum_files(spark, txn.path("lists"))
        checked = checksum_lists.verify_checksums(
            entries, _filter_snapshot(files, target_snapshot)
        )
        by_site = checked.withColumn("folder", col("folder")[0])
        results = materialize(
            by_site.withColumnsRenamed({"folder": "site", "path": "file_path"})
        )
        txn.write("report", results.filter(col("verdict") != "ok"))
    return results


def write_checksum_list(
    spark: SparkSession, root: str, list_dir: str, pattern: str = "*"
) -> DataFrame:
    """Write SHA256SUMS to the new directory ``list_dir`` for files under ``root`` that match the glob ``pattern``."""
    files = materialize(
        _read_file_digests(spark, root, pattern).withColumn(
            "folder", array().cast("array<string>")
        )
    )
    checksum_lists.write_checksum_files(files, list_dir)
    if files.isEmpty():
        folders.create_text(
            spark, f"{list_dir}/{checksum_lists.CHECKSUM_FILE_NAME}", ""
        )
    return files.select("path", "sha256")


def check_checksum_list(spark: SparkSession, root: str, list_dir: str) -> DataFrame:
    """Verify ``root`` against SHA256SUMS in ``list_dir``, marking each entry ok, mismatched, missing or malformed."""
    if checksum_lists.CHECKSUM_FILE_NAME not in folders.list_names(spark, list_dir):
        raise FileNotFoundError(
            f"{list_dir} holds no {checksum_lists.CHECKSUM_FILE_NAME}"
        )
    entries = checksum_lists.read_checksum_files(spark, list_dir).filter(
        size("folder") == 0
    )
    normalized_entries = entries.withColumn(
        "path", regexp_replace("path", r"\A\./", "")
    )
    files = _read_file_digests(spark, root).withColumn(
        "folder", array().cast("array<string>")
    )
    return checksum_lists.verify_checksums(normalized_entries, files).drop("folder")


def verify_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_snapshot: int = 1,
    target_snapshot: int = 2,
) -> DataFrame:
    """Verify the target snapshot against the trusted base's ``manifest`` and publish a ``report`` of all failures."""
    files = integrity.fingerprint(read_table(spark, data_dir, "site_files"), "body")
    with Output(spark, output_dir).commit() as txn:
        manifest = txn.write(
            "manifest",
            _filter_snapshot(files, base_snapshot).select(
                *_FILE_KEY, "size_bytes", "sha256"
            ),
        )
        results = materialize(
            integrity.verify_manifest(
                manifest, _filter_snapshot(files, target_snapshot), _FILE_KEY
            )
        )
        txn.write("report", results.filter(col("verdict") != "ok"))
    return results


def detect_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old: int = 1,
    new: int = 2,
) -> DataFrame:
    """Find files with substantive text changes between two snapshots and publish ``sites_to_refresh``."""
    files = read_table(spark, data_dir, "site_files")
    changed = integrity.detect_drift(
        _filter_snapshot(files, old), _filter_snapshot(files, new), _FILE_KEY, "body"
    )
    with Output(spark, output_dir).commit() as txn:
        drift = txn.write("drift", changed)
        txn.write(
            "sites_to_refresh",
            drift.groupBy("site").agg(count("*").alias("changed_files")),
        )
    return drift


def content_address(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domain: str = "file.v1",
) -> DataFrame:
    """Load all snapshots into a deduplicated, content-addressed store and return each file's address.

    Each run appends only new content to ``contents``, tagged with the first snapshot it appears in, and republishes
    the full ``paths`` mapping.
    """
    files = read_table(spark, data_dir, "site_files").withColumns(
        {
            "address": digests.content_address(col("body"), domain),
            "size_bytes": octet_length("body").cast("bigint"),
        }
    )
    store = Output(spark, output_dir)
    new_files = files
    if store.holding("contents"):
        new_files = lookup(
            files, store.read_all("contents").select("address"), "address", "anti"
        )
    first_snapshot = F.min("snapshot_no").alias("first_snapshot_no")
    contents = new_files.groupBy("address", "body").agg(first_snapshot)
    paths = store.publish({"contents": contents, "paths": files.drop("body")})["paths"]
    joined = lookup(paths, store.read_all("contents").drop("body"), "address")
    return joined.select("file_id", "address", "size_bytes", "first_snapshot_no")


def digest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the avalanche effect: how many digest bits change when one bit of a file is flipped."""
    body = col("body")
    pairs = read_table(spark, data_dir, "site_files").filter(body != "")
    flipped_digest = digests.sha256_hex(digests.with_first_bit_flipped(body))
    pairs = pairs.select(
        digests.sha256_hex(body).alias("original"), flipped_digest.alias("flipped")
    )
    return integrity.hamming_distance_distribution(pairs, "original", "flipped")


def _read_file_digests(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    files = file_trees.digest_files(file_trees.list_tree(spark, root, pattern), root)
    return files.select(file_trees.relative_path(), "*")


def _filter_snapshot(files: DataFrame, snapshot_no: int) -> DataFrame:
    return files.filter(col("snapshot_no") == snapshot_no)
