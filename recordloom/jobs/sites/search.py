"""Jobs that build, refresh and query the sites' full-text indexes."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from recordloom.functions.digests import sha256_hex
from recordloom.operators import search
from recordloom.operators.integrity import table_checksum
from recordloom.operators.maintenance import capture_row_changes
from recordloom.operators.pages import split_sections
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.session import temporary_settings
from recordloom.sources.outputs import Output
from recordloom.sources.sites import read_pages
from recordloom.sources.tables import read_table

INDEX_TTL = timedelta(hours=24)
SEARCH_QUERIES = ("cache", "retry index")

_PAGE_KEY = ["site", "file_path"]


def build_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Build an inverted index of section titles and bodies, write it to ``index``, and return it.

    An existing index in ``output_dir`` is reused if it covers the same pages and is younger than ``INDEX_TTL``. Each
    index file is sorted by term, so a lookup reads only the few Parquet pages that can contain the term.
    """
    now = now or datetime.now(timezone.utc)
    pages_df = read_pages(spark, data_dir).select("file_id", "body")
    output = Output(spark, output_dir)
    label = f"index of {table_checksum(pages_df)}"
    existing_commit = output.find(label)
    if (
        existing_commit
        and now - datetime.fromisoformat(existing_commit.notes["built_at"]) < INDEX_TTL
    ):
        return output.read_commits("index", [existing_commit])
    with temporary_settings(spark, search.INDEXING_SETTINGS), output.commit(
        label
    ) as txn:
        txn.note(built_at=now.isoformat())
        postings_df = search.build_section_postings(
            split_sections(pages_df), ["file_id", "section_no"]
        )
        return txn.write("index", postings_df.sortWithinPartitions("term"))


def refresh_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old: int = 1,
    new: int = 2,
) -> DataFrame:
    """Incrementally update the page index from snapshot ``old`` to ``new``, and return the term changes per site.

    The old snapshot is indexed first unless ``output_dir`` already has an index of exactly its pages. In the new
    snapshot, only pages that were added or whose content hash changed are indexed.
    """
    pages_df = read_pages(spark, data_dir).withColumn("sha256", sha256_hex(col("body")))
    output = Output(spark, output_dir)

    def get_snapshot(snapshot_no: int) -> DataFrame:
        return pages_df.filter(col("snapshot_no") == snapshot_no)

    def read_committed(table: str, snapshot_no: int) -> DataFrame:
        return output.read_commits(table, [output.find(f"snapshot {snapshot_no}")])

    old_hashes_df = get_snapshot(old).select(*_PAGE_KEY, "sha256")
    if not output.find(f"snapshot {old}") or table_checksum(
        read_committed("pages", old)
    ) != table_checksum(old_hashes_df):
        postings_df = search.page_postings(get_snapshot(old), _PAGE_KEY)
        with temporary_settings(spark, search.INDEXING_SETTINGS):
            output.publish(
                {"pages": old_hashes_df, "index": postings_df}, f"snapshot {old}"
            )
    with temporary_settings(spark, search.INDEXING_SETTINGS), output.commit(
        f"snapshot {new}"
    ) as txn:
        new_hashes_df = txn.write(
            "pages", get_snapshot(new).select(*_PAGE_KEY, "sha256")
        )
        changed_keys_df = materialize(
            capture_row_changes(
                read_committed("pages", old), new_hashes_df, _PAGE_KEY
            ).select(*_PAGE_KEY)
        )
        unchanged_postings_df = lookup(
            read_committed("index", old), changed_keys_df, _PAGE_KEY, "anti"
        )
        new_postings_df = search.page_postings(
            lookup(get_snapshot(new), changed_keys_df, _PAGE_KEY, "semi"), _PAGE_KEY
        )
        txn.write("index", unchanged_postings_df.unionByName(new_postings_df))
    return search.diff_term_stats(
        read_committed("index", old), read_committed("index", new), "site"
    )


def search_documents(
    spark: SparkSession,
    data_dir: str,
    queries: Sequence[str] = SEARCH_QUERIES,
    snapshot_no: int = 2,
    hits: int = 10,
) -> DataFrame:
    """Return the top-ranked sections per site and query without using an index, weighting heading terms 3x."""
    pages_df = read_pages(spark, data_dir).filter(col("snapshot_no") == snapshot_no)
    sections_df = split_sections(
        pages_df.filter(search.may_contain_terms(col("body"), queries)).select(
            "site", "file_id", "body"
        )
    )
    candidates_df = sections_df.filter(
        search.may_contain_terms(concat_ws("\n", "title", "section_text"), queries)
    )
    postings_df = search.explode_term_occurrences(
        candidates_df, ["site", "file_id", "section_no"]
    )
    return search.rank_top_sections(postings_df, "site", queries, hits)


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    queries: Sequence[str] = SEARCH_QUERIES,
    snapshot_no: int = 2,
    hits: int = 10,
) -> DataFrame:
    """Search like ``search_documents`` using the index in ``output_dir``, building it first if missing or stale."""
    files_df = read_table(spark, data_dir, "site_files").filter(
        col("snapshot_no") == snapshot_no
    )
    postings_df = build_search_index(spark, data_dir, output_dir).join(
        files_df.select("file_id", "site"), "file_id"
    )
    return search.rank_top_sections(postings_df, "site", queries, hits)
