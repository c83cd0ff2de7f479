"""Link extraction, rewriting and analysis for documentation sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from recordloom.functions import markdown
from recordloom.functions.arrays import fill_forward
from recordloom.functions.rules import let
from recordloom.functions.text import BYTE_ORDER_MARK, interleave, null_if_empty, trim
from recordloom.functions.urls import percent_decode, percent_encode_path, resolve_path
from recordloom.plans.graphs import with_depths
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize

SITE_VERSION_KEY = ["site", "snapshot_no"]
HOME_PAGE = "docs/home.md"
MENU_NAME = "_sidebar.md"
START_PAGES = (HOME_PAGE, f"docs/{MENU_NAME}")

_URL_SCHEME_PATTERN = r"\A[A-Za-z]+:"
_MENU_CHAPTER_PATTERN = r"(?s)\A- \*\*(.+)\*\*\z"
_MENU_ENTRY_PATTERN = r"\A- \[[^\]]*\]\(<?([^)]+?)>?\)\z"


def numbered_links(pages: DataFrame) -> DataFrame:
    """Explode page bodies into one row per inline link, with a 1-based ``link_no``, target and path."""
    links = pages.select(
        "*",
        posexplode(markdown.extract_link_targets(col("body"))).alias(
            "link_no", "link_target"
        ),
    )
    cleaned = links.drop("body").withColumns(
        {
            "link_no": col("link_no") + 1,
            "link_target": markdown.clean_target(col("link_target")),
        }
    )
    return cleaned.withColumn("link_path", markdown.target_path(col("link_target")))


def extract_links(pages: DataFrame) -> DataFrame:
    """Return every inline link with its ``fragment`` and ``link_class``."""
    target = col("link_target")
    return numbered_links(pages).withColumns(
        {
            "fragment": markdown.target_fragment(target),
            "link_class": markdown.link_class(target),
        }
    )


def rewrite_source_links(
    pages: DataFrame, base_url: str, skip_code: bool = False
) -> DataFrame:
    """Add ``page_text``, with source file links rewritten to point under ``base_url``, and a ``rewritten`` count.

    Links inside code are also rewritten unless ``skip_code`` is set.
    """

    def unmask_if_needed(text: Column) -> Column:
        return markdown.unmask(text) if skip_code else text

    def build_source_link(target: Column) -> Column:
        path = let(
            percent_decode(markdown.target_path(target)),
            lambda link: resolve_path(col("file_path"), link),
        )
        fragment = coalesce(concat(lit("#"), markdown.target_fragment(target)), lit(""))
        link = concat(
            lit(f"]({base_url.rstrip('/')}/"),
            percent_encode_path(path),
            fragment,
            lit(")"),
        )
        return when(markdown.link_class(target) == "source", link)

    def with_replacement(match: Column) -> Column:
        target = markdown.clean_target(
            unmask_if_needed(regexp_extract(match, markdown.LINK, 1))
        )
        return struct(match.alias("old"), let(target, build_source_link).alias("new"))

    with_text = pages.withColumn(
        "_text", markdown.mask_code(col("body")) if skip_code else col("body")
    )
    matches = regexp_extract_all("_text", lit(markdown.LINK), 0)
    with_links = with_text.withColumn("_links", transform(matches, with_replacement))
    links = transform("_links", lambda link: coalesce(link["new"], link["old"]))
    output_cols = {
        "page_text": unmask_if_needed(interleave(split("_text", markdown.LINK), links)),
        "rewritten": size(array_compact(col("_links.new"))),
    }
    return with_links.withColumns(output_cols).drop("_text", "_links")


def broken_links(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return internal links that cannot be decoded or match no file in their site, with or without ``.md``."""
    path = col("file_path")
    resolved = col("resolved_path")
    path_variants = array_distinct(
        array(path, regexp_replace(path, rf"\Q{markdown.PAGE_SUFFIX}\E\z", ""))
    )
    valid_paths = files.select(
        *SITE_VERSION_KEY, explode(path_variants).alias("resolved_path")
    )
    links = _resolve_internal_links(pages).withColumn(
        "resolved_path", when(resolved == "", HOME_PAGE).otherwise(resolved)
    )
    return lookup(links, valid_paths, [*SITE_VERSION_KEY, "resolved_path"], "anti")


def compute_click_depths(pages: DataFrame) -> DataFrame:
    """Compute each page's ``depth``: the minimum number of clicks from a start page, or null if unreachable."""
    destinations = pages.select(
        *SITE_VERSION_KEY,
        col("file_path").alias("resolved_path"),
        col("file_id").alias("to"),
    )
    edges = lookup(
        _resolve_internal_links(pages),
        destinations,
        [*SITE_VERSION_KEY, "resolved_path"],
    )
    # collect_set is safe here because a page's link count is bounded by its text length.
    adjacency = edges.groupBy("file_id").agg(collect_set("to").alias("targets"))
    is_start = greatest(*(col("file_path").endswith(page) for page in START_PAGES))
    nodes = pages.select(
        "file_id", *SITE_VERSION_KEY, "file_path", is_start.alias("is_start")
    )
    graph = materialize(nodes.join(adjacency, "file_id", "left"))
    return with_depths(graph, SITE_VERSION_KEY, "file_id", "targets", "is_start")


def parse_menu_entries(menus: DataFrame) -> DataFrame:
    """Parse menus into entries with their chapter and previous/next links. Each menu is one row, so no shuffle occurs."""
    lines = transform(
        split("body", "\n"), lambda line: trim(line, f" \t\r{BYTE_ORDER_MARK}")
    )
    return menus.select("file_id", inline(let(let(lines, _entries), _with_neighbours)))


def _entries(lines: Column) -> Column:
    def parse_entry(line: Column, chapter: Column) -> Column:
        return struct(
            regexp_extract(line, _MENU_ENTRY_PATTERN, 1).alias("target"),
            chapter.alias("chapter"),
        )

    def is_page_link(entry: Column) -> Column:
        target = entry["target"]
        return (
            (target != "")
            & ~target.startswith("#")
            & ~target.rlike(markdown.EXTERNAL_TARGET)
        )

    chapter_headings = transform(
        lines,
        lambda line: null_if_empty(regexp_extract(line, _MENU_CHAPTER_PATTERN, 1)),
    )
    return F.filter(
        zip_with(lines, fill_forward(chapter_headings), parse_entry), is_page_link
    )


def _with_neighbours(entries: Column) -> Column:
    def add_prev_next(entry: Column, index: Column) -> Column:
        prev_entry = get(entries, index - 1)
        next_entry = get(entries, index + 1)
        return struct(
            (index + 1).alias("entry_no"),
            entry["target"].alias("link_target"),
            entry["chapter"].alias("chapter"),
            prev_entry["target"].alias("prev_target"),
            prev_entry["chapter"].alias("prev_chapter"),
            next_entry["target"].alias("next_target"),
            next_entry["chapter"].alias("next_chapter"),
        )

    return transform(entries, add_prev_next)


def _resolve_internal_links(pages: DataFrame) -> DataFrame:
    """Return internal links with their ``resolved_path``, which is null if the path cannot be decoded."""
    path = col("link_path")
    internal = numbered_links(pages).filter(
        (path != "") & ~path.rlike(_URL_SCHEME_PATTERN)
    )
    decoded = internal.withColumn("resolved_path", percent_decode(path))
    return decoded.withColumn(
        "resolved_path", resolve_path(col("file_path"), col("resolved_path"))
    )
