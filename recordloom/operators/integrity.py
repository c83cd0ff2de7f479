"""Content integrity: manifest verification, exact deduplication, drift detection and hash collision analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expm1,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    unhex,
    when,
)

from recordloom.functions import digests
from recordloom.functions.rules import as_map, first_matching_label
from recordloom.functions.text import canonicalize_text
from recordloom.operators.relational import sum_or_zero
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize

SKETCH_LOG_SIZE = 14
MAX_COLLISION_RISK = 1e-6


def fingerprint(df: DataFrame, content_col: str) -> DataFrame:
    """Replace ``content_col`` with its ``size_bytes`` and ``sha256``."""
    columns = {
        "size_bytes": octet_length(content_col).cast("bigint"),
        "sha256": digests.sha256_hex(col(content_col)),
    }
    return df.withColumns(columns).drop(content_col)


def table_checksum(df: DataFrame) -> str:
    """Return a checksum of all rows that is independent of row order and file layout."""
    prefix = digests.leading_64_bits(
        digests.record_digest([col(name).cast("string") for name in df.columns])
    )
    count, total = df.agg(
        F.count("*"), sum_or_zero(prefix.cast("decimal(20,0)"))
    ).first()
    return f"{count}:{total}"


def verify_manifest(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare expected and actual ``sha256`` digests. An expected digest that is not 32 bytes of hex never matches."""
    manifest = expected.select(
        *keys, col("sha256").alias("expected_sha256"), lit(True).alias("_is_listed")
    )
    joined = manifest.join(
        actual.select(*keys, col("sha256").alias("actual_sha256")), [*keys], "full"
    )
    expected_digest = digests.parse_digest(col("expected_sha256"))
    verdict = first_matching_label(
        {
            "unexpected": col("_is_listed").isNull(),
            "missing": col("actual_sha256").isNull(),
            "malformed": expected_digest.isNull(),
            "ok": expected_digest == unhex("actual_sha256"),
            "mismatch": lit(True),
        }
    )
    return joined.select(
        *keys, verdict.alias("verdict"), "expected_sha256", "actual_sha256"
    )


def verify_digest(content: Column, declared_digest: Column) -> Column:
    """Check content against its declared digest, returning ok, mismatch, malformed or undeclared."""
    return first_matching_label(
        {
            "undeclared": declared_digest.isNull(),
            "malformed": digests.parse_digest(declared_digest).isNull(),
            "ok": digests.parse_digest(declared_digest)
            == unhex(digests.sha256_hex(content)),
            "mismatch": lit(True),
        }
    )


def detect_drift(
    old: DataFrame, new: DataFrame, keys: Sequence[str], content_col: str
) -> DataFrame:
    """Return the keys present in both snapshots whose canonical text differs. Only keys and checksums are shuffled."""
    checksum = digests.sha256_hex(canonicalize_text(col(content_col)))
    before = old.select(*keys, checksum.alias("old_checksum"))
    after = new.select(*keys, checksum.alias("new_checksum"))
    return before.join(after, [*keys]).filter(
        ~col("old_checksum").eqNullSafe(col("new_checksum"))
    )


def dedupe_content(df: DataFrame, key: str, content_col: str) -> DataFrame:
    """Deduplicate by content, returning the lowest ``key``, ``copies``, size and digest. Nulls are never merged.

    Digests only identify candidate duplicates, which are then compared byte for byte. If the set of duplicate
    digests is small enough to broadcast, only the candidates' content is shuffled.
    """
    hash_cols = ["size_bytes", "sha256"]
    aggregates = F.min(key).alias(key), F.count("*").alias("copies")
    hashed = fingerprint(
        df.select(key, content_col, col(content_col).alias("_content")), content_col
    )
    null_discriminator = when(col("size_bytes").isNull(), col(key)).alias("_apart")
    by_digest = materialize(
        hashed.groupBy(*hash_cols, null_discriminator).agg(*aggregates).drop("_apart")
    )

    candidates = lookup(
        hashed,
        by_digest.filter(col("copies") > 1).select(*hash_cols),
        hash_cols,
        "semi",
    )
    by_content = (
        candidates.groupBy(*hash_cols, "_content").agg(*aggregates).drop("_content")
    )
    return (
        by_digest.filter(col("copies") == 1)
        .unionByName(by_content)
        .select(key, "copies", *hash_cols)
    )


def truncation_collisions(
    df: DataFrame, content_col: str, widths: Sequence[int]
) -> DataFrame:
    """Count collisions between distinct values when their digests are truncated to each bit width in ``widths``.

    Keys that collide at any width share the shortest prefix, so one shuffle on that prefix covers all widths.
    """
    if not widths or not all(1 <= width <= 64 for width in widths):
        raise ValueError("short keys have 1 to 64 bits")
    prefix = digests.leading_64_bits(digests.sha256_hex(col(content_col)))
    prefixes = df.select(content_col).dropna().distinct().select(prefix.alias("prefix"))
    bucketed = prefixes.withColumn(
        "bucket", shiftrightunsigned("prefix", 64 - min(widths))
    ).repartition("bucket")
    keys = as_map({width: shiftrightunsigned("prefix", 64 - width) for width in widths})
    by_key = bucketed.select("bucket", explode(keys).alias("key_bits", "key")).groupBy(
        "bucket", "key_bits", "key"
    )

    def summarize_width(width: int) -> Column:
        group_size = when(col("key_bits") == width, col("count"))
        return struct(
            lit(width).alias("key_bits"),
            sum_or_zero(group_size).alias("content_count"),
            F.count(group_size).alias("used_keys"),
            count_if(group_size > 1).alias("shared_keys"),
            sum_or_zero(shiftright(group_size * (group_size - 1), 1)).alias(
                "colliding_pairs"
            ),
        )

    summaries = (
        by_key.count()
        .agg(array(*map(summarize_width, widths)).alias("widths"))
        .select(inline("widths"))
    )
    return summaries.withColumn(
        "expected_pairs", _pair_count(col("content_count")) / F.pow(2.0, "key_bits")
    )


def collision_risk(df: DataFrame, day_col: str, content_col: str) -> DataFrame:
    """Compute the cumulative row count, distinct estimate, 32-bit collision risk and required key width per day.

    One HLL sketch is built per day, so the running union processes one row per day regardless of table size.
    """
    daily = df.groupBy(day_col).agg(
        F.count("*").alias("rows"),
        hll_sketch_agg(content_col, SKETCH_LOG_SIZE).alias("keys"),
    )
    running_window = Window.orderBy(day_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = daily.select(
        day_col,
        F.sum("rows").over(running_window).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("keys").over(running_window)).alias(
            "distinct_estimate"
        ),
    )
    pairs = _pair_count(col("distinct_estimate"))
    safe_widths = F.filter(
        sequence(lit(1), lit(digests.DIGEST_BITS)),
        lambda bits: pairs / F.pow(2.0, bits) <= MAX_COLLISION_RISK,
    )
    return cumulative.withColumns(
        {"risk_32_bits": 0.0 - expm1(-pairs / 2.0**32), "bits_needed": safe_widths[0]}
    )


def hamming_distance_distribution(
    pairs: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return the count and share of digest pairs at each Hamming distance."""
    distance = digests.hamming_distance(col(left_col), col(right_col))
    counts = pairs.groupBy(distance.alias("distance")).agg(
        F.count("*").alias("pair_count")
    )
    histogram = collect_list(
        struct("distance", "pair_count")
    )  # Bounded: at most 257 distances (0 to 256).
    summary = counts.agg(histogram.alias("counts"), F.sum("pair_count").alias("total"))
    shares = summary.select(inline("counts"), "total").withColumn(
        "pair_share", col("pair_count") / col("total")
    )
    return shares.drop("total")


def _pair_count(count: Column) -> Column:
    return count.cast("double") * (count - 1) / 2 + 0.0
