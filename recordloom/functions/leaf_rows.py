"""Merge JSON documents (RFC 7396) and flatten them into one row per leaf, using native Spark expressions.

Each layer is exploded into one row per path. Sorting by path puts each value directly before its descendants, so
cumulative windows can detect which values a later layer has replaced or deleted. Only the documents are shuffled.
A row falls back to a Python UDF only if one of its documents cannot be represented exactly as a variant or is nested
deeper than ``MAX_NATIVE_DEPTH``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    inline_outer,
    lit,
    octet_length,
    posexplode,
    replace,
)

from recordloom.functions.merge_patch import merged_leaves
from recordloom.functions.strict_json import parse_within_limits
from recordloom.session import shuffle_partition_count

MAX_NATIVE_DEPTH = 8

# Safely below Spark's parser limits: 1,000 nesting levels, 50,000-character keys and 20-million-character strings.
_MAX_ARRAYS = 900
_MAX_KEY_LENGTH = 20_000
_MAX_BYTES = 2**24
# A variant losslessly stores decimals of up to 38 digits and strings without unpaired surrogates.
_EXACT_NUMBER = r"[0-9.]{1,38}+(?![0-9.eE])"
_EXACT_STRING = (
    r'"(?:[^"\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]|\\(?!u[dD][89a-fA-F]).)*+"'
)
_FLAT_TOKEN = rf'{_EXACT_STRING}|[^"{{}}0-9.]++|{_EXACT_NUMBER}'
_NATIVE_JSON_PATTERN = reduce(
    lambda inner, _: rf"(?:{_FLAT_TOKEN}|\{{{inner}\}})*+",
    range(MAX_NATIVE_DEPTH),
    f"(?:{_FLAT_TOKEN})*+",
)
_SHORT_KEYS_PATTERN = rf'(?:[^"]++|"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH}}}+"|"(?:[^"\\]++|\\.)*+"(?!\s*+:))*+'

_CHILD_PATH_EXPR = "concat(path, replace(replace(key, '~', '~0'), '/', '~1'), '/')"
_TYPED_LEAF_EXPRS = [
    "if(depth > 0, left(path, length(path) - 1), NULL) AS pointer",
    "CASE WHEN depth = 0 THEN NULL WHEN is_object THEN '{}' ELSE to_json(value) END AS json_value",
    """decode(left(json_value, 1), NULL, NULL, '"', 'string', 't', 'boolean', 'f', 'boolean', '[', 'array',
        '{', 'object', 'number') AS value_type""",
    "if(value_type IN ('string', 'boolean'), try_cast(value AS string), NULL) AS text_value",
    """CASE value_type WHEN 'number' THEN try_cast(json_value AS double)
        WHEN 'array' THEN json_array_length(json_value) END AS number_value""",
    "if(depth > 0, layer_no, NULL) AS layer_no",
]


def explode_merged_leaves(rows: DataFrame, layers_col: str) -> DataFrame:
    """Merge the patches in ``layers_col`` and return one row per leaf, replacing it with the ``merged_leaves`` fields.

    If any layer is not a JSON object or has duplicate keys, the row is returned once with a null ``pointer``. The
    remaining columns must uniquely identify each row.
    """
    key_cols = [name for name in rows.columns if name != layers_col]
    can_merge_natively = coalesce(
        forall(layers_col, lambda text: text.isNull() | _can_merge_natively(text)),
        lit(False),
    )
    fallback_df = rows.filter(~can_merge_natively).select(
        *key_cols, inline_outer(merged_leaves(layers_col))
    )
    return (
        _merge_natively(rows.filter(can_merge_natively), layers_col, key_cols)
        .select(*fallback_df.columns)
        .union(fallback_df)
    )


def _can_merge_natively(text: Column) -> Column:
    num_bytes = octet_length(text)
    within_array_limit = (
        num_bytes - octet_length(replace(text, lit("["))) <= _MAX_ARRAYS
    )
    within_key_limit = (num_bytes <= _MAX_KEY_LENGTH) | text.rlike(
        rf"\A{_SHORT_KEYS_PATTERN}\z"
    )
    return (
        (num_bytes <= _MAX_BYTES)
        & within_array_limit
        & within_key_limit
        & text.rlike(rf"\A{_NATIVE_JSON_PATTERN}\z")
    )


def _merge_natively(rows: DataFrame, layers_col: str, key_cols: list[str]) -> DataFrame:
    documents = rows.repartition(
        shuffle_partition_count(rows.sparkSession), *key_cols
    ).select(*key_cols, posexplode(layers_col))
    nodes_df = _explode_paths(
        documents.toDF(*key_cols, "layer_no", "text").dropna(subset="text"),
        [*key_cols, "layer_no"],
    )
    path_window = f"OVER (PARTITION BY {', '.join(key_cols)} ORDER BY path, layer_no)"
    running_window = f"{path_window[:-1]} ROWS UNBOUNDED PRECEDING)"

    # A non-object value discards everything under its path in earlier layers. An invalid document discards all leaves.
    cutoff_expr = f"CASE WHEN NOT is_object THEN layer_no WHEN path != lag(path) {path_window} THEN -1 END AS cut"
    nodes_df = nodes_df.selectExpr(
        "*", cutoff_expr, f"path IS DISTINCT FROM lead(path) {path_window} AS is_last"
    )
    ancestor_cutoffs = (
        f"if(depth > {n}, last(if(depth = {n}, cut, NULL), true) {running_window}, -1)"
        for n in range(1, MAX_NATIVE_DEPTH)
    )
    is_valid = f"bool_and(is_object OR depth > 0) {running_window}"
    is_retained = f"{is_valid} AND layer_no > greatest({', '.join(ancestor_cutoffs)}) AND NOT is_variant_null(value)"
    nodes_df = nodes_df.selectExpr(
        "*", f"is_last AND if(depth = 0, NOT {is_valid}, {is_retained}) AS counts"
    ).filter("counts")

    leaves_df = nodes_df.selectExpr(
        "*", f"lead(depth, 1, 0) {path_window} <= depth AS is_leaf"
    ).filter("is_leaf")
    return leaves_df.selectExpr(*key_cols, *_TYPED_LEAF_EXPRS)


def _explode_paths(documents: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return one row per JSON node, including the root but not array elements, with its ``depth`` and ``path``.

    ``path`` is a JSON Pointer with a trailing slash. Each branch is exploded down to its leaf, and each object is
    emitted only by the first branch that passes through it.
    """
    branches_df = documents.withColumn(
        "value", explode(array(parse_within_limits(col("text"))))
    )
    branches_df = branches_df.selectExpr(
        *key_cols, "'/' AS path", "0 AS depth", "0 AS fork", "value"
    )
    for level in range(1, MAX_NATIVE_DEPTH + 1):
        members_expr = "posexplode_outer(try_cast(value AS map<string, variant>)) AS (place, key, member)"
        branches_df = branches_df.selectExpr("*", members_expr).selectExpr(
            *key_cols,
            f"if(key IS NULL, path, {_CHILD_PATH_EXPR}) AS path",
            f"if(key IS NULL, depth, {level}) AS depth",
            f"if(place > 0, {level}, fork) AS fork",
            "coalesce(member, value) AS value",
        )
    return branches_df.selectExpr(
        "*", "explode(sequence(fork, depth)) AS level"
    ).selectExpr(
        *key_cols,
        "if(level = depth, path, concat(substring_index(path, '/', level + 1), '/')) AS path",
        "level AS depth",
        "level < depth OR try_cast(value AS map<string, variant>) IS NOT NULL AS is_object",
        "if(level = depth, value, NULL) AS value",
    )
