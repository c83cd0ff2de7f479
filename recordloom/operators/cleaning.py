"""Clean and parse raw text: names, delimited lines and JSON payloads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    get,
    instr,
    is_variant_null,
    left,
    lit,
    map_entries,
    map_keys,
    nullif,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from recordloom.functions import strict_json
from recordloom.functions.rules import is_not_true
from recordloom.functions.text import (
    ASCII_WHITE_SPACE,
    ascii_lower,
    null_if_empty,
    parse_int32,
    simple_upper,
    trim,
)
from recordloom.operators.validation import null_if_rejected, with_reject_reason

_JSON_READERS = {
    "string": strict_json.as_string,
    "boolean": strict_json.as_boolean,
    "number": strict_json.as_number,
}


def clean_names(df: DataFrame, name_col: str) -> DataFrame:
    """Add a trimmed ``clean_name`` and its ``upper_name``, and reject null or blank names."""
    cleaned = df.withColumn("clean_name", null_if_empty(trim(col(name_col))))
    cleaned = cleaned.withColumn("upper_name", simple_upper(col("clean_name")))
    return with_reject_reason(cleaned, {"blank_name": col("clean_name").isNull()})


def split_first_separator(df: DataFrame, line_col: str, separators: str) -> DataFrame:
    """Add the zero-based ``separator_at`` (-1 if none) and the ``head`` and ``tail`` around the first separator."""
    # regexp_instr counts UTF-16 units, so an emoji would shift the position; instr counts code points.
    positions = array(
        *(nullif(instr(line_col, separator), lit(0)) for separator in separators)
    )
    with_position = df.withColumn(
        "separator_at", coalesce(array_min(positions), lit(0)) - 1
    )
    position = col("separator_at")
    return with_position.withColumns(
        {
            "head": when(position >= 0, left(line_col, position)).otherwise(
                col(line_col)
            ),
            "tail": when(position >= 0, substr(line_col, position + 2)),
        }
    )


def parse_int_pairs(df: DataFrame, line_col: str, fallback: int = -1) -> DataFrame:
    """Parse each line as two integers split on the first comma, and as a ``single_value`` (``fallback`` if invalid)."""

    def parse_trimmed_int(text: Column) -> Column:
        return parse_int32(trim(text, ASCII_WHITE_SPACE))

    parts = split(line_col, ",", 2)
    parsed = df.withColumns(
        {
            "_left": parse_trimmed_int(get(parts, 0)),
            "_right": parse_trimmed_int(get(parts, 1)),
        }
    )
    is_pair = col("_left").isNotNull() & col("_right").isNotNull()
    return parsed.withColumns(
        {
            "is_pair": is_pair,
            "left_value": when(is_pair, col("_left")),
            "right_value": when(is_pair, col("_right")),
            "single_value": coalesce(parse_trimmed_int(col(line_col)), lit(fallback)),
        }
    ).drop("_left", "_right")


def parse_json_strict(
    df: DataFrame, payload_col: str, fields: Mapping[str, str], output_col: str
) -> DataFrame:
    """Parse JSON payloads into the struct ``output_col``, adding a reject reason for invalid ones.

    ``fields`` maps each required field to its JSON type (string, boolean or number). Payloads with any other
    field are rejected.
    """
    parsed = df.withColumn("_document", strict_json.parse_strict(col(payload_col)))
    document = col("_document")
    actual_keys = map_keys(strict_json.members(document))
    expected_keys = array(*map(lit, fields))
    values = {
        field: _JSON_READERS[json_type](strict_json.get_member(document, field))
        for field, json_type in fields.items()
    }
    reject_conditions = {
        "malformed": document.isNull()
        & strict_json.parse_numbered(
            when(document.isNull(), col(payload_col))
        ).isNull(),
        "duplicate_key": document.isNull(),
        "null_document": is_variant_null(document),
        "not_object": actual_keys.isNull(),
        "unknown_field": size(array_except(actual_keys, expected_keys)) > 0,
        "missing_field": size(actual_keys) < len(fields),
        "wrong_type": array_contains(
            array(*(value.isNull() for value in values.values())), True
        ),
    }
    record = struct(*(value.alias(field) for field, value in values.items()))
    return (
        with_reject_reason(parsed, reject_conditions)
        .withColumn(output_col, null_if_rejected(record))
        .drop("_document")
    )


def merge_tags(
    df: DataFrame, existing_col: str, payload_col: str, separator: str = ", "
) -> DataFrame:
    """Append the strings from every ``tags`` member (case-insensitive) of a payload to the ``existing_col`` array."""
    members = map_entries(
        strict_json.members(strict_json.parse_numbered(col(payload_col)))
    )
    tag_members = F.filter(
        members,
        lambda entry: ascii_lower(strict_json.strip_serial_prefix(entry["key"]))
        == "tags",
    )
    elements = flatten(
        transform(tag_members, lambda entry: strict_json.as_array(entry["value"]))
    )
    tags = transform(
        elements,
        lambda tag: strict_json.strip_serial_prefix(strict_json.as_string(tag)),
    )

    is_invalid = is_not_true(forall("_tags", lambda tag: tag.isNotNull()))
    validated = with_reject_reason(
        df.withColumn("_tags", tags), {"bad_payload": is_invalid}
    )
    all_tags = concat(coalesce(array_compact(existing_col), array()), "_tags")
    merged = validated.withColumn("merged_tags", null_if_rejected(all_tags)).drop(
        "_tags"
    )
    return merged.withColumn("tags_text", array_join("merged_tags", separator))
