"""Event schema evolution: upcast versioned payloads to the current schema and infer each version's actual schema."""

from collections import defaultdict
from collections.abc import Mapping
from decimal import Decimal
from json import dumps
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    replace,
    schema_of_variant,
    struct,
    try_multiply,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from recordloom.functions import strict_json
from recordloom.functions.deep_json import (
    any_depth,
    make_json_parser,
    json_type_name,
    unique_members,
    utf8,
)
from recordloom.functions.merge_patch import pointer_keys, pointer_step
from recordloom.functions.rules import decode, first_matching_label
from recordloom.operators.relational import sum_or_zero
from recordloom.operators.validation import null_if_rejected, with_reject_reason
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.scans import with_preceding_max
from recordloom.plans.slices import SortKey

VersionMappings = Mapping[int | str, Mapping[str, Any]]

CURRENT_SCHEMA = "channel string, city string, express boolean"
# How each payload version maps to the fields of the current schema.
VERSION_MAPPINGS: VersionMappings = {
    1: {"channel": "/src", "express": {"from": [], "default": False}},
    2: {"express": {"codes": {"Y": True, "N": False}}},
    3: {"city": "/shipping/city", "express": "/shipping/express"},
}
BREAKING_CHANGES = ("removed", "retyped")

_RULE_KEYS = {"from", "type", "codes", "factor", "default"}
_JSON_TYPES = ("array", "boolean", "number", "object", "string")
_FIELD_LIST_TYPE = pa.list_(
    pa.struct({"pointer": pa.string(), "json_type": pa.string()})
)
# Spark infers a variant's schema recursively, so only use it on payloads with few opening brackets.
_MAX_BRACKETS = 200


def upcast_payloads(
    deliveries: DataFrame,
    fields: str = CURRENT_SCHEMA,
    mappings: VersionMappings = VERSION_MAPPINGS,
) -> DataFrame:
    """Extract the current ``fields`` from each ``payload`` using its version's ``mappings``, or add a reject reason.

    Each version maps a field to a JSON Pointer or a rule; unmapped fields are read from the member of the same name.
    A rule may set ``from`` (one or more pointers; the first non-null value is used), ``type`` (the source type),
    ``codes`` (a value mapping), ``factor`` (a unit conversion multiplier) and ``default``. Values of the wrong type
    are read as null, which rejects the row only if the field is declared NOT NULL.
    """
    schema = StructType.fromDDL(fields)
    rules_by_version = {int(version): rules for version, rules in mappings.items()}
    if unknown_fields := {
        name for rules in rules_by_version.values() for name in rules
    } - set(schema.names):
        raise ValueError(
            f"the mappings name fields that are not declared: {', '.join(sorted(unknown_fields))}"
        )
    parsed = deliveries.withColumn(
        "_document", strict_json.parse_object(col("payload"))
    )
    upcast = parsed.withColumns(
        {field.name: _upcast_field(field, rules_by_version) for field in schema}
    )
    reject_conditions = {
        "unknown_version": ~col("schema_version").isin(*rules_by_version),
        "bad_payload": col("_document").isNull(),
    }
    reject_conditions |= {
        f"missing_{field.name}": col(field.name).isNull()
        for field in schema
        if not field.nullable
    }
    validated = with_reject_reason(upcast, reject_conditions).drop("_document")
    return validated.withColumns(
        {name: null_if_rejected(col(name)) for name in schema.names}
    )


def infer_payload_shapes(events: DataFrame) -> DataFrame:
    """Return the count of ``events`` and the ``fields`` with their types for each version and payload shape.

    Payloads with the same members and types share a shape, so only one of them is traversed. An event whose payload
    is not a JSON object or has duplicate keys gets its own row, with its ``event_id`` and null ``fields``.
    """
    payload = col("payload")
    bracket_count = octet_length(payload) - octet_length(
        replace(replace(payload, lit("{")), lit("["))
    )
    can_infer_schema = payload.rlike(r"\A\s*\{") & (bracket_count <= _MAX_BRACKETS)
    with_shape = events.withColumn(
        "shape",
        when(
            can_infer_schema,
            schema_of_variant(strict_json.parse_within_limits(payload)),
        ),
    )
    fallback_key = when(col("shape").isNull(), col("event_id")).alias("event_id")
    shapes = with_shape.groupBy("schema_version", "shape", fallback_key).agg(
        count("*").alias("events"), first(payload)
    )
    return (
        shapes.toDF(*shapes.columns[:-1], "payload")
        .drop("shape")
        .withColumn("fields", _extract_payload_fields(payload))
    )


def profile_fields(shapes: DataFrame) -> DataFrame:
    """Profile each version's fields from stored ``infer_payload_shapes`` output and diff against the previous version.

    A field's type is its most frequent non-null type. A field is common (``is_usual``) if it appears in over half of a
    version's parseable payloads. It is labelled added or removed if common in only one of the two versions, retyped
    or unchanged if common in both, and ``stray`` if common in neither.
    """
    parseable = shapes.dropna(subset="fields")
    totals = materialize(
        parseable.groupBy("schema_version").agg(F.sum("events").alias("total"))
    )
    version = col("schema_version").cast("bigint")
    versions = with_preceding_max(
        totals, [], [SortKey("schema_version", descending=True)], -version, "successor"
    )

    def count_by_type(*json_types: str) -> Column:
        return sum_or_zero(when(col("json_type").isin(*json_types), col("events")))

    dominant_type = least(
        *(
            struct((-count_by_type(name)).alias("rank"), lit(name).alias("name"))
            for name in _JSON_TYPES
        )
    )
    exploded_fields = parseable.select("schema_version", "events", inline("fields"))
    counts = exploded_fields.groupBy("schema_version", "pointer").agg(
        when(dominant_type["rank"] < 0, dominant_type["name"]).alias("json_type"),
        F.sum("events").alias("present_count"),
        count_by_type("null").alias("null_count"),
        (count_by_type(*_JSON_TYPES) + dominant_type["rank"]).alias("off_type_count"),
    )
    field_stats = lookup(counts, versions, "schema_version").withColumn(
        "is_usual", expr("2 * present_count > total")
    )
    # Emit each field under its own version (age 0) and under the next version (age 1) as the baseline for comparison.
    target_versions = posexplode(
        array("schema_version", (-col("successor")).cast("int"))
    ).alias("age", "schema_version")
    aligned_stats = field_stats.select(
        target_versions,
        "pointer",
        struct(*counts.columns[2:], "is_usual").alias("facts"),
    )
    current, previous = (F.max(when(col("age") == lag, col("facts"))) for lag in (0, 1))
    is_common, was_common = (
        stats["is_usual"].eqNullSafe(True) for stats in (current, previous)
    )
    change_conditions = {
        "retyped": is_common
        & was_common
        & (current["json_type"] != previous["json_type"]),
        "unchanged": is_common & was_common,
        "added": is_common,
        "removed": was_common,
        "stray": lit(True),
    }
    by_field = aligned_stats.dropna(subset="schema_version").groupBy(
        "schema_version", "pointer"
    )
    return by_field.agg(
        current["json_type"].alias("json_type"),
        *(
            coalesce(current[name], lit(0)).cast("bigint").alias(name)
            for name in counts.columns[3:]
        ),
        first_matching_label(change_conditions).alias("field_change"),
    )


def _upcast_field(
    field: StructField, rules_by_version: Mapping[int, Mapping[str, Any]]
) -> Column:
    """Build a field's expression with one branch per distinct rule, so plan size scales with rules, not versions."""
    versions_by_rule = defaultdict(list)
    for version, rules in rules_by_version.items():
        versions_by_rule[
            dumps(rules.get(field.name, {}), sort_keys=True, default=str)
        ].append(version)
    branches = (
        when(
            col("schema_version").isin(versions),
            _compile_rule(field, rules_by_version[versions[0]].get(field.name, {})),
        )
        for versions in versions_by_rule.values()
    )
    return coalesce(*branches, lit(None).cast(field.dataType))


def _compile_rule(field: StructField, rule: str | Mapping[str, Any]) -> Column:
    rule = {"from": rule} if isinstance(rule, str) else rule
    if unknown_keys := set(rule) - _RULE_KEYS:
        raise ValueError(
            f"the rule for {field.name} has unknown keys: {', '.join(sorted(unknown_keys))}"
        )
    pointers = rule.get("from", pointer_step(field.name))
    paths = map(pointer_keys, [pointers] if isinstance(pointers, str) else pointers)
    source_type = StringType() if "codes" in rule else field.dataType
    source_type = DataType.fromDDL(rule["type"]) if "type" in rule else source_type

    candidates = (
        strict_json.cast_variant(
            strict_json.get_member(col("_document"), *path), source_type
        )[0]
        for path in paths
    )
    value = coalesce(*candidates, lit(None).cast(source_type))
    if "codes" in rule:
        value = decode(
            value.cast("string"),
            {str(code): decoded for code, decoded in rule["codes"].items()},
        )
    if "factor" in rule:
        value = try_multiply(value, lit(Decimal(str(rule["factor"]))))
    return coalesce(
        value.try_cast(field.dataType), lit(rule.get("default")).cast(field.dataType)
    )


@arrow_udf(from_arrow_type(_FIELD_LIST_TYPE))
def _extract_payload_fields(payloads: pa.Array) -> pa.Array:
    parse_json = make_json_parser(unique_members)

    def extract_fields(payload: str | None) -> list[tuple] | None:
        try:
            nodes = [("", parse_json(payload or ""))]
        except ValueError:
            return None
        for pointer, value in nodes:
            if isinstance(value, dict):
                nodes += [
                    (pointer + pointer_step(key), child) for key, child in value.items()
                ]
        (_, root), *members = nodes
        return (
            [(utf8(pointer), json_type_name(value)) for pointer, value in members]
            if isinstance(root, dict)
            else None
        )

    with any_depth():
        return pa.array(map(extract_fields, payloads.to_pylist()), _FIELD_LIST_TYPE)
