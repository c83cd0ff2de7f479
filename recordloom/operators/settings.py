"""Merge layered deployment settings and validate the result against a JSON Schema."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    length,
    lit,
    nullifzero,
    size,
    struct,
    transform,
    when,
)

from recordloom.functions.leaf_rows import explode_merged_leaves
from recordloom.functions.merge_patch import merged_members, pointer_step
from recordloom.functions.rules import first_matching_label
from recordloom.functions.text import replace
from recordloom.operators.validation import with_reject_reason
from recordloom.plans.joins import lookup
from recordloom.plans.picking import last_per_key

Schema = Mapping[str, Any]

DEPLOYING_KINDS = ("install", "upgrade")

# JSON Schema for a deployment's merged settings.
SETTINGS_SCHEMA: Schema = {
    "type": "object",
    "required": ["image", "service"],
    "properties": {
        "replicaCount": {"type": "integer", "minimum": 1, "maximum": 50},
        "image": {
            "type": "object",
            "required": ["repository", "tag"],
            "properties": {
                "repository": {"type": "string", "minLength": 1},
                "tag": {"type": "string", "minLength": 1},
                "digest": {"type": "string"},
            },
            "additionalProperties": False,
        },
        "service": {
            "type": "object",
            "required": ["port"],
            "properties": {
                "type": {
                    "type": "string",
                    "enum": ["ClusterIP", "NodePort", "LoadBalancer"],
                },
                "port": {"type": "integer", "minimum": 1, "maximum": 65535},
            },
            "additionalProperties": False,
        },
    },
}

_SUPPORTED_KEYWORDS = {
    "type",
    "required",
    "properties",
    "additionalProperties",
    "enum",
    "minimum",
    "maximum",
    "minLength",
}
_VIOLATIONS_TYPE = "array<struct<pointer: string, rule_name: string>>"


def is_deploy_action() -> Column:
    """Return whether an action deploys a package, as opposed to a rollback or no-op."""
    return col("kind").isin(*DEPLOYING_KINDS)


def with_packages(actions_df: DataFrame, packages_df: DataFrame) -> DataFrame:
    """Add each action's ``package_id`` (null for an unknown package) and that package's ``default_values``."""
    join_keys = ["chart", "chart_version"]
    return lookup(
        actions_df, last_per_key(packages_df, join_keys, ["package_id"]), join_keys
    )


def own_layers() -> Column:
    """Return the settings documents supplied by the action itself, from lowest to highest precedence."""
    return concat(
        array("parent_values"), coalesce("value_files", array()), array("overrides")
    )


def prepend_base_layer(base: Column) -> Column:
    """Return an array of the ``base`` document followed by the action's own layers."""
    return concat(array(base), own_layers())


def merge_layers(deployments_df: DataFrame) -> DataFrame:
    """Merge each action's layers and return one typed row per leaf value, with its source column.

    An action whose settings cannot be resolved produces a single row with a reject reason.
    """
    layers = when(
        col("package_id").isNotNull(), prepend_base_layer(col("default_values"))
    ).otherwise(lit([""]))
    layers_df = deployments_df.select(
        "action_id",
        "package_id",
        layers.alias("layers"),
        size(layers).alias("layer_count"),
    )
    reject_conditions = {
        "unknown_package": col("package_id").isNull(),
        "bad_document": col("pointer").isNull(),
    }
    leaves_df = with_reject_reason(
        explode_merged_leaves(layers_df, "layers"), reject_conditions
    )
    layer_index = col("layer_no")
    source_column = first_matching_label(
        {
            "default_values": layer_index == 0,
            "parent_values": layer_index == 1,
            "overrides": layer_index == col("layer_count") - 1,
            "value_files": lit(True),
        }
    )
    return leaves_df.withColumn("source_column", source_column).drop(
        "package_id", "layer_count", "layer_no"
    )


def with_validated_document(
    df: DataFrame, layers: Column, schema: Schema, output_col: str
) -> DataFrame:
    """Add the merged ``layers`` as JSON in ``output_col`` and an array of violations in ``<output_col>_violations``.

    Each violation has a ``pointer`` and a ``rule_name``. Layers that cannot be merged produce a single ``syntax``
    violation. A missing or wrongly typed value is not reported against any other rule.
    """
    subschemas = dict(_iter_subschemas(schema, ()))
    members = col("_members")
    no_violations = array().cast(_VIOLATIONS_TYPE)
    checks = (
        coalesce(check, no_violations)
        for index, (path, subschema) in enumerate(subschemas.items())
        for check in _build_keyword_checks(
            members[index], subschema, "".join(map(pointer_step, path))
        )
    )
    violations = coalesce(
        _violation_if("", "syntax", members.isNull()), concat(no_violations, *checks)
    )
    merged_df = df.withColumn(
        "_members", merged_members(layers, lit(json.dumps(list(subschemas))))
    )
    return merged_df.withColumns(
        {output_col: members[0]["json_value"], f"{output_col}_violations": violations}
    ).drop("_members")


def build_minimal_document(schema: Schema) -> object:
    """Build a placeholder document that satisfies ``schema`` and contains every member it declares."""
    if "enum" in schema:
        return schema["enum"][0]
    number = schema.get("minimum", min(0, schema.get("maximum", 0)))
    member_names = [*schema.get("required", ()), *schema.get("properties", {})]
    members = {
        name: build_minimal_document(schema.get("properties", {}).get(name, {}))
        for name in member_names
    }
    scalar_defaults = {
        "string": "x" * schema.get("minLength", 0),
        "integer": number,
        "number": number,
        "boolean": False,
    }
    return (scalar_defaults | {"array": [], "object": members})[
        schema.get("type", "object")
    ]


def _iter_subschemas(
    schema: Schema, path: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], Schema]]:
    """Yield ``(path, subschema)`` for the root and then recursively for every property."""
    yield path, schema
    for key, subschema in schema.get("properties", {}).items():
        yield from _iter_subschemas(subschema, (*path, key))


def _build_keyword_checks(
    value: Column, schema: Schema, pointer: str
) -> Iterator[Column]:
    """Yield a nullable array of violations per keyword. Type-specific checks treat other types as null and pass."""
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    value_type = value["value_type"]
    keys = value["keys"]
    properties = schema.get("properties", {})
    text = when(value_type == "string", value["text_value"])
    number = when(value_type == "number", value["number_value"])

    if schema.get("type") == "integer":
        # Check the JSON text, since the double may be rounded: an integer has no decimal point or negative exponent.
        number = when(~value["json_value"].rlike(r"\.|e-"), number)
        yield _violation_if(pointer, "type", value_type.isNotNull() & number.isNull())
    elif "type" in schema:
        yield _violation_if(pointer, "type", value_type != schema["type"])
    if "enum" in schema:
        yield _violation_if(pointer, "enum", ~text.isin(*schema["enum"]))
    if "minLength" in schema:
        yield _violation_if(pointer, "minLength", length(text) < schema["minLength"])
    rounding_error = when(number.isNotNull(), value["rounded_off"])
    if "minimum" in schema:
        yield _violation_if(
            pointer,
            "minimum",
            coalesce(nullifzero(number - schema["minimum"]), rounding_error) < 0,
        )
    if "maximum" in schema:
        yield _violation_if(
            pointer,
            "maximum",
            coalesce(nullifzero(number - schema["maximum"]), rounding_error) > 0,
        )
    if "required" in schema:
        yield _member_violations(
            pointer, "required", array_except(lit(list(schema["required"])), keys)
        )
    if schema.get("additionalProperties") is False:
        yield _member_violations(
            pointer, "additionalProperties", array_except(keys, lit(list(properties)))
        )


def _member_violations(parent_pointer: str, rule_name: str, keys: Column) -> Column:
    def to_violation(key: Column) -> Column:
        return _violation_struct(
            concat(lit(f"{parent_pointer}/"), replace(key, ("~", "~0"), ("/", "~1"))),
            rule_name,
        )

    return transform(keys, to_violation)


def _violation_if(pointer: str, rule_name: str, is_violated: Column) -> Column:
    return when(is_violated, array(_violation_struct(lit(pointer), rule_name)))


def _violation_struct(pointer: Column, rule_name: str) -> Column:
    return struct(pointer.alias("pointer"), lit(rule_name).alias("rule_name"))
