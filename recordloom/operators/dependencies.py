"""Resolve which of a deployment's bundled dependencies are enabled and the settings they inherit from the parent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from recordloom.functions.merge_patch import (
    merged_document,
    merged_leaves,
    merged_members,
    patch_sections,
    squashed_patches,
)
from recordloom.functions.rules import first_matching_label
from recordloom.functions.text import null_if_empty
from recordloom.operators.settings import with_packages
from recordloom.operators.validation import with_reject_reason
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.scans import with_row_number

PATCHES_PER_ROW = 256
SHARED_SECTION, SWITCH_SECTION = "global", "tags"


def configure_dependencies(
    subcharts: DataFrame, layers: DataFrame, packages: DataFrame
) -> DataFrame:
    """Add each dependency's ``instance_name``, merged ``values``, ``switched_off_by`` and reject reason.

    A boolean at ``condition_path`` in the parent's merged layers enables or disables the dependency. Without one,
    it is disabled if the parent sets one of its tags to false and none to true. Its values are the package defaults,
    patched by the section under its name in each layer and finally by the parent's ``global`` section.
    """
    instances = subcharts.withColumn(
        "instance_name", coalesce(null_if_empty(col("alias_name")), "chart")
    )
    sections = layers.select(
        "action_id", "layer_id", inline(patch_sections(array("layer_values")))
    )
    instance_keys = ["action_id", "instance_name"]
    max_layers = layers.groupBy("action_id").count().agg(F.max("count")).first()[0] or 0
    parent_patches = _collect_patches(layers, ["action_id"], "layer_values", max_layers)
    instance_patches = _collect_patches(
        sections.withColumnRenamed("name", "instance_name"),
        instance_keys,
        "section",
        max_layers,
    )
    joined = lookup(
        lookup(with_packages(instances, packages), parent_patches, "action_id"),
        instance_patches,
        instance_keys,
    )

    tag_paths = transform(
        coalesce("tag_list", array()), lambda tag: array(lit(SWITCH_SECTION), tag)
    )
    paths = concat(
        array(array(lit(SHARED_SECTION)), split("condition_path", r"\.")), tag_paths
    )
    resolved = joined.withColumn(
        "_found", merged_members(coalesce("layer_values", array()), to_json(paths))
    )
    global_section = col("_found")[0]
    condition = _as_boolean(col("_found")[1])
    any_tag_enabled = array_max(
        transform(F.slice("_found", 3, size("_found")), _as_boolean)
    )
    switched_off_by = first_matching_label(
        {"condition": ~condition, "tags": condition.isNull() & ~any_tag_enabled}
    )

    global_json = concat(
        lit(f'{{"{SHARED_SECTION}":'), global_section["json_value"], lit("}")
    )
    global_patch = when(global_section["value_type"] == "object", global_json)
    patches = concat(
        array("default_values"), coalesce("section", array()), array(global_patch)
    )
    merged = resolved.withColumns(
        {"switched_off_by": switched_off_by, "values": merged_document(patches)}
    )
    reject_conditions = {
        "unknown_package": col("package_id").isNull(),
        "bad_document": col("_found").isNull() | col("values").isNull(),
    }
    return with_reject_reason(merged, reject_conditions).drop(
        "package_id", "default_values", "layer_values", "section", "_found"
    )


def flatten_dependency_settings(dependencies: DataFrame) -> DataFrame:
    """Flatten each configured dependency's ``values`` into one row per leaf."""
    leaves = dependencies.select(
        "subchart_id",
        "action_id",
        "instance_name",
        inline(merged_leaves(array("values"))),
    )
    return leaves.drop("value_type", "json_value", "layer_no")


def _as_boolean(member: Column) -> Column:
    return when(member["value_type"] == "boolean", member["text_value"] == "true")


def _collect_patches(
    df: DataFrame, keys: Sequence[str], patch_col: str, max_rows_per_key: int
) -> DataFrame:
    """Collect each key's patches into an array ordered by ``layer_id``.

    Large groups are first squashed in parallel chunks to keep the array small.
    """
    patch_arrays = df.select(*keys, "layer_id", array(patch_col).alias(patch_col))
    ordered_patches = flatten(
        sort_array(collect_list(struct("layer_id", patch_col)))[patch_col]
    ).alias(patch_col)
    while max_rows_per_key > PATCHES_PER_ROW:
        numbered = with_row_number(
            materialize(patch_arrays), keys, ["layer_id"], "_position"
        )
        chunks = numbered.groupBy(
            *keys, ceil(col("_position") / PATCHES_PER_ROW).alias("_run")
        ).agg(ordered_patches)
        # A chunk with an invalid patch must stay invalid, so fall back to an empty string, which is not valid JSON.
        squashed = coalesce(squashed_patches(patch_col), lit([""]))
        patch_arrays = chunks.select(
            *keys, col("_run").alias("layer_id"), squashed.alias(patch_col)
        )
        max_rows_per_key = -(-max_rows_per_key // PATCHES_PER_ROW)
    return patch_arrays.groupBy(*keys).agg(ordered_patches)
