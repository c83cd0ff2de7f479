"""Release operators: revision numbering, effective values, resource names and dependency locks."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    posexplode,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from recordloom.functions.digests import sha256_hex
from recordloom.functions.merge_patch import (
    merged_document,
    merged_leaves,
    merged_members,
    squashed_patches,
)
from recordloom.functions.rules import first_matching_label, is_not_true
from recordloom.functions.text import null_if_empty, replace
from recordloom.functions.versions import parse_range_bounds, parse_release_number
from recordloom.operators import settings
from recordloom.operators.validation import (
    REJECT_REASON,
    accepted,
    filter_rejected_rows,
    with_reject_reason,
)
from recordloom.plans.chains import fold_from_roots
from recordloom.plans.counters import with_guarded_counter
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.scans import with_preceding_max

RELEASE_KEY = ["namespace_name", "release_name"]
ROLLBACK = "rollback"
MAX_NAME_LENGTH = 63

_ACTION_COLUMNS = ["action_id", *RELEASE_KEY, "kind", "target_revision"]


def number_revisions(actions: DataFrame) -> DataFrame:
    """Assign the release's next ``revision`` to each deployment and each rollback whose target already exists.

    All other actions get a null revision.
    """
    is_rollback = col("kind") == ROLLBACK
    target_revision = col("target_revision")
    counted_df = with_guarded_counter(
        actions,
        RELEASE_KEY,
        ["action_id"],
        start=lit(0),
        step=when(
            settings.is_deploy_action() | (is_rollback & (target_revision >= 1)), 1
        ),
        at_least=when(is_rollback, target_revision),
    )
    revision = when(col("is_applied"), col("counter_after")).cast("int")
    return counted_df.select(*actions.columns, revision.alias("revision"))


def mark_current(revisions: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for each release's latest revision."""
    latest_df = revisions.groupBy(*RELEASE_KEY).agg(F.max("revision").alias("_latest"))
    is_current = col("revision") == col("_latest")
    return (
        lookup(revisions, latest_df, RELEASE_KEY)
        .withColumn("is_current", is_current)
        .drop("_latest")
    )


def revision_history(actions: DataFrame) -> DataFrame:
    """Return each revision with its source deployment and the number of rollback hops to that deployment."""
    projected_df = actions.select(*_ACTION_COLUMNS, "chart", "chart_version")
    is_rollback = col("kind") == ROLLBACK
    source = struct(
        col("action_id").alias("source_action_id"),
        is_rollback.cast("int").alias("hops"),
        "chart",
        "chart_version",
    )
    parent = when(is_rollback, col("target_revision"))
    revisions = number_revisions(projected_df).filter(col("revision").isNotNull())
    linked_df = revisions.select(
        "action_id",
        *RELEASE_KEY,
        "revision",
        parent.alias("parent"),
        source.alias("source"),
    )

    def inherit_source(ancestor: Column, descendant: Column) -> Column:
        return ancestor.withField("hops", ancestor["hops"] + descendant["hops"])

    resolved_df = fold_from_roots(
        linked_df, RELEASE_KEY, "revision", "parent", "source", inherit_source
    )
    return mark_current(resolved_df).select(
        "action_id", *RELEASE_KEY, "revision", "source.*", "is_current"
    )


def validate_actions(actions: DataFrame, packages: DataFrame) -> DataFrame:
    """Return each action with its ``revision`` or reject reason, and the patches that make up its values.

    An action that reuses values depends on the previous revision, but its validity does not. The settings schema
    validates each field independently and all of its objects are required, so patches that keep one valid document
    valid keep any valid document valid. All actions can therefore be validated in parallel, before any values are
    inherited.
    """
    candidates_df = materialize(_merge_candidate_values(actions, packages))
    valid_deploys_df = candidates_df.filter(
        settings.is_deploy_action() & col("fresh_fault").isNull()
    )
    first_success_df = valid_deploys_df.groupBy(*RELEASE_KEY).agg(
        F.min("action_id").alias("first_success")
    )

    inherits = (
        settings.is_deploy_action()
        & col("own_layers").isNotNull()
        & (col("action_id") > col("first_success"))
    )
    validated_df = materialize(
        lookup(candidates_df, first_success_df, RELEASE_KEY).select(
            *_ACTION_COLUMNS,
            when(inherits, col("reused_fault"))
            .otherwise(col("fresh_fault"))
            .alias(REJECT_REASON),
            inherits.alias("inherits"),
            when(inherits, col("own_layers"))
            .otherwise(array("fresh"))
            .alias("patches"),
        )
    )
    numbered_df = with_reject_reason(
        number_revisions(accepted(validated_df)),
        {"unknown_revision": col("revision").isNull()},
    )
    return numbered_df.unionByName(
        filter_rejected_rows(validated_df), allowMissingColumns=True
    )


def resolve_revision_values(revisions: DataFrame) -> DataFrame:
    """Resolve the full ``values`` and checksum of accepted actions through any chain of reuses and rollbacks."""
    parent = when(col("kind") == ROLLBACK, col("target_revision")).when(
        col("inherits"), col("revision") - 1
    )
    linked_df = revisions.select(
        "action_id", *RELEASE_KEY, "revision", "kind", parent.alias("parent"), "patches"
    )
    inherited_df = fold_from_roots(
        linked_df,
        RELEASE_KEY,
        "revision",
        "parent",
        "patches",
        lambda ancestor, descendant: squashed_patches(concat(ancestor, descendant)),
    )
    values_df = inherited_df.withColumn("values", merged_document("patches")).drop(
        "patches"
    )
    return values_df.withColumn("checksum", sha256_hex(col("values")))


def describe_revisions(history: DataFrame) -> DataFrame:
    """Return each revision's image, port and replica count. An image digest takes precedence over the tag."""
    paths = [
        ["image", "repository"],
        ["image", "tag"],
        ["image", "digest"],
        ["service", "port"],
        ["replicaCount"],
    ]
    repository, tag, digest = (
        col("settings")[index]["text_value"] for index in (0, 1, 2)
    )
    port, replica_count = (
        col("settings")[index]["number_value"].cast("int") for index in (3, 4)
    )
    version_suffix = when(digest != "", concat(lit("@"), digest)).otherwise(
        concat(lit(":"), tag)
    )
    return history.withColumn(
        "settings", merged_members(array("values"), lit(json.dumps(paths)))
    ).select(
        "action_id",
        "revision",
        concat(repository, version_suffix).alias("image"),
        port.alias("port"),
        replica_count.alias("replica_count"),
    )


def diff_revision_settings(history: DataFrame) -> DataFrame:
    """Return one row per revision and setting changed since the previous revision, with both values as JSON.

    A value is null if its revision lacks the setting. Revisions with an unchanged checksum are skipped without parsing.
    """

    def flatten_to_pointer_map(document_col: str) -> Column:
        leaves = merged_leaves(array(document_col))
        return map_from_entries(
            transform(leaves, lambda leaf: struct(leaf["pointer"], leaf["json_value"]))
        )

    def pair_values(_: Column, old: Column, new: Column) -> Column:
        return struct(old.alias("old_value"), new.alias("new_value"))

    next_revision = (col("revision") + 1).alias("revision")
    previous_df = history.select(
        *RELEASE_KEY, next_revision, struct("checksum", "values").alias("previous")
    )
    changed_df = history.join(previous_df, [*RELEASE_KEY, "revision"]).filter(
        col("checksum") != col("previous.checksum")
    )
    value_pairs = map_zip_with(
        flatten_to_pointer_map("previous.values"),
        flatten_to_pointer_map("values"),
        pair_values,
    )
    changes = map_filter(
        value_pairs, lambda _, pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )
    exploded_df = changed_df.select(
        "action_id",
        *RELEASE_KEY,
        "revision",
        explode(changes).alias("pointer", "change"),
    )
    return exploded_df.select("*", "change.*").drop("change")


def derive_names(actions: DataFrame) -> DataFrame:
    """Derive each action's resource names and version label, and flag name collisions between releases."""

    def truncate_name(name: Column) -> Column:
        return regexp_replace(substring(name, 1, MAX_NAME_LENGTH), r"-\z", "")

    release_name = col("release_name")
    base_name = coalesce(null_if_empty(col("name_override")), "chart")
    default_full_name = when(release_name.contains(base_name), release_name).otherwise(
        concat(release_name, lit("-"), base_name)
    )
    names_df = actions.select(
        "action_id",
        *RELEASE_KEY,
        truncate_name(base_name).alias("short_name"),
        truncate_name(
            coalesce(null_if_empty(col("fullname_override")), default_full_name)
        ).alias("full_name"),
        replace(concat("chart", lit("-"), "chart_version"), ("+", "_")).alias(
            "chart_label"
        ),
    )
    name_key = ["namespace_name", "full_name"]
    collisions_df = names_df.groupBy(*name_key).agg(
        (F.min(release_name) != F.max(release_name)).alias("collides")
    )
    return lookup(names_df, collisions_df, name_key).drop(*RELEASE_KEY)


def enabled_dependencies(actions: DataFrame) -> DataFrame:
    """Return one row per direct dependency that is not disabled, with its position in the action's list."""
    exploded_df = actions.select(
        "action_id", posexplode("dependencies").alias("position", "need")
    )
    enabled_df = exploded_df.filter(
        col("need").isNotNull() & is_not_true(~col("need.is_enabled"))
    )
    return enabled_df.select(
        "action_id",
        (col("position") + 1).alias("dep_no"),
        "need.chart",
        "need.version_range",
        "need.locked_version",
    )


def resolve_version_ranges(dependencies: DataFrame, packages: DataFrame) -> DataFrame:
    """Return each distinct chart and version range with its validity (``is_range``) and its ``best_version``.

    Each range is resolved once, however many deployments use it. Ranges are sorted by upper bound together with
    their chart's versions, so the best candidate is the preceding version and no range join is needed.
    """
    ranges_df = dependencies.select("chart", "version_range").distinct()
    bounds_df = ranges_df.withColumn("bounds", parse_range_bounds(col("version_range")))
    queries_df = bounds_df.select(
        "chart", "version_range", "bounds.lowest", col("bounds.highest").alias("number")
    )
    versions_df = packages.select("chart", "package_id", "chart_version")
    versions_df = versions_df.withColumn(
        "number", parse_release_number(col("chart_version"))
    ).dropna(subset="number")

    is_query = col("package_id").isNull()
    candidate = when(~is_query, struct("number", "package_id", "chart_version"))
    combined_df = materialize(
        queries_df.unionByName(versions_df, allowMissingColumns=True)
    )
    resolved_df = with_preceding_max(
        combined_df,
        ["chart"],
        ["number", "package_id", "version_range"],
        candidate,
        "best",
    )
    return resolved_df.filter(is_query).select(
        "chart",
        "version_range",
        col("lowest").isNotNull().alias("is_range"),
        when(col("best.number") >= col("lowest"), col("best.chart_version")).alias(
            "best_version"
        ),
    )


def lock_dependencies(dependencies: DataFrame, packages: DataFrame) -> DataFrame:
    """Resolve each dependency as locked, resolved, no_match or bad_range. Existing locks are not revalidated."""
    is_locked = col("locked_version").isNotNull()
    join_key = struct("chart", "version_range").alias("question")
    resolved_df = resolve_version_ranges(
        dependencies.filter(~is_locked), packages
    ).select(join_key, "is_range", "best_version")
    resolution = first_matching_label(
        {
            "locked": is_locked,
            "bad_range": ~col("is_range"),
            "no_match": col("best_version").isNull(),
            "resolved": lit(True),
        }
    )
    return lookup(dependencies.select("*", join_key), resolved_df, "question").select(
        "action_id",
        "dep_no",
        "chart",
        coalesce("locked_version", "best_version").alias("resolved_version"),
        resolution.alias("resolution"),
    )


def _merge_candidate_values(actions: DataFrame, packages: DataFrame) -> DataFrame:
    """Merge each action onto its package defaults (``fresh``) and, if it reuses values, a minimal valid document."""
    is_deployable = settings.is_deploy_action() & col("package_id").isNotNull()
    minimal_document = lit(
        json.dumps(settings.build_minimal_document(settings.SETTINGS_SCHEMA))
    )
    documents = {
        "fresh": when(
            is_deployable, settings.prepend_base_layer(col("default_values"))
        ),
        "reused": when(
            is_deployable & col("reuse_values"),
            settings.prepend_base_layer(minimal_document),
        ),
    }
    merged_df = settings.with_packages(actions, packages)
    for name, layers in documents.items():
        merged_df = settings.with_validated_document(
            merged_df, layers, settings.SETTINGS_SCHEMA, name
        )
    own_layers = when(col("reuse_values"), settings.own_layers()).alias("own_layers")
    return merged_df.select(
        *_ACTION_COLUMNS,
        "fresh",
        own_layers,
        *(_fault(name).alias(f"{name}_fault") for name in documents),
    )


def _fault(document_col: str) -> Column:
    """Return the reject reason for the merged values in ``document_col``. Rollbacks are validated during numbering."""
    return first_matching_label(
        {
            None: col("kind") == ROLLBACK,
            "unknown_kind": ~settings.is_deploy_action(),
            "unknown_package": col("package_id").isNull(),
            "bad_document": col(document_col).isNull(),
            "invalid_values": size(f"{document_col}_violations") > 0,
        }
    )
