"""Jobs that resolve requested deployments into revisions, settings and dependency versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from recordloom.functions.rules import first_matching_label
from recordloom.operators import dependencies, releases, settings
from recordloom.operators.validation import (
    REJECT_REASON,
    accepted,
    route_to_table,
    filter_rejected_rows,
)
from recordloom.plans.lineage import materialize
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table, read_tables, spread


def deploy_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply every release's installs, upgrades and rollbacks, and return the revision each action created.

    The ``history`` with each revision's values and their checksum, the ``current`` revisions and the ``quarantine``
    of failed actions are published in one commit.
    """
    validated = _validate_actions(spark, data_dir)
    rejected = filter_rejected_rows(validated).select(
        "action_id", *releases.RELEASE_KEY, "kind", REJECT_REASON
    )
    with Output(spark, output_dir).commit() as txn:
        history = txn.write(
            "history", releases.resolve_revision_values(accepted(validated))
        )
        current = releases.mark_current(history).filter("is_current").drop("is_current")
        txn.write_all({"current": current, "quarantine": rejected})
    return releases.describe_revisions(history).unionByName(
        rejected.select("action_id"), allowMissingColumns=True
    )


def diff_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settings that each upgrade or rollback added, changed or removed, to help debug a broken release."""
    history = releases.resolve_revision_values(
        accepted(_validate_actions(spark, data_dir))
    )
    return releases.diff_revision_settings(materialize(history))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each release's revisions and resolve every rollback to the deployment whose content it restores."""
    return releases.revision_history(read_table(spark, data_dir, "release_actions"))


def merge_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each deployment's effective ``settings`` with their source layers, and ``quarantine`` invalid ones."""
    merged = settings.merge_layers(_load_deployments(spark, data_dir))
    table_columns = {
        "settings": merged.drop(REJECT_REASON).columns,
        "quarantine": ["action_id", REJECT_REASON],
    }
    with Output(spark, output_dir).commit() as txn:
        return txn.write_routed(merged, route_to_table("settings"), table_columns)[
            "settings"
        ]


def validate_documents(
    spark: SparkSession,
    data_dir: str,
    schema: settings.Schema = settings.SETTINGS_SCHEMA,
) -> DataFrame:
    """List all schema violations in the merged settings of deployments that reference a known package."""
    deployments = _load_deployments(spark, data_dir).filter(
        col("package_id").isNotNull()
    )
    validated = settings.with_validated_document(
        deployments,
        settings.prepend_base_layer(col("default_values")),
        schema,
        "values",
    )
    return validated.select("action_id", inline("values_violations"))


def configure_dependencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the settings that each deployment propagates to its enabled dependencies.

    Publishes three tables in one commit: ``values`` (full values of enabled dependencies), ``switched_off`` (disabled
    dependencies and what disabled them) and ``quarantine`` (those with an unknown package or an invalid document).
    """
    subcharts, layers, packages = read_tables(
        spark, data_dir, "release_subcharts", "release_values", "chart_versions"
    )
    configured = dependencies.configure_dependencies(
        spread(subcharts, "subchart_id"), layers, packages
    )
    routing_columns = {
        "quarantine": REJECT_REASON,
        "switched_off": "switched_off_by",
        "values": "values",
    }
    route = first_matching_label(
        {table: col(name).isNotNull() for table, name in routing_columns.items()}
    )
    id_columns = ["subchart_id", "action_id", "instance_name", "chart", "chart_version"]
    with Output(spark, output_dir).commit() as txn:
        written = txn.write_routed(
            configured,
            route,
            {t: [*id_columns, name] for t, name in routing_columns.items()},
        )
    return dependencies.flatten_dependency_settings(written["values"])


def derive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each deployment's resource names and version label, and flag name collisions between releases."""
    return releases.derive_names(
        read_table(spark, data_dir, "release_actions").filter(col("chart").isNotNull())
    )


def lock_dependencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each deployment's direct dependencies and publish the ``locks`` and ``unresolved`` tables."""
    actions, packages = read_tables(
        spark, data_dir, "release_actions", "chart_versions"
    )
    with Output(spark, output_dir).commit() as txn:
        locks = txn.write(
            "locks",
            releases.lock_dependencies(
                releases.enabled_dependencies(actions), packages
            ),
        )
        txn.write("unresolved", locks.filter(col("resolved_version").isNull()))
    return locks


def match_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each version range in use to the highest matching published version, ignoring dependency locks."""
    actions, packages = read_tables(
        spark, data_dir, "release_actions", "chart_versions"
    )
    return releases.resolve_version_ranges(
        releases.enabled_dependencies(actions), packages
    )


def _validate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    actions, packages = read_tables(
        spark, data_dir, "release_actions", "chart_versions"
    )
    return materialize(
        releases.validate_actions(spread(actions, "action_id"), packages)
    )


def _load_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    actions, packages = read_tables(
        spark, data_dir, "release_actions", "chart_versions"
    )
    return settings.with_packages(
        spread(actions.filter(settings.is_deploy_action()), "action_id"), packages
    )
