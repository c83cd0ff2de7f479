"""Schema evolution jobs for event payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from recordloom.operators import event_schemas
from recordloom.operators.event_schemas import (
    BREAKING_CHANGES,
    CURRENT_SCHEMA,
    VERSION_MAPPINGS,
    VersionMappings,
)
from recordloom.operators.events import deduplicate_deliveries
from recordloom.operators.validation import REJECT_REASON, route_to_table
from recordloom.plans.lineage import materialize
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table, spread


def upcast_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: str = CURRENT_SCHEMA,
    mappings: VersionMappings = VERSION_MAPPINGS,
) -> DataFrame:
    """Upcast payloads of all versions to the current schema. Publish valid rows to ``events``, the rest to ``quarantine``.

    Supporting a new version or field only requires different ``mappings`` and ``fields``; see ``upcast_payloads``.
    """
    deliveries_df = spread(read_table(spark, data_dir, "order_events"), "delivery_id")
    upcast_df = event_schemas.upcast_payloads(deliveries_df, fields, mappings)
    field_names = StructType.fromDDL(fields).names
    columns_by_table = {
        "events": [
            *deliveries_df.drop("schema_version", "payload").columns,
            *field_names,
        ],
        "quarantine": [*deliveries_df.columns, REJECT_REASON],
    }
    with Output(spark, output_dir).commit() as txn:
        published_tables = txn.write_routed(
            upcast_df, route_to_table("events"), columns_by_table
        )
    combined_df = published_tables["events"].unionByName(
        published_tables["quarantine"], allowMissingColumns=True
    )
    return combined_df.select("delivery_id", *field_names, REJECT_REASON)


def profile_event_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the payload fields observed in each schema version and how they changed from the previous version.

    Atomically publishes ``fields``, ``breaking_changes`` (removed fields and type changes) and ``quarantine``
    (events with unparseable payloads). Events are deduplicated, keeping the first delivery of each.
    """
    events_df = deduplicate_deliveries(
        read_table(spark, data_dir, "order_events"), "schema_version", "payload"
    )
    shapes_df = materialize(event_schemas.infer_payload_shapes(events_df))
    malformed_df = shapes_df.filter(col("fields").isNull()).select(
        "event_id", "schema_version", "payload"
    )
    with Output(spark, output_dir).commit() as txn:
        fields = txn.write("fields", event_schemas.profile_fields(shapes_df))
        breaking_changes_df = fields.filter(col("field_change").isin(*BREAKING_CHANGES))
        txn.write_all(
            {"breaking_changes": breaking_changes_df, "quarantine": malformed_df}
        )
    return fields
