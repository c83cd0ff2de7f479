"""Helpers for appending files to the event log and inspecting streaming state."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordloom.sources.schemas import TABLE_SCHEMAS
from recordloom.sources.tables import table_path
from tests.support.tables import at


def deliveries(*events):
    """Build event log rows from (event type, order ID, event hour, arrival hour) tuples."""
    return [
        {
            "delivery_id": delivery_id,
            "event_id": f"e{delivery_id}",
            "event_type": event_type,
            "order_id": order_id,
            "customer_id": 1,
            "occurred_at": at(hours=occurred_hour),
            "received_at": at(hours=received_hour),
        }
        for delivery_id, (
            event_type,
            order_id,
            occurred_hour,
            received_hour,
        ) in enumerate(events)
    ]


def append_event_files(data_dir, *row_batches):
    """Append one Parquet file per batch of rows to the event log, with modification times one minute apart."""
    table_dir = Path(table_path(data_dir, "order_events"))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS["order_events"]))
    for file_index, rows in enumerate(row_batches, len(list(table_dir.iterdir()))):
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{file_index}.parquet",
        )
        os.utime(
            table_dir / f"{file_index}.parquet", (0, at(minutes=file_index).timestamp())
        )
    return str(data_dir)


def read_state_rows(spark, output_dir, batch_id=None):
    """Read the state store as of the given micro-batch, defaulting to the latest."""
    return spark.read.load(
        f"{output_dir}/checkpoint",
        "statestore",
        **({} if batch_id is None else {"batchId": batch_id}),
    )
