"""Stateful streams that accept or reject each row based on the earlier rows with the same key.

State is kept in a table rather than Spark's state store, so batches can use the operators that split skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from recordloom.operators import inventory
from recordloom.operators.lifecycles import Lifecycle, check_transitions
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.sources.outputs import Draft, Output
from recordloom.streaming.consumer import consume, filter_new_entries
from recordloom.streaming.inbox import Inbox
from recordloom.streaming.upserts import (
    KeyedTable,
    empty_dataframe,
    read_committed_rows,
)

_DECISION_SCHEMA = (
    "accepted boolean, state_before string, state_after string, is_terminal boolean"
)


def guard_stock(
    requests: DataFrame, output: Output, arrival_column: str, initial_stock: DataFrame
) -> DataFrame:
    """Allocate stock to requests in arrival order, store the remainder in ``stock``, and return all ``outcomes``."""

    def allocate_batch(batch: DataFrame, draft: Draft) -> None:
        stock = output.read("stock") if output.holding("stock") else initial_stock
        new_requests = filter_new_entries(batch, arrival_column, output, draft)
        outcomes = draft.write(
            "outcomes", inventory.allocate_stock(new_requests, stock, [arrival_column])
        )
        reservations = outcomes.filter(
            col("outcome") == inventory.RESERVED
        ).withColumnRenamed("quantity", "units")
        draft.write("stock", inventory.remaining_stock(stock, reservations))

    consume(requests, output, allocate_batch)
    return read_committed_rows(
        output,
        "outcomes",
        f"{requests.schema.toDDL()}, outcome string, stock_after bigint",
    )


def guard_transitions(
    deliveries: DataFrame, output: Output, key: str, lifecycle: Lifecycle
) -> DataFrame:
    """Apply each event once in arrival order, store each key's state in ``states``, and return all ``decisions``."""
    empty_states = empty_dataframe(output.spark, deliveries.schema).select(
        key, lit(lifecycle.initial).alias("state")
    )
    states = KeyedTable(output, "states", [key], empty_states)

    def apply_transitions(batch: DataFrame, draft: Draft) -> None:
        events = materialize(batch, output.spark)
        events_with_state = lookup(events, states.read(only=events.select(key)), key)
        decisions = check_transitions(
            events_with_state, key, ["delivery_id"], lifecycle, start=col("state")
        )
        accepted = draft.write("decisions", decisions.drop("state")).filter("accepted")
        draft.write_all(
            states.upsert(
                accepted.groupBy(key).agg(
                    max_by("state_after", "delivery_id").alias("state")
                )
            )
        )

    Inbox(output).consume_firsts(
        deliveries, apply_transitions, relevant=lifecycle.concerns(col("event_type"))
    )
    return read_committed_rows(
        output, "decisions", f"{deliveries.schema.toDDL()}, {_DECISION_SCHEMA}"
    )
