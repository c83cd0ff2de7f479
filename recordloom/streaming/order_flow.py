"""End-to-end order processing in a single stream, from commands to stock, saga decisions and the read model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from recordloom.operators import commands as model
from recordloom.operators import inventory
from recordloom.operators.events import ORDER_CANCELLED, deterministic_event_id
from recordloom.operators.maintenance import update_where
from recordloom.operators.orders import CANCELLED, summarize_orders
from recordloom.operators.validation import accepted, filter_rejected_rows
from recordloom.plans.joins import flag_existing, lookup
from recordloom.plans.lineage import materialize, materialize_all
from recordloom.sources.outputs import Draft, Output
from recordloom.streaming import sagas
from recordloom.streaming.consumer import consume, filter_new_entries
from recordloom.streaming.projection import CustomerProjection
from recordloom.streaming.upserts import KeyedTable, read_committed_rows


class OrderFlow:
    """Maintains orders, lines, stock, the outbox, sagas and the customer read model in one output directory.

    Each batch of commands updates all of them in one atomic commit, so readers never see a submitted order without
    its event, or an order whose reservation failed but that is not cancelled. A batch writes only the orders it
    references and the lines it changes.

    Orders submitted before the flow started have no stock reserved in it. The others reserve stock in command order.
    """

    def __init__(
        self, output: Output, headers: DataFrame, lines: DataFrame, products: DataFrame
    ):
        self.output = output
        self._last_stored_line = lines.agg(F.max("line_id")).first()[0]
        # Orphans are usually rare, so an anti join on them costs far less per batch than joining all lines to headers.
        orphan_order_ids = materialize(
            lines.select("order_id").distinct().join(headers, "order_id", "anti")
        )
        matched_lines = lookup(lines, orphan_order_ids, "order_id", "anti")
        self.orders = KeyedTable(output, "orders", ["order_id"], headers)
        self.lines = KeyedTable(output, "lines", ["order_id", "line_id"], matched_lines)
        self.read_model = CustomerProjection(output)
        self._initial_stock = inventory.available_stock(products)

    def run(self, commands: DataFrame) -> None:
        """Process all available commands, which must arrive in ascending id order."""
        consume(commands, self.output, self._apply)

    def stock(self) -> DataFrame:
        """Return the remaining stock of each product."""
        return (
            self.output.read("stock")
            if self.output.holding("stock")
            else self._initial_stock
        )

    def overview(self) -> DataFrame:
        """Return every order with its line count, total and, if this flow submitted it, its saga state."""
        decisions = read_committed_rows(
            self.output, "sagas", "order_id bigint, saga_state string"
        )
        orders = summarize_orders(self.orders.read(), self.lines.read())
        return orders.join(
            decisions.select("order_id", "saga_state"), "order_id", "left"
        )

    def _apply(self, batch: DataFrame, draft: Draft) -> None:
        commands = filter_new_entries(batch, "command_id", self.output, draft)
        order_ids = commands.select("order_id")
        headers, lines = materialize_all(
            self.orders.read(only=order_ids), self.lines.read(only=order_ids)
        )

        # Clients cannot know the ids that the flow assigns to new lines, so they can only update pre-existing lines.
        updatable_lines = lines.filter(col("line_id") <= self._last_stored_line)
        validated_commands = materialize(
            model.validate_commands(commands, headers, lines, updatable_lines)
        )
        accepted_commands = accepted(validated_commands)
        last_assigned_id = lit(self.output.latest_note("last_line_id")).cast("bigint")
        max_line_id = greatest(last_assigned_id, lit(self._last_stored_line))
        max_line_id_df = self.output.spark.range(1).select(max_line_id.alias("line_id"))
        updated_lines = model.with_quantities(
            lines, model.get_latest_quantities(accepted_commands), "inner"
        )
        line_changes = updated_lines.unionByName(
            model.build_added_lines(accepted_commands, max_line_id_df)
        )
        headers, line_changes = materialize_all(
            model.upsert_headers(headers, accepted_commands), line_changes
        )
        draft.note(
            last_line_id=line_changes.agg(
                greatest(F.max("line_id"), max_line_id)
            ).first()[0]
        )
        lines = lines.join(line_changes, "line_id", "anti").unionByName(line_changes)
        submissions = materialize(
            model.build_submission_events(
                accepted_commands, summarize_orders(headers, lines)
            )
        )

        stock = self.stock()
        demand = inventory.compute_order_demand(
            submissions, lines, stock, priority="command_id"
        )
        inventory_events = materialize(
            _to_inventory_events(
                inventory.reserve_orders(submissions, demand), submissions
            )
        )
        reservations = inventory.reservations(demand, inventory_events)

        decisions = draft.write(
            "sagas", _resolve_sagas(submissions.unionByName(inventory_events))
        )
        failed_ids = decisions.filter(col("saga_state") == sagas.COMPENSATE).select(
            "order_id"
        )
        read_model_events = submissions.withColumn(
            "total", struct(col("total").alias("amount"), "currency")
        )
        draft.write_all(
            {
                "quarantine": filter_rejected_rows(validated_commands),
                "outbox": submissions.unionByName(inventory_events).unionByName(
                    _build_cancellation_events(submissions, failed_ids)
                ),
                "reservations": reservations,
                "stock": inventory.remaining_stock(stock, reservations),
                **self.orders.upsert(_cancel_failed_orders(headers, failed_ids)),
                **self.lines.upsert(line_changes),
                **self.read_model.additions(read_model_events),
            }
        )


def _to_inventory_events(results: DataFrame, submissions: DataFrame) -> DataFrame:
    """Convert inventory results to outbox records, with the timestamp and amount of the matching submission."""
    submission_details = submissions.drop("event_id", "event_type")
    return submission_details.join(
        results.select("order_id", "event_id", "event_type"), "order_id"
    )


def _resolve_sagas(events: DataFrame) -> DataFrame:
    """Resolve saga states. Inventory responds within the same batch, so no saga stays open and no clock is needed."""
    correlated = sagas.correlate_saga_events(
        events.withColumnRenamed("command_id", "delivery_id"), sagas.DEFAULT_TIMEOUT
    )
    return sagas.resolve_saga_states(
        correlated, col("started_at"), sagas.DEFAULT_TIMEOUT
    )


def _cancel_failed_orders(headers: DataFrame, failed_ids: DataFrame) -> DataFrame:
    updates = {"order_status": lit(CANCELLED), "row_version": col("row_version") + 1}
    return update_where(
        flag_existing(headers, failed_ids, "order_id", "_has_failed"),
        col("_has_failed"),
        updates,
    )


def _build_cancellation_events(
    submissions: DataFrame, failed_ids: DataFrame
) -> DataFrame:
    event_type = lit(ORDER_CANCELLED)
    event_columns = {
        "event_id": deterministic_event_id(event_type, col("order_id")),
        "event_type": event_type,
    }
    return submissions.join(failed_ids, "order_id", "semi").withColumns(event_columns)
