"""Jobs that apply the order command log to the stored orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordloom.operators import commands as model
from recordloom.operators import orders
from recordloom.operators.validation import (
    REJECT_REASON,
    accepted,
    filter_rejected_rows,
)
from recordloom.plans.lineage import materialize
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table, read_tables
from recordloom.streaming.feeds import replay_table
from recordloom.streaming.order_flow import OrderFlow

_ORDER_SUMMARY_COLUMNS = [
    "order_id",
    "customer_id",
    "currency",
    "order_status",
    "submitted_at",
    "line_count",
    "total",
]


def process_order_commands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and apply all commands, returning each resulting order with its line count and total.

    The updated ``orders`` and ``lines``, the ``outbox``, the ``quarantine`` of rejected commands and
    ``stray_lines`` are published in one commit.
    """
    commands, headers, lines = read_tables(
        spark, data_dir, "order_commands", "order_headers", "order_lines"
    )
    validated = materialize(
        model.validate_commands(commands.distinct(), headers, lines)
    )
    accepted_commands = accepted(validated)
    with Output(spark, output_dir).commit() as txn:
        written = txn.write_all(
            {
                "orders": model.upsert_headers(headers, accepted_commands),
                "lines": model.apply_line_commands(lines, accepted_commands),
                "quarantine": filter_rejected_rows(validated),
                "stray_lines": model.stray_lines(lines, accepted_commands),
            }
        )
        summaries = materialize(
            orders.summarize_orders(written["orders"], written["lines"]).select(
                *_ORDER_SUMMARY_COLUMNS
            )
        )
        txn.write("outbox", model.build_submission_events(accepted_commands, summaries))
    return summaries


def run_order_flow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Stream the commands through orders, outbox, stock, sagas and the read model, and return all resulting orders.

    An order submitted by the flow is cancelled if its stock cannot be reserved. Rerun with the same ``output_dir``
    to resume after an interruption or to process new commands.
    """
    output = Output(spark, output_dir)
    flow = OrderFlow(
        output,
        *read_tables(spark, data_dir, "order_headers", "order_lines", "products")
    )
    columns = read_table(spark, data_dir, "order_commands").columns
    flow.run(
        replay_table(output, data_dir, "order_commands", "command_id", columns, batches)
    )
    return flow.overview().select(*_ORDER_SUMMARY_COLUMNS, "saga_state")


def submit_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process Submit commands and return each with its emitted event or reject reason.

    The updated ``orders``, the ``outbox`` and the ``quarantine`` are published in one commit.
    """
    headers, lines = read_tables(spark, data_dir, "order_headers", "order_lines")
    submissions = model.filter_by_kind(
        read_table(spark, data_dir, "order_commands"), model.SUBMIT
    )
    summaries = materialize(
        model.summarize_referenced_orders(submissions, headers, lines)
    )
    validated = materialize(
        model.validate_submissions(
            _commands(spark, data_dir, model.SUBMIT, "issued_at"), summaries
        )
    )
    written = Output(spark, output_dir).publish(
        {
            "orders": model.update_existing_headers(headers, accepted(validated)),
            "outbox": model.build_submission_events(accepted(validated), summaries),
            "quarantine": filter_rejected_rows(validated),
        }
    )
    outcomes = written["outbox"].unionByName(
        written["quarantine"], allowMissingColumns=True
    )
    return outcomes.select(
        "command_id",
        "order_id",
        REJECT_REASON,
        "event_id",
        "occurred_at",
        "customer_id",
        "currency",
        "total",
    )


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each AddLine command's raw price into an amount and currency, with a reject reason if it is invalid."""
    commands = _commands(spark, data_dir, model.ADD_LINE, "amount", "currency")
    normalized = orders.normalize_money(commands, "amount", "currency")
    return normalized.select(
        "command_id", "unit_amount", "unit_currency", REJECT_REASON
    )


def add_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate AddLine commands against the stored orders and price the accepted lines."""
    commands = _commands(
        spark, data_dir, model.ADD_LINE, "product_id", "quantity", "amount", "currency"
    )
    validated = model.validate_added_lines(
        commands, read_table(spark, data_dir, "order_headers")
    )
    return validated.select(
        "command_id",
        "order_id",
        "unit_amount",
        "unit_currency",
        "subtotal",
        REJECT_REASON,
    )


def change_quantities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ChangeQuantity commands, publish the updated ``lines`` and return each command's outcome."""
    headers, lines = read_tables(spark, data_dir, "order_headers", "order_lines")
    commands = _commands(spark, data_dir, model.CHANGE_QUANTITY, "line_id", "quantity")
    with Output(spark, output_dir).commit() as txn:
        outcomes = txn.write(
            "outcomes", model.validate_quantity_changes(commands, headers, lines)
        )
        txn.write("lines", model.with_quantities(lines, outcomes.filter("is_final")))
    return outcomes


def apply_versioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply optimistic locking to all commands except Create, and publish the final ``orders`` and ``conflicts``."""
    commands, headers = read_tables(spark, data_dir, "order_commands", "order_headers")
    updates = commands.filter(col("kind") != model.CREATE).select(
        "command_id", "order_id", "expected_version"
    )
    with Output(spark, output_dir).commit() as txn:
        outcomes = txn.write(
            "outcomes", model.validate_expected_versions(updates.distinct(), headers)
        )
        conflicts = outcomes.filter(col("outcome") == "conflict")
        txn.write_all(
            {
                "orders": model.with_final_versions(headers, outcomes),
                "conflicts": conflicts,
            }
        )
    return outcomes.drop("expected_version")


def retry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each update with a version conflict would succeed on retry, or which rule would reject it."""
    commands, headers, lines = read_tables(
        spark, data_dir, "order_commands", "order_headers", "order_lines"
    )
    outcomes = model.validate_expected_versions(
        commands.filter(col("kind") != model.CREATE).distinct(), headers
    )
    return model.validate_retries(outcomes, headers, lines).select(
        "command_id", "order_id", "kind", REJECT_REASON
    )


def _commands(spark: SparkSession, data_dir: str, kind: str, *fields: str) -> DataFrame:
    """Read the commands of one kind, deduplicated because retries produce identical rows."""
    commands = model.filter_by_kind(read_table(spark, data_dir, "order_commands"), kind)
    return commands.select("command_id", "order_id", "kind", *fields).distinct()
