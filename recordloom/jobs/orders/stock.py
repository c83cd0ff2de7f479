"""Stock reservation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordloom.operators import inventory
from recordloom.operators.commands import ADD_LINE, filter_by_kind
from recordloom.operators.orders import SUBMITTED
from recordloom.plans.joins import lookup
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table, read_tables
from recordloom.streaming.feeds import replay_table
from recordloom.streaming.guards import guard_stock


def reserve_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate product stock to the lines of submitted orders in FIFO order."""
    headers, lines, products = read_tables(
        spark, data_dir, "order_headers", "order_lines", "products"
    )
    submitted = headers.filter(col("order_status") == SUBMITTED)
    requests = lookup(lines, submitted, "order_id", "inner").select(
        "line_id", "product_id", "quantity", "submitted_at"
    )
    allocations = inventory.allocate_stock(
        requests, inventory.available_stock(products), ["submitted_at", "line_id"]
    )
    return allocations.select("line_id", "product_id", "outcome", "stock_after")


def hold_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Reserve stock for each streamed AddLine command in arrival order until the product's stock is exhausted.

    Rerun with the same ``output_dir`` to resume after an interruption or to process new commands.
    """
    output = Output(spark, output_dir)
    columns = ["kind", "product_id", "quantity"]
    commands = replay_table(
        output, data_dir, "order_commands", "command_id", columns, batches
    )
    stock = inventory.available_stock(read_table(spark, data_dir, "products"))
    return guard_stock(
        filter_by_kind(commands, ADD_LINE).drop("kind"), output, "command_id", stock
    )


def fulfil_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reserve stock for each submitted order on an all-or-nothing basis and return its units and outcome.

    The ``result_events``, the ``reservations``, the remaining ``stock`` and the ``compensations`` for failed orders
    are published in one commit.
    """
    headers, lines, products = read_tables(
        spark, data_dir, "order_headers", "order_lines", "products"
    )
    orders = headers.filter(col("order_status") == SUBMITTED)
    stock = inventory.available_stock(products)
    demand = inventory.compute_order_demand(
        orders, lines, stock, priority="submitted_at"
    )
    with Output(spark, output_dir).commit() as txn:
        results = txn.write("result_events", inventory.reserve_orders(orders, demand))
        reservations = inventory.reservations(demand, results)
        txn.write_all(
            {
                "reservations": reservations,
                "stock": inventory.remaining_stock(stock, reservations),
                "compensations": inventory.build_compensation_requests(results),
            }
        )
    return results.select("order_id", "units", col("event_type").alias("outcome"))
