"""Jobs that compute order totals and prices and convert orders between formats."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordloom.functions.money import CURRENCY_DECIMAL_PLACES
from recordloom.operators import orders
from recordloom.operators.validation import REJECT_REASON, route_to_table
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table, read_tables

_LOCAL_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "amount",
    "currency",
    "created_at",
]


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's exact total in its currency, or a reason if it has invalid or foreign-currency lines."""
    return orders.order_totals(
        *read_tables(spark, data_dir, "order_headers", "order_lines")
    )


def gross_prices(
    spark: SparkSession, data_dir: str, rate: Decimal = Decimal("0.13")
) -> DataFrame:
    """Add tax to every order line without rounding. A rate outside 0 to 1 is rejected before any data is read."""
    priced = orders.gross_prices(read_table(spark, data_dir, "order_lines"), rate)
    return priced.select(
        "line_id",
        "unit_currency",
        col("unit_amount").alias("net_unit"),
        "gross_unit",
        "gross_line",
    )


def restate_money(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decimal_places: Mapping[str, int] = CURRENCY_DECIMAL_PLACES,
) -> DataFrame:
    """Migrate two-decimal prices to each currency's minor unit and report the rounding difference per order.

    ``decimal_places`` overrides the default of two per currency. The converted ``lines`` and the ``quarantine`` of
    lines with a negative price, an invalid currency or a quantity below 1 are published in one commit.
    """
    lines = read_table(spark, data_dir, "order_lines")
    table_columns = {
        "lines": [
            *lines.drop("unit_currency").columns,
            "currency",
            "decimal_places",
            "unit_minor",
        ],
        "quarantine": [*lines.columns, REJECT_REASON],
    }
    with Output(spark, output_dir).commit() as txn:
        written = txn.write_routed(
            orders.convert_lines_to_minor_units(lines, decimal_places),
            route_to_table("lines"),
            table_columns,
        )
    return orders.sum_minor_unit_totals(written["lines"])


def nest_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lines_per_record: int | None = None,
) -> DataFrame:
    """Publish each order with its lines as one ``nested`` record, plus the re-flattened ``orders`` and ``lines``.

    Each record must fit in a single task. Set ``lines_per_record`` to split larger orders into multiple records,
    numbered by ``part_no``; this does not affect the returned rows.
    """
    headers, lines = read_tables(spark, data_dir, "order_headers", "order_lines")
    with Output(spark, output_dir).commit() as txn:
        nested = txn.write(
            "nested", orders.nest_orders(headers, lines, lines_per_record)
        )
        flat_headers, flat_lines = orders.flatten_orders(nested)
        txn.write_all({"orders": flat_headers, "lines": flat_lines})
    return orders.merge_order_parts(nested).select(
        "order_id", "customer_id", "currency", "order_status", "order_items"
    )


def translate_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    currency: str = "CNY",
) -> DataFrame:
    """Map an external feed to the local ``orders`` schema and ``quarantine`` invalid rows with their source fields."""
    feed = read_table(spark, data_dir, "orders")
    table_columns = {
        "orders": _LOCAL_ORDER_COLUMNS,
        "quarantine": [*feed.columns, REJECT_REASON],
    }
    with Output(spark, output_dir).commit() as txn:
        written = txn.write_routed(
            orders.normalize_feed(feed, currency),
            route_to_table("orders"),
            table_columns,
        )
    rejected = written["quarantine"].select(
        col("o_orderkey").alias("order_id"), REJECT_REASON
    )
    return written["orders"].unionByName(rejected, allowMissingColumns=True)
