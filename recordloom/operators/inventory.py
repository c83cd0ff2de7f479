"""Stock reservation for individual order lines and whole orders."""

from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, when, xxhash64

from recordloom.functions.arrow_rows import iter_row_tuples
from recordloom.functions.rules import first_matching_label, is_not_true
from recordloom.operators.events import (
    INVENTORY_FAILED,
    INVENTORY_RESERVED,
    deterministic_event_id,
)
from recordloom.plans.components import connected_components
from recordloom.plans.counters import with_guarded_counter
from recordloom.plans.joins import flag_existing, lookup
from recordloom.plans.lineage import materialize, materialize_with_count
from recordloom.plans.scans import with_row_number, with_preceding_sum
from recordloom.plans.slices import Order, min_slice_rows
from recordloom.session import shuffle_partition_count

RESERVED = "reserved"
HEAD_LINES = 200_000

_QUEUE_ORDER = ["priority", "order_id"]


def available_stock(products: DataFrame) -> DataFrame:
    """Return each product's ``stock``, treating null and negative values as zero."""
    return products.select("product_id", greatest("stock", lit(0)).alias("stock"))


def allocate_stock(requests: DataFrame, stock: DataFrame, order_by: Order) -> DataFrame:
    """Allocate stock to each product's requests sequentially, adding ``outcome`` and ``stock_after``.

    A request gets its full ``quantity`` or nothing. Refusals consume no stock, so a later, smaller one may succeed.
    """
    quantity = col("quantity").cast("bigint")
    is_known_product = col("stock").isNotNull()
    allocations = with_guarded_counter(
        materialize(lookup(requests, stock, "product_id")),
        ["product_id"],
        order_by,
        start=col("stock"),
        step=when(quantity.between(1, col("stock")), -quantity),
        at_least=quantity,
    )
    outcome = first_matching_label(
        {
            "unknown_product": ~is_known_product,
            "bad_quantity": is_not_true(quantity >= 1),
            RESERVED: col("is_applied"),
            "refused": lit(True),
        }
    )
    stock_after = when(is_known_product, col("counter_after"))
    return allocations.select(
        *requests.columns, outcome.alias("outcome"), stock_after.alias("stock_after")
    )


def compute_order_demand(
    orders: DataFrame, lines: DataFrame, stock: DataFrame, priority: str
) -> DataFrame:
    """Return the ``units`` required per order and product, along with the product's ``stock``.

    ``priority`` names the column of ``orders`` that ranks competing orders, lowest value first.
    """
    demand = (
        lines.filter(col("quantity") > 0)
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    prioritized = lookup(
        demand,
        orders.select("order_id", col(priority).alias("priority")),
        "order_id",
        "inner",
    )
    return materialize(lookup(prioritized, stock, "product_id").fillna({"stock": 0}))


def reserve_orders(orders: DataFrame, demand: DataFrame) -> DataFrame:
    """Reserve stock by priority, then order ID, and return one result event per order.

    Reservation is all-or-nothing: an order succeeds only if earlier orders leave enough of every product it needs.
    Outcomes are therefore independent of later orders and of batch boundaries.
    """
    units = demand.groupBy("order_id").agg(F.sum("units").alias("units"))
    flagged = flag_existing(
        orders, _find_failed_orders(demand), "order_id", "_has_failed"
    )
    event_type = when(col("_has_failed"), INVENTORY_FAILED).otherwise(
        INVENTORY_RESERVED
    )
    return flagged.join(units, "order_id", "left").select(
        deterministic_event_id(event_type, col("order_id")).alias("event_id"),
        event_type.alias("event_type"),
        "order_id",
        "customer_id",
        coalesce("units", lit(0)).alias("units"),
    )


def reservations(demand: DataFrame, results: DataFrame) -> DataFrame:
    """Return the reserved units per order and product."""
    reserved = results.filter(col("event_type") == INVENTORY_RESERVED).select(
        "order_id"
    )
    return lookup(demand, reserved, "order_id", "semi").select(
        "order_id", "product_id", "units"
    )


def remaining_stock(stock: DataFrame, reserved: DataFrame) -> DataFrame:
    """Subtract the reserved ``units`` from the ``stock`` column of any DataFrame with a ``product_id``."""
    reserved_totals = reserved.groupBy("product_id").agg(F.sum("units").alias("_taken"))
    remaining = col("stock") - coalesce("_taken", lit(0))
    return (
        lookup(stock, reserved_totals, "product_id")
        .withColumn("stock", remaining)
        .drop("_taken")
    )


def build_compensation_requests(results: DataFrame) -> DataFrame:
    """Build a cancellation request for each order whose reservation failed."""
    failed = results.filter(col("event_type") == INVENTORY_FAILED)
    request_cols = lit("CancelOrder").alias("action"), col("event_id").alias(
        "caused_by"
    )
    return failed.select("order_id", "customer_id", *request_cols)


def _find_failed_orders(demand: DataFrame) -> DataFrame:
    """Find the orders that sequential allocation would reject, using parallel iterations.

    An order fails once it needs more than the stock left by the orders accepted so far. It is accepted once each
    of its products has enough stock for it and all pending orders ahead of it. The stock of a blocking product
    halves at least every two iterations, so convergence is fast unless orders form a long dependency chain across
    products. An iteration that makes little progress is therefore followed by a sequential pass over the head of
    each lane (queues that share no products). A remainder too small to parallelize is processed as a single lane.
    """
    failures = []
    pending = demand
    previous_count = float("inf")
    while True:
        failures.append(pending.filter(col("units") > col("stock")).select("order_id"))
        lines, count = _materialize_contended_lines(
            lookup(pending, failures[-1], "order_id", "anti")
        )
        is_small = count <= min_slice_rows(demand.sparkSession)
        if is_small or count > 0.75 * previous_count:
            heads = _allocate_lane_heads(
                lines.withColumn("lane", lit(0)) if is_small else _assign_lanes(lines),
                count,
            )
            failures.append(heads.filter("NOT wins").select("order_id"))
            if count <= HEAD_LINES:
                return reduce(DataFrame.union, failures)
            accepted = lookup(lines, heads.filter("wins"), "order_id", "semi")
            unresolved = lookup(lines, heads, "order_id", "anti")
        else:
            queued = with_preceding_sum(
                lines, ["product_id"], _QUEUE_ORDER, "units", "_ahead", row_count=count
            )
            blocked = (
                queued.filter(col("_ahead") + col("units") > col("stock"))
                .select("order_id")
                .distinct()
            )
            accepted, unresolved = (
                lookup(lines, blocked, "order_id", how) for how in ("anti", "semi")
            )
        pending = materialize(remaining_stock(unresolved, accepted))
        previous_count = count


def _materialize_contended_lines(lines: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the lines of products whose demand exceeds stock. Only these can block an order."""
    totals = lines.groupBy("product_id").agg(
        (F.sum("units") > F.min("stock")).alias("is_scarce")
    )
    return materialize_with_count(
        lookup(lines, totals.filter("is_scarce"), "product_id", "semi")
    )


def _assign_lanes(lines: DataFrame) -> DataFrame:
    """Add a ``lane`` partition key, based on connected components, so that no order or product spans two lanes."""
    min_products = lines.groupBy("order_id").agg(F.min("product_id").alias("other"))
    edges = (
        lookup(lines, min_products, "order_id")
        .select(col("product_id").alias("node"), "other")
        .distinct()
    )
    grouped = lookup(
        lines, connected_components(edges).toDF("product_id", "_group"), "product_id"
    )
    lane = pmod(
        xxhash64(coalesce("_group", "product_id")),
        lit(4 * shuffle_partition_count(lines.sparkSession)),
    )
    return grouped.select(*lines.columns, lane.alias("lane"))


def _allocate_lane_heads(lines: DataFrame, count: int) -> DataFrame:
    """Allocate stock to the complete orders in each lane's first ``HEAD_LINES`` lines, flagging success in ``wins``.

    The first order in a lane always succeeds.
    """
    limit = HEAD_LINES

    def allocate_lane(head: pa.Table) -> pa.Table:
        rows = iter_row_tuples(
            head.sort_by("place"), ["order_id", "product_id", "units", "stock"]
        )
        orders = [list(order) for _, order in groupby(rows, itemgetter(0))]
        remaining = {}
        results = []
        for order in orders if len(head) <= limit else orders[:-1] or orders:
            stock_after = {
                product: remaining.get(product, stock) - units
                for _, product, units, stock in order
            }
            if is_accepted := min(stock_after.values()) >= 0:
                remaining.update(stock_after)
            results.append({"order_id": order[0][0], "wins": is_accepted})
        return pa.Table.from_pylist(results)

    # Keep one line past the limit to detect that the last order may be truncated.
    heads = with_row_number(
        lines, ["lane"], [*_QUEUE_ORDER, "product_id"], "place", count
    ).filter(col("place") <= limit + 1)
    return materialize(
        heads.groupBy("lane").applyInArrow(
            allocate_lane, "order_id bigint, wins boolean"
        )
    )
