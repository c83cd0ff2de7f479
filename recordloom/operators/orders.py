"""Order operators: totals, tax, nesting and flattening, and external feed normalization."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from recordloom.functions import money
from recordloom.functions.rules import decode, is_not_true
from recordloom.functions.times import ntz_to_utc
from recordloom.operators.validation import (
    REJECT_REASON,
    null_if_rejected,
    with_reject_reason,
)
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.scans import with_row_number

DRAFT = "Draft"
SUBMITTED = "Submitted"
CANCELLED = "Cancelled"
FEED_STATUSES = {"O": DRAFT, "F": SUBMITTED, "P": CANCELLED}
FEED_AMOUNT_LIMIT = 1e15


def normalize_money(df: DataFrame, amount_col: str, currency_col: str) -> DataFrame:
    """Add ``unit_amount`` rounded to cents and an uppercase ``unit_currency``, or a reject reason for invalid rows."""
    validated = with_reject_reason(
        df, money.money_error_conditions(col(amount_col), col(currency_col))
    )
    return validated.withColumns(
        {
            "unit_amount": null_if_rejected(money.round_half_even(col(amount_col))),
            "unit_currency": null_if_rejected(money.currency_code(col(currency_col))),
        }
    )


def convert_lines_to_minor_units(
    lines: DataFrame, places: Mapping[str, int]
) -> DataFrame:
    """Add each line's ``currency``, ``decimal_places`` and unit price in minor units, or a reject reason."""
    amount = col("unit_amount")
    currency = col("currency")
    reject_rules = {
        **money.money_error_conditions(amount, col("unit_currency")),
        "bad_quantity": is_not_true(col("quantity") >= 1),
    }
    validated = with_reject_reason(lines, reject_rules).withColumn(
        "currency", money.currency_code(col("unit_currency"))
    )
    return validated.withColumns(
        {
            "decimal_places": money.get_decimal_places(currency, places),
            "unit_minor": money.to_minor_units(amount, currency, places),
        }
    )


def sum_minor_unit_totals(converted_lines: DataFrame) -> DataFrame:
    """Compute the exact total in minor units and the rounding difference per order and currency."""
    places = col("decimal_places")
    quantity = col("quantity")
    minor_unit_value = decode(places, {0: Decimal("1.0"), 1: Decimal("0.1")})
    difference = (col("unit_minor") * minor_unit_value - col("unit_amount")).cast(
        "decimal(3,2)"
    )
    return converted_lines.groupBy("order_id", "currency", places).agg(
        count("*").alias("line_count"),
        F.sum(col("unit_minor") * quantity).cast("decimal(38,0)").alias("total_minor"),
        money.total_or_zero(F.sum(difference * quantity)).alias("rounding_difference"),
    )


def summarize_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count``, ``total``, ``is_mixed`` and ``has_bad_line`` to every header.

    Lines are aggregated per order before the join. The total is null if any line's currency differs from the header's.
    """
    per_order = lines.groupBy("order_id").agg(
        count("*").alias("_lines"),
        F.sum(col("unit_amount") * col("quantity")).alias("_amount"),
        bool_or((col("quantity") < 1) | (col("unit_amount") < 0)).alias("_is_bad"),
        F.min("unit_currency").alias("_first_currency"),
        F.max("unit_currency").alias("_last_currency"),
    )
    is_mismatch = (col("_first_currency") != col("currency")) | (
        col("_last_currency") != col("currency")
    )
    is_mixed = coalesce(is_mismatch, lit(False))
    return headers.join(per_order, "order_id", "left").select(
        *headers.columns,
        coalesce("_lines", lit(0)).alias("line_count"),
        when(~is_mixed, money.total_or_zero(col("_amount"))).alias("total"),
        is_mixed.alias("is_mixed"),
        coalesce("_is_bad", lit(False)).alias("has_bad_line"),
    )


def order_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order's total in its own currency, or a null total with a reject reason."""
    reject_rules = {"mixed_currency": col("is_mixed"), "bad_line": col("has_bad_line")}
    return with_reject_reason(summarize_orders(headers, lines), reject_rules).select(
        "order_id",
        "customer_id",
        "currency",
        "line_count",
        null_if_rejected(col("total")).alias("total"),
        REJECT_REASON,
    )


def gross_prices(lines: DataFrame, tax_rate: Decimal) -> DataFrame:
    """Add the tax-inclusive ``gross_unit`` and ``gross_line``, with enough decimal scale to avoid rounding."""
    factor = money.tax_factor(tax_rate)
    scale = 2 + max(2, -tax_rate.as_tuple().exponent)
    gross_unit = (col("unit_amount") * factor).cast(f"decimal({18 + scale},{scale})")
    gross_line = (gross_unit * col("quantity")).cast(f"decimal(38,{scale})")
    return lines.withColumns({"gross_unit": gross_unit, "gross_line": gross_line})


def nest_orders(
    headers: DataFrame, lines: DataFrame, lines_per_record: int | None = None
) -> DataFrame:
    """Return one record per order, with its lines nested in ``order_items`` and sorted by line ID.

    If ``lines_per_record`` is set, orders that exceed it are split into multiple records that repeat the header
    and are numbered by a 0-based ``part_no``. The lines of all other orders are shuffled only once.
    """
    price = struct(
        col("unit_amount").alias("amount"), col("unit_currency").alias("currency")
    )
    item = struct("line_id", "product_id", "quantity", price.alias("unit_price"))
    items = sort_array(collect_list(item)).alias("order_items")
    sizes = lines.groupBy("order_id").count()
    large_orders = (
        materialize(sizes.filter(col("count") > lines_per_record))
        if lines_per_record
        else sizes.limit(0)
    )

    # Repartition first, since map-side partial aggregation of collect_list would not reduce the shuffle size.
    item_lists = (
        lookup(lines, large_orders, "order_id", "anti")
        .repartition("order_id")
        .groupBy("order_id")
        .agg(items)
    )
    small_orders = headers.join(large_orders, "order_id", "anti").withColumn(
        "part_no", lit(0).cast("bigint")
    )
    unsplit = small_orders.join(item_lists, "order_id", "left")
    unsplit = unsplit.withColumn("order_items", coalesce("order_items", array()))
    if large_orders.isEmpty():
        return unsplit

    numbered = with_row_number(
        lookup(lines, large_orders, "order_id", "semi"),
        ["order_id"],
        ["line_id"],
        "_position",
    )
    part_no = floor((col("_position") - 1) / lines_per_record).alias("part_no")
    return unsplit.unionByName(
        lookup(
            numbered.groupBy("order_id", part_no).agg(items),
            headers,
            "order_id",
            "inner",
        )
    )


def merge_order_parts(nested: DataFrame) -> DataFrame:
    """Merge split orders for consumers that need exactly one row per order. A merged row can grow up to 2 GB."""
    split_order_ids = nested.filter(col("part_no") == 1).select("order_id")
    if split_order_ids.isEmpty():
        return nested.drop("part_no")
    parts = sort_array(collect_list(struct("part_no", "order_items")))
    header_cols = nested.drop("part_no", "order_items").columns
    split_orders = nested.join(split_order_ids, "order_id", "semi").groupBy(
        *header_cols
    )
    merged = split_orders.agg(flatten(parts["order_items"]).alias("order_items"))
    return (
        nested.join(split_order_ids, "order_id", "anti")
        .drop("part_no")
        .unionByName(merged)
    )


def flatten_orders(nested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten nested orders into header and line DataFrames."""
    lines = nested.select("order_id", inline("order_items")).select(
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        col("unit_price.amount").alias("unit_amount"),
        col("unit_price.currency").alias("unit_currency"),
    )
    return nested.filter(col("part_no") == 0).drop("part_no", "order_items"), lines


def normalize_feed(
    feed: DataFrame, currency: str, status_mapping: Mapping[str, str] = FEED_STATUSES
) -> DataFrame:
    """Add the internal order columns to external feed records, or a reject reason if a record cannot be mapped."""
    status = decode(col("o_orderstatus"), status_mapping)
    price = col("o_totalprice")
    reject_rules = {
        "no_customer": col("o_custkey").isNull(),
        "unknown_status": status.isNull(),
        "bad_amount": is_not_true((price >= 0) & (price < FEED_AMOUNT_LIMIT)),
        "no_date": col("o_orderdate").isNull(),
    }
    mapped_cols = {
        "customer_id": col("o_custkey"),
        "order_status": status,
        # The cast uses the double's shortest decimal representation, so 2.345 is an exact tie when rounding.
        "amount": money.round_half_even(price.try_cast("decimal(38,22)")),
        "currency": lit(currency),
        "created_at": ntz_to_utc(col("o_orderdate")),
    }
    validated = with_reject_reason(feed, reject_rules).withColumn(
        "order_id", col("o_orderkey")
    )
    return validated.withColumns(
        {name: null_if_rejected(value) for name, value in mapped_cols.items()}
    )
