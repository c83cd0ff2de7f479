"""Event log operators: delivery deduplication, public events, counters and reconciliation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    greatest,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from recordloom.functions.digests import sha256_hex
from recordloom.functions.rules import all_matching_labels, first_matching_label
from recordloom.functions.times import (
    interval_start,
    micros_between,
    format_round_trip,
    utc_date,
)
from recordloom.operators.orders import DRAFT, SUBMITTED
from recordloom.operators.relational import sum_or_zero
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.picking import first_per_key

ORDER_CREATED = "OrderCreated"
ORDER_SUBMITTED = "OrderSubmitted"
ORDER_CANCELLED = "OrderCancelled"
INVENTORY_RESERVED = "InventoryReserved"
INVENTORY_FAILED = "InventoryReservationFailed"
PAYMENT_AUTHORIZED = "PaymentAuthorized"

PUBLIC_TYPES = (ORDER_SUBMITTED, INVENTORY_RESERVED, INVENTORY_FAILED)
PUBLIC_VERSION = "v1"
# Event content fields, excluding delivery metadata.
EVENT_FIELDS = [
    *("event_type", "order_id", "customer_id", "occurred_at"),
    *("quantity_delta", "total", "flags", "schema_version", "payload"),
]
LAG_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
LAG_ACCURACY = 10_000


def deterministic_event_id(*key_parts: Column) -> Column:
    """Hash the columns that identify an event's cause into an ID, so job retries are idempotent."""
    return sha256_hex(concat_ws(":", *key_parts))


def deduplicate_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return the first delivery of each event, with its event ID, delivery ID and the given columns."""
    return first_per_key(
        deliveries.select("event_id", "delivery_id", *columns),
        ["event_id"],
        ["delivery_id"],
    )


def is_pending_publication() -> Column:
    """Return a predicate matching public events that have not been published yet."""
    return col("published_at").isNull() & col("event_type").isin(*PUBLIC_TYPES)


def to_public_events(events: DataFrame) -> DataFrame:
    """Project events to the minimal, versioned public schema, which omits the payload."""
    return events.select(
        "event_id",
        concat("event_type", lit(f".{PUBLIC_VERSION}")).alias("event_name"),
        "order_id",
        "customer_id",
        "total.amount",
        "total.currency",
        format_round_trip(col("occurred_at")).alias("occurred_utc"),
    )


def outbox_backlog(events: DataFrame, interval: timedelta) -> DataFrame:
    """Compute ``recorded`` and ``sent`` counts and the closing ``backlog`` per public event type and interval.

    Send times are clamped to be no earlier than record times, to tolerate clock skew. The running sum processes
    one row per non-empty interval, regardless of the size of the log.
    """
    public_events = events.filter(col("event_type").isin(*PUBLIC_TYPES))
    recorded_at = col("received_at")
    sent_at = greatest("published_at", "received_at")
    times = array(recorded_at, when(col("published_at").isNotNull(), sent_at))
    steps = public_events.select(
        "event_type", recorded_at, posexplode(times).alias("step", "at")
    ).dropna(subset="at")
    is_sent = col("step") == 1
    interval_stats = steps.groupBy(
        "event_type", interval_start(col("at"), interval).alias("interval_start")
    ).agg(
        count_if(~is_sent).alias("recorded"),
        count_if(is_sent).alias("sent"),
        F.max(when(is_sent, micros_between(recorded_at, col("at")))).alias(
            "longest_wait_us"
        ),
    )
    running_window = Window.partitionBy("event_type").orderBy("interval_start")
    return interval_stats.withColumn(
        "backlog", F.sum(col("recorded") - col("sent")).over(running_window)
    )


def audit_redeliveries(deliveries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per redelivery, with its delay and ``changed_fields`` relative to the first delivery.

    Duplicates are detected by event ID alone, so the full set of fields is aggregated only for redelivered events.
    """
    duplicate_ids = materialize(
        deliveries.groupBy("event_id")
        .count()
        .filter(col("count") > 1)
        .select("event_id")
    )
    columns = ["delivery_id", "received_at", *fields]
    duplicates = materialize(
        lookup(
            deliveries.select("event_id", *columns), duplicate_ids, "event_id", "semi"
        )
    )
    originals = duplicates.groupBy("event_id").agg(
        min_by(struct(*columns), "delivery_id").alias("first")
    )
    first = col("first")
    redeliveries = lookup(duplicates, originals, "event_id", "inner").filter(
        col("delivery_id") > first["delivery_id"]
    )
    return redeliveries.select(
        "delivery_id",
        "event_id",
        first["delivery_id"].alias("first_delivery_id"),
        micros_between(first["received_at"], col("received_at")).alias("delay_us"),
        all_matching_labels(
            {name: ~col(name).eqNullSafe(first[name]) for name in fields}
        ).alias("changed_fields"),
    )


def fold_counters(
    df: DataFrame, keys: Sequence[str], delta_col: str, flags_col: str
) -> DataFrame:
    """Aggregate increments, decrements, the net change and the bitwise OR and AND of the flags per key."""
    delta = col(delta_col).cast("bigint")
    return df.groupBy(*keys).agg(
        sum_or_zero(when(delta > 0, delta)).alias("increments"),
        sum_or_zero(when(delta < 0, -delta)).alias("decrements"),
        sum_or_zero(delta).alias("net_units"),
        sum_or_zero(delta).try_cast("int").isNull().alias("overflows_int"),
        bit_or(flags_col).alias("any_flags"),
        bit_and(flags_col).alias("all_flags"),
    )


def lag_percentiles(deliveries: DataFrame) -> DataFrame:
    """Approximate delivery lag percentiles per UTC day and event type, using mergeable sketches to avoid a sort."""
    lag = micros_between(col("occurred_at"), col("received_at"))
    summary = deliveries.groupBy(
        utc_date(col("received_at")).alias("received_date"), "event_type"
    ).agg(
        F.count("*").alias("deliveries"),
        F.max(lag).alias("max_lag_us"),
        percentile_approx(lag, list(LAG_QUANTILES.values()), LAG_ACCURACY).alias(
            "_quantiles"
        ),
    )
    quantiles = {
        name: col("_quantiles")[index] for index, name in enumerate(LAG_QUANTILES)
    }
    return summary.withColumns(quantiles).drop("_quantiles")


def reconcile_submissions(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Return orders whose stored state disagrees with their OrderSubmitted events, labeled with a ``finding``."""
    submissions = (
        events.filter(col("event_type") == ORDER_SUBMITTED)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("occurred_at").alias("first_event_at"),
        )
    )
    status = col("order_status")
    count = coalesce("event_count", lit(0))
    finding = first_matching_label(
        {
            "unknown_order": status.isNull(),
            "lost_event": (status == SUBMITTED) & (count == 0),
            "phantom_event": (status == DRAFT) & (count > 0),
            "double_event": count > 1,
            "time_mismatch": (status == SUBMITTED)
            & ~col("submitted_at").eqNullSafe(col("first_event_at")),
        }
    )
    joined = headers.join(submissions, "order_id", "full")
    labeled = joined.select(
        "order_id",
        finding.alias("finding"),
        status,
        count.alias("event_count"),
        "first_event_at",
    )
    return labeled.filter(col("finding").isNotNull())
