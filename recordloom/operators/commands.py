"""Validate order commands and apply them to order headers and lines.

Commands have sequential semantics, but no task iterates over an order's commands. An order has at most three state
transitions: creation, first line and submission. An aggregation finds the lowest qualifying command id for each
transition, and every command is then validated by comparing its id with those ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from recordloom.functions import money
from recordloom.functions.rules import first_matching_label, is_not_true
from recordloom.operators.events import ORDER_SUBMITTED, deterministic_event_id
from recordloom.operators.orders import (
    DRAFT,
    SUBMITTED,
    normalize_money,
    summarize_orders,
)
from recordloom.operators.relational import assign_serial_ids
from recordloom.operators.validation import (
    REJECT_REASON,
    accepted,
    null_if_rejected,
    filter_rejected_rows,
    with_reject_reason,
    filter_valid_rows,
)
from recordloom.plans.counters import with_guarded_counter
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.picking import first_per_key
from recordloom.plans.scans import with_preceding_max

CREATE = "Create"
ADD_LINE = "AddLine"
CHANGE_QUANTITY = "ChangeQuantity"
SUBMIT = "Submit"


def filter_by_kind(commands: DataFrame, kind: str) -> DataFrame:
    """Return the commands of the given kind."""
    return commands.filter(col("kind") == kind)


def summarize_referenced_orders(
    commands: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Run ``summarize_orders`` on only the orders that the commands reference, which are usually a small subset."""
    order_ids = commands.select("order_id").distinct()
    return summarize_orders(
        *(lookup(table, order_ids, "order_id", "semi") for table in (headers, lines))
    )


def validate_added_lines(commands: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate each AddLine command independently against the stored orders, and add a subtotal if accepted."""
    normalized = normalize_money(_with_order(commands, headers), "amount", "currency")
    validated = with_reject_reason(normalized, _add_line_reject_conditions())
    return validated.withColumn(
        "subtotal",
        null_if_rejected(money.subtotal(col("unit_amount"), col("quantity"))),
    )


def validate_quantity_changes(
    commands: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Validate ChangeQuantity commands, and record the old and new quantity for each accepted change."""
    enriched = _with_line(_with_order(commands, headers), lines)
    validated = materialize(
        with_reject_reason(enriched, _change_quantity_reject_conditions()).select(
            "command_id",
            "order_id",
            "line_id",
            REJECT_REASON,
            col("quantity").alias("new_quantity"),
            "_stored",
        )
    )
    changes = accepted(validated)
    with_previous = with_preceding_max(
        changes,
        ["line_id"],
        ["command_id"],
        struct("command_id", "new_quantity"),
        "_previous",
    )
    last_changes = changes.groupBy("line_id").agg(F.max("command_id").alias("_last"))
    applied = lookup(with_previous, last_changes, "line_id").select(
        "command_id",
        "order_id",
        "line_id",
        coalesce("_previous.new_quantity", "_stored").alias("old_quantity"),
        "new_quantity",
        (col("command_id") == col("_last")).alias("is_final"),
    )
    rejected = filter_rejected_rows(validated).drop("new_quantity", "_stored")
    return rejected.unionByName(applied, allowMissingColumns=True).fillna(
        {"is_final": False}
    )


def validate_submissions(commands: DataFrame, summaries: DataFrame) -> DataFrame:
    """Validate Submit commands against ``summarize_orders`` output. Only an order's first valid Submit is accepted."""
    enriched = _with_order(commands, summaries)
    has_lines = col("_order.line_count") > 0
    validated = with_reject_reason(
        _propagate_submitted_status(enriched, has_lines),
        _submit_reject_conditions(has_lines),
    )
    return validated.select(*commands.columns, REJECT_REASON)


def validate_commands(
    commands: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    changeable_lines: DataFrame | None = None,
) -> DataFrame:
    """Validate commands of all kinds as if each order's commands were applied sequentially by command id.

    ChangeQuantity may reference any of ``changeable_lines``, which defaults to all stored lines.
    """
    enriched = _with_order(
        commands, _stored_and_created_orders(commands, headers, lines)
    )
    enriched = _with_line(
        enriched, lines if changeable_lines is None else changeable_lines
    )
    created_by = col("_order.created_by")
    state_as_of_command = {
        "_order": when(is_not_true(col("command_id") <= created_by), col("_order")),
        "_stored": when(created_by.isNull(), col("_stored")),
    }
    enriched = materialize(enriched.withColumns(state_as_of_command))

    valid_additions = filter_valid_rows(
        filter_by_kind(enriched, ADD_LINE), _add_line_reject_conditions()
    )
    first_lines = valid_additions.groupBy("order_id").agg(
        F.min("command_id").alias("_first_line")
    )
    has_lines = (col("_order.line_count") > 0) | (
        col("command_id") > col("_first_line")
    )
    enriched = _propagate_submitted_status(
        lookup(enriched, first_lines, "order_id"), has_lines
    )

    reject_conditions_by_kind = {
        CREATE: {
            "order_exists": col("_order").isNotNull(),
            **_create_reject_conditions(),
        },
        ADD_LINE: _add_line_reject_conditions(),
        CHANGE_QUANTITY: _change_quantity_reject_conditions(),
        SUBMIT: _submit_reject_conditions(has_lines),
    }
    reason = when(~col("kind").isin(*reject_conditions_by_kind), "unknown_kind")
    for kind, reject_conditions in reject_conditions_by_kind.items():
        reason = reason.when(
            col("kind") == kind, first_matching_label(reject_conditions)
        )
    return enriched.select(*commands.columns, reason.alias(REJECT_REASON))


def upsert_headers(headers: DataFrame, accepted_commands: DataFrame) -> DataFrame:
    """Insert headers for newly created orders, then apply the accepted commands to both stored and new headers."""
    new_headers = filter_by_kind(accepted_commands, CREATE).select(
        "order_id",
        "customer_id",
        money.currency_code(col("currency")).alias("currency"),
        lit(DRAFT).alias("order_status"),
        col("issued_at").alias("created_at"),
        lit(0).alias("row_version"),
    )
    return update_existing_headers(
        headers.unionByName(new_headers, allowMissingColumns=True), accepted_commands
    )


def update_existing_headers(
    headers: DataFrame, accepted_commands: DataFrame
) -> DataFrame:
    """Apply accepted commands to existing headers. Each command increments its order's version by one."""
    command_stats = accepted_commands.groupBy("order_id").agg(
        count("*").alias("_commands"),
        F.max(when(col("kind") == SUBMIT, col("issued_at"))).alias("_submitted"),
    )
    updates = {
        "order_status": when(col("_submitted").isNotNull(), SUBMITTED).otherwise(
            col("order_status")
        ),
        "submitted_at": coalesce("_submitted", "submitted_at"),
        "row_version": col("row_version") + coalesce("_commands", lit(0)),
    }
    return (
        headers.join(command_stats, "order_id", "left")
        .withColumns(updates)
        .select(*headers.columns)
    )


def apply_line_commands(lines: DataFrame, accepted_commands: DataFrame) -> DataFrame:
    """Apply accepted commands to the lines. A new order starts empty, so ``stray_lines`` are dropped."""
    retained = lookup(
        lines,
        filter_by_kind(accepted_commands, CREATE).select("order_id"),
        "order_id",
        "anti",
    )
    return with_quantities(
        retained, get_latest_quantities(accepted_commands)
    ).unionByName(build_added_lines(accepted_commands, taken_ids=lines))


def build_added_lines(accepted_commands: DataFrame, taken_ids: DataFrame) -> DataFrame:
    """Build lines for accepted AddLine commands, assigning ids in command order above the highest in ``taken_ids``."""
    additions = normalize_money(
        filter_by_kind(accepted_commands, ADD_LINE), "amount", "currency"
    )
    with_ids = assign_serial_ids(additions, taken_ids, "line_id", ["command_id"])
    return with_ids.select(
        "line_id", "order_id", "product_id", "quantity", "unit_amount", "unit_currency"
    )


def get_latest_quantities(accepted_commands: DataFrame) -> DataFrame:
    """Return the ``new_quantity`` from the latest accepted change to each line."""
    latest_quantity = max_by("quantity", "command_id").alias("new_quantity")
    return (
        filter_by_kind(accepted_commands, CHANGE_QUANTITY)
        .groupBy("line_id")
        .agg(latest_quantity)
    )


def stray_lines(lines: DataFrame, accepted_commands: DataFrame) -> DataFrame:
    """Return orphaned stored lines whose order id now belongs to a newly created order."""
    return lookup(
        lines,
        filter_by_kind(accepted_commands, CREATE).select("order_id"),
        "order_id",
        "semi",
    )


def with_quantities(
    lines: DataFrame, quantities: DataFrame, how: str = "left"
) -> DataFrame:
    """Set each line's quantity to its ``new_quantity``, if any. An inner join returns only the matched lines."""
    joined = lines.join(quantities.select("line_id", "new_quantity"), "line_id", how)
    return joined.withColumn("quantity", coalesce("new_quantity", "quantity")).select(
        *lines.columns
    )


def build_submission_events(
    accepted_commands: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Build one outbox record per accepted Submit. Submitted orders are immutable, so events use the final total."""
    submissions = filter_by_kind(accepted_commands, SUBMIT).select(
        "command_id", "order_id", col("issued_at").alias("occurred_at")
    )
    return submissions.join(summaries, "order_id").select(
        deterministic_event_id(
            lit(ORDER_SUBMITTED), col("order_id"), col("command_id")
        ).alias("event_id"),
        lit(ORDER_SUBMITTED).alias("event_type"),
        "command_id",
        "order_id",
        "occurred_at",
        "customer_id",
        "currency",
        "total",
    )


def validate_expected_versions(updates: DataFrame, headers: DataFrame) -> DataFrame:
    """Enforce optimistic concurrency: an update is applied only if its expected version is the order's current one."""
    versioned = materialize(
        lookup(updates, headers.select("order_id", "row_version"), "order_id")
    )
    order_exists = col("row_version").isNotNull()
    expected_version = col("expected_version")
    with_counter = with_guarded_counter(
        versioned,
        ["order_id"],
        ["command_id"],
        start=col("row_version"),
        step=when(expected_version >= col("row_version"), 1),
        at_least=expected_version,
        at_most=expected_version,
    )
    outcome = (
        when(~order_exists, "unknown_order")
        .when(col("is_applied"), "applied")
        .otherwise("conflict")
    )
    version_after = when(order_exists, col("counter_after"))
    return with_counter.select(
        *updates.columns, outcome.alias("outcome"), version_after.alias("version_after")
    )


def with_final_versions(headers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set each order's ``row_version`` to the version after its last applied update."""
    versions = outcomes.groupBy("order_id").agg(F.max("version_after").alias("_final"))
    updated = headers.join(versions, "order_id", "left").withColumn(
        "row_version", coalesce("_final", "row_version")
    )
    return updated.drop("_final")


def validate_retries(
    outcomes: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Validate conflicts from ``validate_expected_versions`` as if retried, in order, after the applied updates.

    The order may have changed since the first attempt, so a retry must pass the business rules again rather than
    overwrite it.
    """
    sort_key = struct(
        (col("outcome") == "conflict").alias("is_retry"), col("command_id").alias("id")
    )
    queue = outcomes.filter(col("outcome") != "unknown_order").withColumn(
        "command_id", sort_key
    )
    retries = validate_commands(materialize(queue), headers, lines).filter(
        "command_id.is_retry"
    )
    return retries.withColumn("command_id", col("command_id.id"))


def _stored_and_created_orders(
    commands: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the referenced stored orders, plus an empty draft per new order, ``created_by`` its first valid Create."""
    valid_creates = filter_valid_rows(
        filter_by_kind(commands, CREATE), _create_reject_conditions()
    ).select(
        "order_id",
        col("command_id").alias("created_by"),
        money.currency_code(col("currency")).alias("currency"),
        col("issued_at").alias("created_at"),
    )
    new_orders = first_per_key(valid_creates, ["order_id"], ["created_by"]).join(
        headers, "order_id", "anti"
    )
    drafts = new_orders.withColumns(
        {"order_status": lit(DRAFT), "line_count": lit(0), "is_mixed": lit(False)}
    )
    return summarize_referenced_orders(commands, headers, lines).unionByName(
        drafts, allowMissingColumns=True
    )


def _with_order(commands: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the command's order as the struct ``_order``, which is null if the order does not exist."""
    order_columns = [
        "currency",
        "order_status",
        "created_at",
        "line_count",
        "is_mixed",
        "created_by",
    ]
    order = struct(*(name for name in order_columns if name in orders.columns))
    return lookup(
        commands, orders.select("order_id", order.alias("_order")), "order_id"
    )


def _with_line(commands: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the quantity of the command's line as ``_stored``, which is null unless the line belongs to its order."""
    join_keys = ["order_id", "line_id"]
    return lookup(
        commands, lines.select(*join_keys, col("quantity").alias("_stored")), join_keys
    )


def _propagate_submitted_status(enriched: DataFrame, has_lines: Column) -> DataFrame:
    """Mark ``_order`` as submitted for all commands after the order's first valid Submit."""
    valid_submits = filter_valid_rows(
        filter_by_kind(enriched, SUBMIT), _submit_reject_conditions(has_lines)
    )
    submissions = valid_submits.groupBy("order_id").agg(
        F.min("command_id").alias("_submitted_by")
    )
    status = when(col("command_id") > col("_submitted_by"), SUBMITTED).otherwise(
        col("_order.order_status")
    )
    updated_order = col("_order").withField("order_status", status)
    return lookup(enriched, submissions, "order_id").withColumn("_order", updated_order)


def _draft_reject_conditions() -> dict[str, Column]:
    return {
        "unknown_order": col("_order").isNull(),
        "not_draft": col("_order.order_status") != DRAFT,
    }


def _create_reject_conditions() -> dict[str, Column]:
    return {
        "no_customer": col("customer_id").isNull(),
        **money.currency_error_conditions(col("currency")),
    }


def _add_line_reject_conditions() -> dict[str, Column]:
    return {
        **money.money_error_conditions(col("amount"), col("currency")),
        **_draft_reject_conditions(),
        "currency_mismatch": money.currency_code(col("currency"))
        != col("_order.currency"),
        "bad_quantity": is_not_true(col("quantity") >= 1),
        "no_product": col("product_id").isNull(),
    }


def _change_quantity_reject_conditions() -> dict[str, Column]:
    return {
        **_draft_reject_conditions(),
        "unknown_line": col("_stored").isNull(),
        "bad_quantity": is_not_true(col("quantity") >= 1),
    }


def _submit_reject_conditions(has_lines: Column) -> dict[str, Column]:
    return {
        **_draft_reject_conditions(),
        "no_lines": is_not_true(has_lines),
        "before_creation": col("issued_at") < col("_order.created_at"),
        "mixed_currency": col("_order.is_mixed"),
    }
