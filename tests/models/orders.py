"""Pure-Python reference models for order command processing and stock reservation."""

import re
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal, localcontext
from types import SimpleNamespace

from tests.models.common import trim
from tests.support.tables import START_TIME, load, load_deduplicated


def process_order_commands(data_dir):
    return [
        _summarize_order(order)
        for order in _replay_commands(data_dir, on_submit=lambda order: None)
    ]


def run_order_flow(data_dir):
    stock = get_stock_levels(data_dir)

    def reserve(order):
        requested = sum_quantity_by_product(order.lines)
        if all(units <= stock[product] for product, units in requested.items()):
            stock.subtract(requested)
            order.saga_state = "completed"
        else:
            order.order_status, order.saga_state = "Cancelled", "compensate"

    return [
        (*_summarize_order(order), getattr(order, "saga_state", None))
        for order in _replay_commands(data_dir, reserve)
    ]


def apply_versioned(data_dir):
    versions = {
        header.order_id: header.row_version
        for header in load(data_dir, "order_headers")
    }
    for command in load_deduplicated(data_dir, "order_commands", "command_id"):
        if command.kind == "Create":
            continue
        outcome = "conflict" if command.order_id in versions else "unknown_order"
        if (
            command.order_id in versions
            and command.expected_version == versions[command.order_id]
        ):
            outcome = "applied"
            versions[command.order_id] += 1
        yield command.command_id, command.order_id, outcome, versions.get(
            command.order_id
        )


def retry_conflicts(data_dir):
    orders = load_stored_orders(data_dir)
    outcomes = {
        command_id: outcome for command_id, _, outcome, _ in apply_versioned(data_dir)
    }
    commands = load_deduplicated(data_dir, "order_commands", "command_id")
    for outcome in ("applied", "conflict"):
        for command in (
            command
            for command in commands
            if outcomes.get(command.command_id) == outcome
        ):
            order = orders[command.order_id]
            reason = next(
                (
                    name
                    for name, is_violated in _evaluate_command_rules(order, command)
                    if is_violated
                ),
                None,
            )
            if reason is None:
                _apply_draft_command(order, command, order.currency)
            if outcome == "conflict":
                yield command.command_id, command.order_id, command.kind, reason


def reserve_stock(data_dir):
    queue = [
        (
            order.submitted_at is None,
            order.submitted_at or START_TIME,
            line.line_id,
            line.product_id,
            line.quantity,
        )
        for order in load_stored_orders(data_dir).values()
        if order.order_status == "Submitted"
        for line in order.lines
    ]
    return _allocate_stock(
        [request[2:] for request in sorted(queue)], get_stock_levels(data_dir)
    )


def fulfil_orders(data_dir):
    stock = get_stock_levels(data_dir)
    queue = [
        order
        for order in load_stored_orders(data_dir).values()
        if order.order_status == "Submitted"
    ]
    for order in sorted(
        queue,
        key=lambda o: (
            o.submitted_at is None,
            o.submitted_at or START_TIME,
            o.order_id,
        ),
    ):
        requested = sum_quantity_by_product(order.lines)
        if in_stock := all(
            units <= stock[product] for product, units in requested.items()
        ):
            stock.subtract(requested)
        yield order.order_id, requested.total(), (
            "InventoryReserved" if in_stock else "InventoryReservationFailed"
        )


def hold_stock(data_dir):
    commands = load_deduplicated(data_dir, "order_commands", "command_id")
    queue = [
        (c.command_id, c.product_id, c.quantity)
        for c in commands
        if c.kind == "AddLine"
    ]
    return [
        (*request, *result[2:])
        for request, result in zip(
            queue, _allocate_stock(queue, get_stock_levels(data_dir))
        )
    ]


def get_stock_levels(data_dir):
    return Counter(
        {
            product.product_id: max(product.stock or 0, 0)
            for product in load(data_dir, "products")
        }
    )


def sum_quantity_by_product(lines):
    return sum(
        (
            Counter({line.product_id: line.quantity})
            for line in lines
            if line.quantity > 0
        ),
        Counter(),
    )


def load_stored_orders(data_dir):
    orders = {
        header.order_id: SimpleNamespace(**vars(header), lines=[])
        for header in load(data_dir, "order_headers")
    }
    for line in load(data_dir, "order_lines"):
        if line.order_id in orders:
            orders[line.order_id].lines.append(line)
    return orders


def _allocate_stock(queue, stock):
    for request_id, product_id, quantity in queue:
        if product_id not in stock:
            outcome = "unknown_product"
        elif quantity is None or quantity < 1:
            outcome = "bad_quantity"
        elif quantity > stock[product_id]:
            outcome = "refused"
        else:
            outcome = "reserved"
            stock[product_id] -= quantity
        yield request_id, product_id, outcome, stock.get(product_id)


def _replay_commands(data_dir, on_submit):
    orders = load_stored_orders(data_dir)
    for command in load_deduplicated(data_dir, "order_commands", "command_id"):
        order = orders.get(command.order_id)
        input_currency = trim(command.currency or "")
        currency = (
            input_currency.upper()
            if re.fullmatch("[A-Za-z]{3}", input_currency)
            else None
        )
        if (
            command.kind == "Create"
            and not order
            and currency
            and command.customer_id is not None
        ):
            orders[command.order_id] = SimpleNamespace(
                order_id=command.order_id,
                customer_id=command.customer_id,
                currency=currency,
                order_status="Draft",
                created_at=command.issued_at,
                submitted_at=None,
                lines=[],
            )
        elif order and order.order_status == "Draft":
            _apply_draft_command(order, command, currency)
            if order.order_status == "Submitted":
                on_submit(order)
    return orders.values()


def _apply_draft_command(order, command, currency):
    has_quantity = (command.quantity or 0) > 0
    if command.kind == "AddLine" and has_quantity and currency == order.currency:
        if (
            command.product_id is not None
            and command.amount is not None
            and command.amount >= 0
        ):
            price = command.amount.quantize(Decimal("0.01"), ROUND_HALF_EVEN)
            values = {
                "product_id": command.product_id,
                "quantity": command.quantity,
                "unit_amount": price,
            }
            order.lines.append(
                SimpleNamespace(line_id=object(), unit_currency=currency, **values)
            )
    elif command.kind == "ChangeQuantity" and has_quantity:
        for line in order.lines:
            if line.line_id == command.line_id:
                line.quantity = command.quantity
    elif (
        command.kind == "Submit"
        and order.lines
        and not _has_mixed_currencies(order)
        and command.issued_at >= order.created_at
    ):
        order.order_status, order.submitted_at = "Submitted", command.issued_at


def _evaluate_command_rules(order, command):
    yield "unknown_kind", command.kind not in ("AddLine", "ChangeQuantity", "Submit")
    input_currency = trim(command.currency or "")
    if command.kind == "AddLine":
        yield "bad_amount", command.amount is None or command.amount < 0
        yield "blank_currency", not input_currency
        yield "bad_currency", not re.fullmatch("[A-Za-z]{3}", input_currency)
    yield "not_draft", order.order_status != "Draft"
    if command.kind == "AddLine":
        yield "currency_mismatch", input_currency.upper() != order.currency
        yield "bad_quantity", (command.quantity or 0) < 1
        yield "no_product", command.product_id is None
    elif command.kind == "ChangeQuantity":
        yield "unknown_line", all(
            line.line_id != command.line_id for line in order.lines
        )
        yield "bad_quantity", (command.quantity or 0) < 1
    else:
        yield "no_lines", not order.lines
        yield "before_creation", command.issued_at < order.created_at
        yield "mixed_currency", _has_mixed_currencies(order)


def _has_mixed_currencies(order):
    return any(line.unit_currency != order.currency for line in order.lines)


def _summarize_order(order):
    with localcontext(prec=38):
        total = (
            None
            if _has_mixed_currencies(order)
            else sum(line.unit_amount * line.quantity for line in order.lines)
        )
    header_fields = order.order_id, order.customer_id, order.currency
    return (
        *header_fields,
        order.order_status,
        order.submitted_at,
        len(order.lines),
        total,
    )
