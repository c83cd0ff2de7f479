"""Reference model that processes the event log sequentially, in delivery order."""

from datetime import timedelta

from tests.support.tables import load_deduplicated

_ACTION_BY_EVENT_TYPE = {
    "InventoryReserved": "advance",
    "InventoryReservationFailed": "compensate",
}


def recover_sagas(data_dir):
    seen_event_ids = set()
    submitted_orders = set()
    actions = {}
    deadlines = {}
    timed_out_orders = set()
    watermark = None
    for event in load_deduplicated(data_dir, "order_events", "delivery_id"):
        watermark = max(watermark or event.received_at, event.received_at)
        order_id = event.order_id
        if event.event_id not in seen_event_ids:
            seen_event_ids.add(event.event_id)
            if (
                event.event_type == "OrderSubmitted"
                and order_id not in submitted_orders
            ):
                submitted_orders.add(order_id)
                deadlines[order_id] = event.occurred_at + timedelta(hours=24)
            elif event.event_type in _ACTION_BY_EVENT_TYPE:
                actions.setdefault(order_id, _ACTION_BY_EVENT_TYPE[event.event_type])
        for pending_order_id, deadline in deadlines.items():
            if deadline <= watermark and pending_order_id not in timed_out_orders:
                timed_out_orders.add(pending_order_id)
                yield pending_order_id, "time_out", event.delivery_id, watermark, False
        if order_id in deadlines and order_id in actions:
            del deadlines[order_id]
            yield order_id, actions[
                order_id
            ], event.delivery_id, watermark, order_id in timed_out_orders
