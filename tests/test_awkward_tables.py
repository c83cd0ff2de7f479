"""Check that the edge-case tables exercise every rule, so that result comparisons on them are meaningful."""

from collections import Counter

import pytest

from recordloom.jobs import load_equivalent_sql
from tests.models import MODELS, orders
from tests.support.results import TABLE_JOBS
from tests.support.tables import run_sql

EXPECTED_OUTCOMES = {
    "add_lines": """bad_amount blank_currency bad_currency unknown_order not_draft currency_mismatch bad_quantity
        no_product""",
    "change_quantities": "unknown_order not_draft unknown_line bad_quantity",
    "submit_orders": "unknown_order not_draft no_lines before_creation mixed_currency",
    "apply_versioned": "applied conflict unknown_order",
    "retry_conflicts": """unknown_kind bad_amount blank_currency bad_currency not_draft currency_mismatch bad_quantity
        no_product unknown_line no_lines before_creation mixed_currency""",
    "reserve_stock": "reserved refused bad_quantity unknown_product",
    "run_order_flow": "completed compensate",
    "track_sagas": "completed compensate timed_out pending",
    "reconcile_outbox": "unknown_order lost_event phantom_event double_event time_mismatch",
    "save_entity_graphs": "Added Modified Unchanged",
    "load_school_tables": "bad_sid bad_name bad_age bad_gender bad_class duplicate_sid",
    "admit_signed_requests": "unsigned bad_tag stale reused_nonce old_sequence accepted",
    "filter_requests": """unauthorized unknown_tenant name_required color_denied quantity_not_positive
        quantity_over_limit""",
    "parse_json_strict": "malformed duplicate_key null_document not_object unknown_field missing_field wrong_type",
    "validate_documents": "syntax required type minLength minimum maximum enum additionalProperties",
    "lock_dependencies": "locked resolved no_match bad_range",
    "verify_manifest": "ok mismatch missing unexpected",
    "extract_code": "fenced inline",
}


@pytest.mark.parametrize("name", EXPECTED_OUTCOMES)
def test_covers_all_expected_outcomes(awkward_dir, name):
    sql = load_equivalent_sql(TABLE_JOBS[name])
    rows = (
        [row.values() for row in run_sql(sql, awkward_dir).to_pylist()]
        if sql
        else MODELS[name](awkward_dir)
    )
    assert set(EXPECTED_OUTCOMES[name].split()) <= {
        value for row in rows for value in row if isinstance(value, str)
    }


def test_combined_demand_of_fulfillable_orders_exceeds_stock(awkward_dir):
    stock = orders.get_stock_levels(awkward_dir)
    submitted = (
        order
        for order in orders.load_stored_orders(awkward_dir).values()
        if order.order_status == "Submitted"
    )
    fulfillable = [
        demand
        for order in submitted
        if (demand := orders.sum_quantity_by_product(order.lines)) <= stock
    ]
    assert not sum(fulfillable, Counter()) <= stock
