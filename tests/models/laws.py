"""Property checks for jobs with approximate results or more than one valid output. Each takes the job's output rows."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest

from tests.support.tables import assert_same_rows, load


def sample_and_shuffle(rows, data_dir):
    population = {
        (line.line_id, line.order_id) for line in load(data_dir, "order_lines")
    }
    size = len(population)
    sample = [row[1:] for row in sorted(rows)]
    assert sorted(row[0] for row in rows) == list(range(1, size + 1))
    assert set(sample) <= population
    tolerance = 2 * math.sqrt(size) + 1
    assert len(set(sample)) == pytest.approx((1 - 1 / math.e) * size, abs=tolerance)
    assert sum(prev < curr for prev, curr in pairwise(sample)) == pytest.approx(
        size / 2, abs=tolerance
    )


def delivery_lag_percentiles(rows, data_dir):
    lags_by_group = defaultdict(list)
    for event in load(data_dir, "order_events"):
        lag = (event.received_at - event.occurred_at) // timedelta(microseconds=1)
        lags_by_group[event.received_at.date(), event.event_type].append(lag)
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(lags), max(lags)) for key, lags in lags_by_group.items()],
    )
    for day, event_type, count, _, *estimates in rows:
        assert estimates == sorted(estimates)
        ranked_lags = list(enumerate(sorted(lags_by_group[day, event_type]), 1))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in [
                lag
                for rank, lag in ranked_lags
                if abs(rank - quantile * count) <= 0.002 * count + 1
            ]


def estimate_collision_risk(rows, data_dir):
    events = load(data_dir, "order_events")
    assert sorted(row[0] for row in rows) == sorted(
        {event.received_at.date() for event in events}
    )
    for day, n_deliveries, approx_distinct, risk, required_bits in rows:
        event_ids = [
            event.event_id for event in events if event.received_at.date() <= day
        ]
        n_pairs = approx_distinct * (approx_distinct - 1) / 2
        assert n_deliveries == len(event_ids)
        assert approx_distinct == pytest.approx(len(set(event_ids)), rel=0.05, abs=2)
        assert risk == pytest.approx(1 - math.exp(-n_pairs / 2**32))
        assert required_bits == next(
            width for width in range(1, 257) if n_pairs / 2**width <= 1e-6
        )


def write_clustered(rows, data_dir):
    source_rows = [
        (e.delivery_id, e.event_id, e.customer_id, e.occurred_at)
        for e in load(data_dir, "order_events")
    ]
    assert_same_rows([row[:4] for row in rows], source_rows)
    keys_by_file = defaultdict(list)
    for _, _, customer_id, occurred_at, file_name in rows:
        keys_by_file[file_name].append((customer_id, occurred_at))
    assert all(keys == sorted(keys) for keys in keys_by_file.values())
    key_ranges = sorted((keys[0], keys[-1]) for keys in keys_by_file.values())
    assert all(prev[1] <= curr[0] for prev, curr in pairwise(key_ranges))


def ingest_event_feed(rows, data_dir):
    expected = []
    for e in load(data_dir, "order_events"):
        day = e.received_at.date()
        total = e.total or {"amount": None, "currency": None}
        event_fields = (
            e.delivery_id,
            e.event_id,
            e.event_type,
            e.order_id,
            e.occurred_at,
            *total.values(),
            e.payload,
        )
        expected.append((*event_fields, day, 1 if day < date(2025, 3, 16) else 2))
    assert_same_rows([row[:10] for row in rows], expected)
    files = {row[8:] for row in rows}
    assert len(files) == len({file_name for _, _, file_name, _ in files})
    assert max(Counter(batch for *_, batch in files).values(), default=0) <= 4
    batch_runs = sorted({(batch, run) for _, run, _, batch in files})
    assert all(
        prev[0] < curr[0] and prev[1] <= curr[1] for prev, curr in pairwise(batch_runs)
    )


_PROPERTY_CHECK_FUNCTIONS = (
    sample_and_shuffle,
    delivery_lag_percentiles,
    estimate_collision_risk,
    write_clustered,
    ingest_event_feed,
)
PROPERTY_CHECKS = {check.__name__: check for check in _PROPERTY_CHECK_FUNCTIONS}
