"""Tests that multi-pass jobs return the same result when shuffle output is lost and recomputed."""

import time

import pytest

from tests.support.conditions import losing_executors
from tests.support.results import TABLE_JOBS, assert_job_result

# One job for each mechanism used to carry state between passes.
JOBS = [
    *(
        "order_by",
        "apply_changes",
        "sample_and_shuffle",
        "reserve_stock",
        "fulfil_orders",
    ),
    *("traverse_graph", "revision_history", "file_manifest", "track_sagas"),
]


def test_executor_loss_triggers_shuffle_recomputation(spark):
    timestamps_df = (
        spark.range(4)
        .selectExpr("reflect('java.lang.System', 'nanoTime') AS stamp")
        .repartition(2, "stamp")
    )
    initial_timestamps = set(timestamps_df.collect())
    assert set(timestamps_df.collect()) == initial_timestamps
    with losing_executors(spark, every=0):
        time.sleep(1)
    assert set(timestamps_df.collect()).isdisjoint(initial_timestamps)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS)
def test_executor_loss_does_not_change_job_result(spark, awkward_dir, name):
    with losing_executors(spark, every=4):
        assert_job_result(name, TABLE_JOBS[name](spark, awkward_dir), awkward_dir)
