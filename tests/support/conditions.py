"""Spark configs and fault injection for simulating large-scale runs, job crashes and executor loss."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest

from recordloom.plans.counters import MAX_FOLDED_ROWS_SETTING
from recordloom.plans.graphs import MAX_LOCAL_GRAPH_SETTING
from recordloom.plans.joins import MAX_BROADCAST_BYTES_SETTING
from recordloom.plans.slices import MIN_SLICE_ROWS_SETTING
from recordloom.sources import folders

# Force small tables onto the large-table code paths: sliced keys, join-based graph traversal and no broadcasts.
LOW_THRESHOLD_CONF = {
    MIN_SLICE_ROWS_SETTING: "12",
    MAX_FOLDED_ROWS_SETTING: "10",
    MAX_LOCAL_GRAPH_SETTING: "60",
    MAX_BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# This time zone has a half-hour offset and switches to daylight saving time during the sample data's month.
NON_UTC_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/St_Johns"}


@contextmanager
def stop_at_commit(number, *, after):
    """Inject a failure just before or after commit ``number`` becomes visible, and assert that the block raises it."""
    original_create_text = folders.create_text

    def failing_create_text(spark, location, text):
        is_target_commit = location.endswith(f"{number:08d}.json")
        if after or not is_target_commit:
            original_create_text(spark, location, text)
        if is_target_commit:
            raise OSError("stopped by the test")

    with mock.patch.object(folders, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def losing_executors(spark, every):
    """Simulate executor loss by dropping all shuffle output each time ``every`` more Spark jobs have started.

    The executor itself is not reported as lost: it would keep running without ever being told to free its
    broadcasts, which would eventually fill the heap.
    """
    sc = spark.sparkContext
    scheduler = sc._jsc.sc().dagScheduler()
    executor_id = sc.getConf().get("spark.executor.id")
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_output_periodically():
        loss_count = 0
        next_loss_at = scheduler.numTotalJobs() + every
        while not stop_event.wait(0.01):
            if (jobs_started := scheduler.numTotalJobs()) >= next_loss_at:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                loss_count = loss_count + 1
                next_loss_at = jobs_started + every
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(drop_shuffle_output_periodically)
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count_future.result(), "the block ended before an executor was lost"


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session's tasks so far."""
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    return (
        jvm_sc.statusStore()
        .executorSummary(spark.conf.get("spark.executor.id"))
        .totalShuffleWrite()
    )


def get_input_row_count(spark):
    """Return the total number of rows read from files by the session's tasks so far."""
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter("recordsRead").getCount()


def get_physical_plan(df):
    """Return a DataFrame's physical plan as text. This is the final AQE plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
