"""Run streaming queries with exactly-once micro-batch commits."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from recordloom.plans.lineage import materialize
from recordloom.session import is_local, shuffle_partition_count, temporary_settings
from recordloom.sources.folders import scratch_scope
from recordloom.sources.outputs import Commit, Draft, Output
from recordloom.streaming.feeds import Spool

ApplyBatch = Callable[[DataFrame, Draft], object]
AfterCommit = Callable[[Commit], object]

# Number of state store partitions. The checkpoint fixes this value on the first start, so plan for growth.
STATE_PARTITIONS_SETTING = "spark.recordloom.statePartitions"

# State store defaults. Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# An open state store holds native memory and four threads until maintenance runs, a minute later, and finds that its
# query has ended. A local session would accumulate all queries' stores in one process, so it unloads after each batch.
_UNLOAD_ON_COMMIT_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_BATCH_LABEL_PREFIX = "batch-"
# A query copies the session config when it starts, so queries that share a session must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def consume(
    stream: DataFrame,
    output: Output,
    apply_batch: ApplyBatch,
    after: AfterCommit | None = None,
) -> None:
    """Process all available data with one commit per batch, then return. Call again to resume from the checkpoint.

    ``apply_batch`` receives a batch and the draft to write to. It must evaluate the batch exactly once, ideally by
    writing it. Spark replays a batch if the job stopped before the checkpoint advanced; if that batch is already
    committed, it goes to a no-op sink just to rebuild Spark's state. ``after`` is called at least once per commit.
    """
    spool = Spool(output)

    def on_commit(commit: Commit) -> None:
        if after:
            after(commit)
        # Spark does not list files while a batch is running, so it never sees a partially released batch.
        spool.release_next(consumed=batch_number(commit) + 1)

    spool.release_next(
        consumed=sum(
            commit.label.startswith(_BATCH_LABEL_PREFIX) for commit in output.commits
        )
    )
    trigger = (
        {"processingTime": "0 seconds"} if spool.is_used else {"availableNow": True}
    )
    query = _start(
        stream,
        output,
        apply_batch,
        on_commit,
        trigger,
        {_NO_DATA_BATCHES_SETTING: "false"},
    )
    try:
        if spool.is_used:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def consuming(
    stream: DataFrame, output: Output, apply_batch: ApplyBatch
) -> Iterator[None]:
    """Consume a stream in the background of a ``with`` block. On exit, drain it and wait for due timers to fire."""
    trigger = {"processingTime": "100 milliseconds"}
    query = _start(
        stream,
        output,
        apply_batch,
        lambda commit: None,
        trigger,
        {_NO_DATA_BATCHES_SETTING: "true"},
    )
    try:
        yield
        query.processAllAvailable()
    finally:
        query.stop()


def batch_number(commit: Commit) -> int:
    """Return the zero-based batch number of a streaming commit."""
    return int(commit.label.removeprefix(_BATCH_LABEL_PREFIX))


def filter_new_entries(
    batch: DataFrame, id_column: str, output: Output, draft: Draft
) -> DataFrame:
    """Return the new, deduplicated entries of a log that arrives in ascending ``id_column`` order.

    The only state is a high-water mark, the highest id so far, stored in each commit. Rows at or below it are late
    duplicates or out of order; they are excluded and written to the ``out_of_order`` table for inspection.
    """
    high_water_mark = output.latest_note("seen_up_to")
    entries = materialize(batch.distinct(), output.spark)
    is_stale = col(id_column) <= high_water_mark
    stale_count, max_id = entries.agg(
        count_if(is_stale), greatest(F.max(id_column), lit(high_water_mark))
    ).first()
    draft.note(seen_up_to=max_id)
    if not stale_count:
        return entries
    draft.write("out_of_order", entries.filter(is_stale))
    return entries.filter(~is_stale)


def _start(
    stream: DataFrame,
    output: Output,
    apply_batch: ApplyBatch,
    after: AfterCommit,
    trigger: Mapping[str, object],
    overrides: Mapping[str, str],
) -> StreamingQuery:
    spark = output.spark

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"{_BATCH_LABEL_PREFIX}{batch_id}"
        if output.find(label):
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(spark), output.commit(label) as draft:
                apply_batch(batch, draft)
        after(output.find(label))

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK:
        defaults = _STATE_SETTINGS | {
            _UNLOAD_ON_COMMIT_SETTING: str(is_local(spark)).lower()
        }
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        settings["spark.sql.shuffle.partitions"] = spark.conf.get(
            STATE_PARTITIONS_SETTING, str(shuffle_partition_count(spark))
        )
        with temporary_settings(spark, settings | overrides):
            return writer.option(
                "checkpointLocation", f"{output.folder}/checkpoint"
            ).start()
