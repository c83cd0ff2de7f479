from pathlib import PurePosixPath

import pytest

from recordloom.sources.outputs import Output
from recordloom.streaming.history import BatchHistory
from tests.support.tables import collect_tuples


def append_batches(spark, output_dir, batch_ids, compact_every):
    """Append one single-row batch per ID, simulating a stream restart before each batch."""
    for batch_id in batch_ids:
        history = BatchHistory(Output(spark, output_dir), "seen", "id", compact_every)
        with history.output.commit() as draft:
            history.add(spark.range(batch_id, batch_id + 1, numPartitions=1), draft)
    return history


def count_input_folders(df):
    return len({PurePosixPath(file).parent for file in df.inputFiles()})


def test_compaction_preserves_rows_and_limits_input_folders(spark, output_dir):
    for start, end, expected_folders in [(0, 2, 2), (2, 8, 4), (8, 9, 1), (9, 13, 3)]:
        history = append_batches(spark, output_dir, range(start, end), compact_every=3)
        assert sorted(collect_tuples(history.read())) == [
            (batch_id,) for batch_id in range(end)
        ]
        assert count_input_folders(history.read()) == expected_folders
    assert history.output.read_all("seen").count() == 13


def test_interrupted_compaction_and_interval_change_preserve_rows(spark, output_dir):
    history = append_batches(spark, output_dir, range(2), compact_every=3)
    with pytest.raises(InterruptedError), history.output.commit() as draft:
        history.add(spark.range(100, 105), draft)
        raise InterruptedError
    append_batches(spark, output_dir, [2], compact_every=3)
    history = append_batches(spark, output_dir, range(3, 9), compact_every=2)
    assert sorted(collect_tuples(history.read())) == [
        (batch_id,) for batch_id in range(9)
    ]
    assert count_input_folders(history.read()) == 2
