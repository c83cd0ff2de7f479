"""Small-file compaction for a table that every micro-batch both reads and appends to."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from recordloom.sources.outputs import Commit, Draft, Output
from recordloom.streaming.upserts import empty_dataframe

COMPACT_EVERY = 16


@dataclass(frozen=True)
class BatchHistory:
    """An append-only table with tiered compaction, so the directories read grow logarithmically with the batch count.

    By default, every 16th batch compacts the last 16, every 256th the last 256, and so on, as part of its commit.
    Over the first million batches, a read opens at most 75 directories and a row is rewritten at most four times.
    Files are sorted by ``key`` to enable data skipping on key ranges. ``compact_every`` may change between runs.
    """

    output: Output
    name: str
    key: str
    compact_every: int = COMPACT_EVERY

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError(
                f"it takes at least two batches to compact, not {self.compact_every}"
            )

    def add(self, df: DataFrame, draft: Draft) -> DataFrame:
        """Append a batch, compact if due, and return the batch's rows as read back from storage."""
        written_df = draft.write(self.name, df.sortWithinPartitions(self.key))
        commits = [*self.output.holding(self.name), draft.commit]
        batch_count = 1
        while len(commits) % (batch_count * self.compact_every) == 0:
            batch_count *= self.compact_every
        if batch_count > 1:
            draft.write(
                self._compacted,
                self._rows_of(commits[-batch_count:]).sortWithinPartitions(self.key),
            )
            draft.note(**{self._compacted: batch_count})
        return written_df

    def read(self) -> DataFrame:
        """Return the rows of all committed batches. Requires at least one committed batch."""
        return self._rows_of(self.output.holding(self.name))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Return the rows of all committed batches, or an empty DataFrame if there are none."""
        return (
            self.read()
            if self.output.holding(self.name)
            else empty_dataframe(self.output.spark, schema)
        )

    @property
    def _compacted(self) -> str:
        return f"{self.name}_compacted"

    def _rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        commits_by_table, end = {}, len(commits)
        while end:
            batch_count = commits[end - 1].notes.get(self._compacted, 1)
            table, batch_count = (
                (self._compacted, batch_count)
                if 1 < batch_count <= end
                else (self.name, 1)
            )
            commits_by_table.setdefault(table, []).append(commits[end - 1])
            end -= batch_count
        return reduce(
            DataFrame.unionByName,
            (self.output.read_commits(*source) for source in commits_by_table.items()),
        )
