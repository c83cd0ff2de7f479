"""Exactly-once ingestion of a growing directory of JSON Lines files into a date-partitioned archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from recordloom.functions.times import utc_date
from recordloom.sources.json_lines import parse_lines
from recordloom.sources.outputs import Draft, Output
from recordloom.streaming.consumer import batch_number, consume
from recordloom.streaming.feeds import stream_files
from recordloom.streaming.upserts import read_committed_rows

_PROVENANCE_SCHEMA = "file_name string, run_no int, batch_no bigint"


class FeedArchive:
    """An archive of a feed's records, partitioned by the UTC date of the timestamp column ``dated_by``.

    Each record also gets its source ``file_name``, the ``run_no`` and ``batch_no`` that ingested it, and the partition
    date as ``date_column``. Lines that do not match the schema are quarantined unchanged, in a separate partition of
    the same commit.
    """

    def __init__(
        self, output: Output, schema: StructType | str, dated_by: str, date_column: str
    ):
        self.output = output
        self.dated_by = dated_by
        self.date_column = date_column
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._added = StructType.fromDDL(
            f"{_PROVENANCE_SCHEMA}, line string, fits string, `{date_column}` date"
        )
        if conflicting_columns := set(self.schema.names) & set(self._added.names):
            raise ValueError(
                f"the archive itself uses the column names {sorted(conflicting_columns)}"
            )

    def ingest(self, feed_dir: str, files_per_batch: int | None = None) -> None:
        """Ingest new files without moving or modifying them, resuming an interrupted run if there is one."""
        run_no = (self.output.latest_note("finished_run") or 0) + 1
        raw_stream = stream_files(
            self.output.spark,
            feed_dir,
            "value string",
            files_per_batch,
            "text",
            lineSep="\n",
        )
        lines = raw_stream.select(
            col("value").alias("line"), col("_metadata.file_path").alias("file_name")
        )

        def append_batch(batch: DataFrame, draft: Draft) -> None:
            extra_columns = {
                "run_no": lit(run_no),
                "batch_no": lit(batch_number(draft.commit)).cast("bigint"),
                "line": when(~col("fits"), col("line")),
                "fits": col("fits").cast("string"),
                self.date_column: when(col("fits"), utc_date(col(self.dated_by))),
            }
            draft.write(
                "lines",
                parse_lines(batch, self.schema).withColumns(extra_columns),
                ["fits", self.date_column],
            )

        consume(lines, self.output, append_batch)
        if self.output.commits and "lines" in self.output.commits[-1].schemas:
            with self.output.commit(f"run-{run_no}") as draft:
                draft.note(finished_run=run_no)

    def read(self) -> DataFrame:
        """Return all valid records as of the last committed batch. Filtering on the date prunes partitions."""
        return self._lines().filter(col("fits") == "true").drop("fits", "line")

    def quarantine(self) -> DataFrame:
        """Return the raw lines that do not match the schema, with their provenance columns."""
        return (
            self._lines()
            .filter(col("fits") == "false")
            .select("line", "file_name", "run_no", "batch_no")
        )

    def _lines(self) -> DataFrame:
        return read_committed_rows(
            self.output, "lines", StructType([*self.schema, *self._added])
        )
