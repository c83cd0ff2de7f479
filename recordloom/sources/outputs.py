"""Atomic multi-table commits for job outputs.

A job writes its tables to a unique attempt folder with Spark's standard writers, then creates a small commit marker
that lists them. Readers resolve tables only through markers, so partial output from a failed job is never visible,
and nothing is ever overwritten::

    <folder>/data/<attempt>/<table>/part-*.parquet
    <folder>/commits/00000001.json
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from recordloom.session import run_concurrently
from recordloom.sources import folders


@dataclass
class Commit:
    """The contents of a commit marker: table schemas, table locations and job metadata."""

    label: str
    attempt: str
    schemas: dict[str, dict] = field(default_factory=dict)
    subfolders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Draft:
    """An open transaction whose staged tables are not yet visible to readers."""

    def __init__(self, output: "Output", label: str):
        self._output = output
        self.commit = Commit(label, uuid.uuid4().hex)
        self.is_abandoned = False

    def path(self, name: str) -> str:
        """Return the folder for ``name``, for writing formats other than Parquet."""
        return self._output.path(name, self.commit)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it.

        The output is partitioned by the ``partition_by`` columns, which enables partition pruning on them.
        """
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        self.commit.schemas[name] = df.schema.jsonValue()
        return self._output.read_commits(name, [self.commit])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently, so that small tables add no extra run time."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self._output.spark, writes)))

    def write_routed(
        self, df: DataFrame, route: Column, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Compute ``df`` once and write each row to the table named by ``route``, with that table's columns."""
        projections = []
        for column in dict.fromkeys(chain(*tables.values())):
            target_tables = [
                name for name, columns in tables.items() if column in columns
            ]
            projections.append(
                when(route.isin(*target_tables), col(column)).alias(column)
            )
        parent_folder = "+".join(tables)
        df.select(route.alias("table"), *projections).write.partitionBy(
            "table"
        ).parquet(self.path(parent_folder))

        for name, columns in tables.items():
            self.commit.subfolders[name] = f"{parent_folder}/table={name}"
            self.commit.schemas[name] = df.select(*columns).schema.jsonValue()
            folders.make_folder(df.sparkSession, self.path(name))
        return {name: self._output.read_commits(name, [self.commit]) for name in tables}

    def note(self, **notes: Any) -> None:
        """Store small JSON-serializable metadata values in the commit marker."""
        self.commit.notes.update(notes)

    def abandon(self) -> None:
        """Roll back the transaction and delete its attempt folder."""
        self.is_abandoned = True
        folders.remove_owned_folder(self._output.spark, self.path(""))


class Output:
    """A job's output folder. Supports only one writer at a time.

    If ``folder`` is omitted, a unique path in the cluster's shared folder is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or folders.new_shared_path(spark, "output")
        markers = [
            name
            for name in folders.list_names(spark, f"{self.folder}/commits")
            if name.endswith(".json")
        ]
        self.commits = [
            Commit(
                **json.loads(folders.read_text(spark, f"{self.folder}/commits/{name}"))
            )
            for name in markers
        ]

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[Draft]:
        """Commit everything written in the block, unless the block raises or abandons its draft."""
        draft = Draft(self, label)
        yield draft
        if not draft.is_abandoned:
            marker_path = f"{self.folder}/commits/{len(self.commits) + 1:08d}.json"
            folders.create_text(
                self.spark, marker_path, json.dumps(asdict(draft.commit))
            )
            self.commits.append(draft.commit)

    def publish(
        self, tables: Mapping[str, DataFrame], label: str = "run"
    ) -> dict[str, DataFrame]:
        """Write tables in a single commit and return DataFrames that read them back."""
        with self.commit(label) as draft:
            return draft.write_all(tables)

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with this label, or None. Lets a restarted job detect completed steps."""
        return next(
            (commit for commit in reversed(self.commits) if commit.label == label), None
        )

    def latest_note(self, name: str) -> Any:
        """Return the most recently committed metadata value for the key ``name``, or None."""
        return next(
            (
                commit.notes[name]
                for commit in reversed(self.commits)
                if name in commit.notes
            ),
            None,
        )

    def holding(self, name: str) -> list[Commit]:
        """Return the commits that wrote the table ``name``, oldest first."""
        return [commit for commit in self.commits if name in commit.schemas]

    def path(self, name: str, commit: Commit | None = None) -> str:
        """Return the folder for ``name`` in a commit, defaulting to the latest commit."""
        commit = commit or self.commits[-1]
        return (
            f"{self.folder}/data/{commit.attempt}/{commit.subfolders.get(name, name)}"
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table that is fully replaced on each write."""
        return self.read_commits(name, self.holding(name)[-1:])

    def read_all(self, name: str) -> DataFrame:
        """Read an append-only table across all commits."""
        return self.read_commits(name, self.holding(name))

    def read_commits(self, name: str, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows that the given commits wrote to a table."""
        if not commits:
            raise LookupError(f"{self.folder} has no committed table named {name}")
        schema = StructType.fromJson(commits[-1].schemas[name])
        # By default, Spark's partition discovery rejects partitioned folders under multiple root paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*(self.path(name, commit) for commit in commits))
