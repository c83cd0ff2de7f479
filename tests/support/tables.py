"""Helpers for writing, reading and comparing small test tables."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordloom.sources.schemas import TABLE_SCHEMAS
from recordloom.sources.tables import table_path

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(**offset):
    """Return the timestamp at the given offset from the start of the sample data's month."""
    return START_TIME + timedelta(**offset)


def write_tables(folder, **rows_by_table):
    """Write every input table to ``folder``. Rows may omit columns, and unspecified tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(rows_by_table.get(name, ())), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, table_path(folder, name))
    return str(folder)


def load(data_dir, name):
    """Read an input table as a list of objects."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def load_deduplicated(data_dir, name, key):
    """Read a log table's rows, deduplicated and sorted by ``key``."""
    return [
        row
        for _, row in sorted(
            {getattr(row, key): row for row in load(data_dir, name)}.items()
        )
    ]


def frame(ddl, rows):
    """Create a DataFrame from a DDL schema string and tuples."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return SparkSession.active().createDataFrame(table, schema)


def evaluate_expression(column_fn, values, data_type="string"):
    """Apply a single-column expression to each of ``values`` and return the results in input order."""
    df = frame(f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("position", column_fn(df["value"])))
        )
    ]


def records(df):
    """Collect a DataFrame as a list of objects, with timestamps in UTC."""
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal as multisets, comparing floats to ten significant digits."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
