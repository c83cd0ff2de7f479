"""Reading Arrow batches row by row inside a task, for the work that no built-in expresses."""

from collections.abc import Iterator, Sequence

import pyarrow as pa


def to_python_list(column: pa.Array | pa.ChunkedArray) -> list:
    """A column of integers, booleans, text or bytes as a list. NumPy is many times faster, but has no null integer."""
    if column.null_count and pa.types.is_integer(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_row_tuples(
    batch: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> Iterator[tuple]:
    """The named columns as one tuple per row."""
    return zip(*(to_python_list(batch.column(name)) for name in names))
