"""Content-addressed binary files that tasks write to the shared file system.

Each file is named by its content digest and becomes part of the dataset only once a Parquet index committed by Spark
lists it. Failed or duplicate task attempts therefore cannot modify an indexed file or add rows.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import SparkSession

from recordloom.sources import folders
from recordloom.sources.task_files import resolve_filesystem, write_file_atomically


def get_files_dir(spark: SparkSession, dataset_dir: str) -> str:
    """Return the directory of a dataset's binary files as a fully qualified path that tasks can use."""
    return folders.qualified(spark, f"{dataset_dir}/files")


def get_index_dir(dataset_dir: str) -> str:
    """Return the directory of a dataset's index."""
    return f"{dataset_dir}/index"


def store_file(root: str, content: bytes, suffix: str) -> str:
    """Write a file under ``root`` and return its relative path. Digest-prefix subdirectories keep directories small."""
    digest = hashlib.sha256(content).hexdigest()
    name = f"{digest[:2]}/{digest[:32]}{suffix}"
    write_file_atomically(*resolve_filesystem(root), name, content)
    return name


def open_file(root: str, name: str) -> pa.NativeFile:
    """Open a stored file for random-access reads."""
    filesystem, base_path = resolve_filesystem(root)
    return filesystem.open_input_file(f"{base_path}/{name}")
