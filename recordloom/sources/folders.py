"""Helpers for folders and small metadata files on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from recordloom.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_SCOPE: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordloom-"))
    return spark.sparkContext.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/recordloom/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for intermediate data, deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = new_shared_path(spark, purpose)
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    if (scope := _SCRATCH_SCOPE.get()) is None:
        filesystem.deleteOnExit(path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block when it exits. They must not be read afterwards."""
    created_folders: list[str] = []
    token = _SCRATCH_SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in created_folders:
            remove_owned_folder(spark, folder)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified path."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for randomly named folders that the caller created in this run."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(path, True)


def qualified(spark: SparkSession, location: str) -> str:
    """Return the absolute path of a location, including the file system scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a location exists and is a file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.isFile(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def staging_path_for(location: str) -> str:
    """Generate a unique sibling path for staging the content of a location."""
    return f"{location}.{uuid.uuid4().hex}.draft"


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    staging_path = staging_path_for(location)
    filesystem, path = _resolve_hadoop_path(spark, staging_path)
    stream = filesystem.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent if needed. The target must not exist."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if not filesystem.exists(target_path.getParent()):
        filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise FileExistsError(target)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
