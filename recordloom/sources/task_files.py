"""Access to the shared file system from executor tasks."""

import posixpath
import uuid
from collections.abc import Iterable
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem


def resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified location to a PyArrow file system and a path within it."""
    scheme, _, rest = root.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def write_file_atomically(
    filesystem: FileSystem,
    base_path: str,
    location: str,
    content: bytes,
    extra_chunks: Iterable[bytes] = (),
) -> None:
    """Atomically write a file under ``base_path``, so failed or duplicate task attempts leave no partial output."""
    staging_path = f"{base_path}.drafts/{uuid.uuid4().hex}"
    target_path = f"{base_path}/{location}"
    for path in (staging_path, target_path):
        filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        stream.writelines(chain([content], extra_chunks))
    filesystem.move(staging_path, target_path)
