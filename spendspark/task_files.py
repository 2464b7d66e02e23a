"""File I/O for executor tasks. Paths must come from ``filesystem.qualify_path``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_TEMP_FILE_PREFIX = ".spendspark-draft-"


class FileEntry(NamedTuple):
    """Metadata for a file or folder. ``modified`` is in milliseconds since the Unix epoch."""

    path: str
    is_file: bool
    modified: int
    length: int


def to_local_path(path: str) -> str | None:
    """Convert a ``file:`` path to a local OS path. Return None for any other scheme."""
    scheme, _, rest = path.partition(":")
    return "/" + rest.lstrip("/") if scheme == "file" else None


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if local_path := to_local_path(path):
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def require_task_accessible(path: str) -> str:
    """Return ``path``, or raise ValueError if tasks cannot open its file system. Tasks lack the session's Hadoop config."""
    try:
        _resolve_filesystem(path)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"tasks cannot open {path}; use a mounted folder, HDFS, S3 or GCS"
        ) from error
    return path


def listing(folder: str) -> Iterator[FileEntry]:
    """Yield a folder's entries, skipping temp files left by failed tasks. A missing folder yields nothing."""
    filesystem, resolved_path = _resolve_filesystem(folder)
    for info in filesystem.get_file_info(
        fs.FileSelector(resolved_path, allow_not_found=True)
    ):
        if not info.base_name.startswith(_TEMP_FILE_PREFIX):
            yield FileEntry(
                f"{folder}/{info.base_name}",
                info.is_file,
                (info.mtime_ns or 0) // 10**6,
                info.size or 0,
            )


def open_for_read(path: str) -> pa.NativeFile:
    """Open the file at ``path`` for binary reading."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream whose contents are committed to ``path`` only once the write completes.

    Each attempt writes its own hidden temp file and renames it, so a task can safely fail or run twice.
    """
    filesystem, target_path = _resolve_filesystem(path)
    folder = target_path.rpartition("/")[0]
    temp_path = f"{folder}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, target_path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
