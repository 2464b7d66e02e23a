"""Versioned output with atomic commits.

Overwriting Parquet or JSON in place exposes partial results to readers and loses the old data if the
job fails. Instead, each write goes to a new version directory, and a small numbered commit marker then
makes that version current. Nothing is ever deleted, so previously read DataFrames remain valid.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from spendspark import filesystem


@dataclass(frozen=True)
class OutputVersion:
    """One version of the output under ``root``, with its metadata in ``note``. Version 0 means nothing is committed."""

    root: str
    number: int = 0
    name: str = ""
    note: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The directory containing this version's files."""
        if not self.number:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return get_version_folder(self.root, self.name)


def get_version_folder(root: str, version_name: str) -> str:
    """Return the directory of the named version."""
    return f"{root}/edition={version_name}"


def parse_version_number(version_name: str) -> int:
    """Extract the version number from a version name."""
    return int(version_name.partition("-")[0])


def get_current_version(spark: SparkSession, root: str) -> OutputVersion:
    """Return the latest committed version under ``root``."""
    # Commit markers are numbered consecutively, so a galloping search finds the latest without a directory listing.
    number, step = 0, 1
    while step:
        if filesystem.exists(spark, _get_commit_marker_path(root, number + step)):
            number, step = number + step, step * 2
        else:
            step //= 2
    return (
        OutputVersion(
            root,
            **json.loads(
                filesystem.read_text(spark, _get_commit_marker_path(root, number))
            ),
        )
        if number
        else OutputVersion(root)
    )


def _get_commit_marker_path(root: str, number: int) -> str:
    return f"{root}/_editions/{number:012d}.json"


@contextmanager
def write_next_version(
    spark: SparkSession, previous: OutputVersion
) -> Iterator[OutputVersion]:
    """Yield a new version to write data and metadata to, and commit it if the block exits without error.

    Raises ``FileExistsError`` if another writer has committed since ``previous``. Simultaneous commits are
    only detected on file systems where a rename cannot overwrite, such as HDFS.
    """
    number = previous.number + 1
    version = OutputVersion(
        previous.root, number, f"{number}-{uuid.uuid4().hex[:12]}", dict(previous.note)
    )
    yield version
    marker_json = json.dumps(
        {"number": number, "name": version.name, "note": version.note}
    )
    temp_path = f"{version.root}/_editions/{version.name}.draft"
    filesystem.write_text(
        spark, _get_commit_marker_path(version.root, number), marker_json, temp_path
    )


@contextmanager
def publish_version(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the directory of a new version that supersedes the current output under ``root``."""
    with write_next_version(spark, get_current_version(spark, root)) as version:
        yield version.folder
