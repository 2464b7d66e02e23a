"""Tests for files that are modified around the time they are read. All file contents are synthetic."""

import json
import os
import time
from types import SimpleNamespace

import pytest
from spendspark.sources import folders
from spendspark.sources.folders import read_drop_folder
from spendspark.streaming.folder_source import DropFolderReader
from spendspark.streaming.loads import watch_dropped_files
from tests.building import StorageLocation

SECONDS_PER_HOUR = 3600
EXPORT_CSV = "date,cost,service\n2026-01-01,125,Storage\n"


def backdate_file(location: StorageLocation, name: str, seconds: int) -> None:
    os.utime(location.folder / name, (time.time() - seconds,) * 2)


def make_spend_json(n_records: int) -> str:
    return json.dumps([{"date": "2026-01-05", "amount": n_records}] * n_records)


def make_workload_jsonl(n_records: int) -> str:
    return f'["2026-01-05", "job", "cpu", {n_records}]\n' * n_records


def test_offset_advances_once_quiet_period_elapses(mounted, monkeypatch):
    def read_batch(start: dict) -> list[tuple]:
        return [
            file
            for part in reader.partitions(start, reader.latestOffset())
            for file in reader.read(part)
        ]

    reader = DropFolderReader(
        f"file:{mounted.filled({'1/aws/a.csv': EXPORT_CSV})}",
        shares=4,
        quiet_seconds=SECONDS_PER_HOUR,
    )
    offset_before = reader.latestOffset()
    assert offset_before == reader.initialOffset() and read_batch(offset_before) == []
    monkeypatch.setattr(
        folders,
        "time",
        SimpleNamespace(time=lambda: time.time() + SECONDS_PER_HOUR + 1),
    )
    offset_after = reader.latestOffset()
    assert (
        offset_after != offset_before
        and len(read_batch(offset_before)) == 1
        and read_batch(offset_after) == []
    )


def test_file_with_future_mtime_is_read_without_quiet_period(spark, mounted):
    mounted.filled({"1/aws/a.csv": EXPORT_CSV})
    backdate_file(mounted, "1/aws/a.csv", -SECONDS_PER_HOUR)
    assert read_drop_folder(spark, mounted.path).count() == 1
    with pytest.raises(ValueError, match="negative"):
        read_drop_folder(spark, mounted.path, quiet_seconds=-1)
