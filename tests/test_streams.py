"""Tests that streams produce the same tables regardless of micro-batch boundaries, batch order and restarts."""

import os
from collections.abc import Callable
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from spendspark import InputTables
from spendspark.schemas import BUDGET_KEY
from spendspark.streaming import billing, folder_source, loads, polling, refreshing
from spendspark.streaming.folder_source import DropFolderReader
from tests.building import make_arrow_table, make_gcp_charge, day, table
from tests.failing import inject_failure


@pytest.fixture
def deliver(spark, tmp_path) -> Callable:
    """Return a function that appends a Parquet file to an input table and streams that table, one file per batch."""

    def append_file(name: str, rows: list):
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        return InputTables(spark, str(tmp_path)).stream(name, files_per_batch=1)

    return append_file


def interrupt_and_restart_stream(
    start_query: Callable[[], StreamingQuery], target: object, attr_name: str
) -> None:
    """Fail a stream's first batch at ``attr_name`` of ``target``, then restart the stream to replay that batch."""
    with inject_failure(target, attr_name), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_offsets_cover_new_and_backdated_files(mounted):
    def write_and_read_batch(name: str, mtime: int) -> list[str]:
        start = reader.latestOffset()
        mounted.filled({name: "x"})
        os.utime(mounted.folder / name, (mtime, mtime))
        end = reader.latestOffset()
        assert start != end == reader.latestOffset()
        return sorted(
            path[-1]
            for partition in reader.partitions(start, end)
            for _, path, *_ in reader.read(partition)
        )

    reader = DropFolderReader(f"file:{mounted.path}", shares=16)
    assert reader.latestOffset() == reader.initialOffset()
    assert write_and_read_batch("1/aws/a", mtime=10) == ["a"]
    assert write_and_read_batch("2/aws/b", mtime=5) == ["b"]
    assert write_and_read_batch("1/gcp/c", mtime=11) == ["c"]
    # An overwritten or backdated file re-emits all files in its own shard of organisations, but no other shard.
    assert write_and_read_batch("1/aws/a", mtime=12) == ["a", "c"]
    assert write_and_read_batch("1/aws/d", mtime=3) == ["a", "c", "d"]


def test_idle_stream_offset_changes_once_per_restart_and_wake_interval(
    mounted, monkeypatch
):
    def get_offset_at(reader: DropFolderReader, timestamp: int) -> dict:
        monkeypatch.setattr(
            folder_source, "time", SimpleNamespace(time=lambda: timestamp)
        )
        return reader.latestOffset()

    first_reader, restarted_reader = (
        DropFolderReader(f"file:{mounted.path}", shares=2, wake_seconds=900)
        for _ in range(2)
    )
    assert (
        get_offset_at(first_reader, 900)
        == get_offset_at(first_reader, 1799)
        != get_offset_at(first_reader, 1800)
    )
    assert get_offset_at(first_reader, 1800) != get_offset_at(restarted_reader, 1800)


def test_polling_returns_new_files_and_replays_failed_batch(spark, place, tmp_path):
    def poll():
        return polling.poll_changed_files(spark, place.path, str(tmp_path / "state"))

    def write_file(name: str, mtime: int) -> None:
        place.filled({name: "x"})
        os.utime(place.folder / name, (mtime, mtime))

    def poll_file_names() -> list[str]:
        with poll() as files_df:
            return sorted(file.file_name for file in files_df.collect())

    assert poll_file_names() == []
    write_file("1/aws/a", mtime=10)
    write_file("2/aws/b", mtime=5)
    with pytest.raises(InterruptedError), poll():
        raise InterruptedError
    assert poll_file_names() == ["a", "b"]
    assert poll_file_names() == []
    write_file("1/gcp/c", mtime=11)
    assert poll_file_names() == ["c"]
    write_file("1/aws/d", mtime=3)
    assert poll_file_names() == ["a", "c", "d"]


def test_only_affected_orgs_are_refreshed_after_restart(store, deliver, monkeypatch):
    def prepare_query(
        org_id: int, as_of: str = "2026-12-30"
    ) -> Callable[[], StreamingQuery]:
        files_df = deliver(
            "csv_files",
            [
                (
                    org_id,
                    org_id,
                    "aws",
                    "a.csv",
                    "2026-08-01",
                    None,
                    "date,cost\n2026-01-01,7",
                )
            ],
        )
        return lambda: loads.watch_dropped_files(
            store, files_df, report_date=lambda: day(as_of)
        )

    def record_refresh(_store, _as_of, loaded) -> None:
        refreshed_orgs.append(
            "all" if loaded is None else [row.org_id for row in loaded.collect()]
        )

    refreshed_orgs = []
    monkeypatch.setattr(refreshing, "refresh_figures", record_refresh)
    prepare_query(1)().awaitTermination()
    interrupt_and_restart_stream(prepare_query(2), refreshing, "refresh_figures")
    store.budgets.upsert(
        table("budgets", [(1, "aws", 2026, 100, "USD", 0.9)]), BUDGET_KEY
    )
    prepare_query(3)().awaitTermination()
    prepare_query(4, "2026-12-31")().awaitTermination()
    assert refreshed_orgs == ["all", [2], "all", "all"]


def test_stream_fails_after_losing_its_checkpoint(
    store, deliver, monkeypatch, tmp_path
):
    export_df = deliver("gcp_billing_export", [make_gcp_charge("2026-08-01 12:00", 2)])
    billing.watch_gcp_spend(store, export_df).awaitTermination()
    monkeypatch.setattr(
        store, "checkpoint", lambda name: str(tmp_path / "fresh" / name)
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        billing.watch_gcp_spend(store, export_df).awaitTermination()
