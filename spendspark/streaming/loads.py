"""Streaming queries that keep the spend table up to date. For ``trigger_interval``, see ``batches.start_stream``."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendspark import filesystem
from spendspark.functions.money import USD
from spendspark.plans.archiving import archive_loaded_files
from spendspark.plans.collection import collect_runs
from spendspark.plans.csv_loads import ingest_dropped_files
from spendspark.scratch import materialize
from spendspark.sinks.store import Store
from spendspark.sinks.tables import BatchId
from spendspark.sources.csv_profiles import STANDARD_PROFILES, CsvProfile
from spendspark.streaming.batches import start_stream
from spendspark.streaming.folder_source import stream_drop_folder
from spendspark.streaming.polling import poll_changed_files, create_tick_stream
from spendspark.streaming.refreshing import metrics_are_current, refresh_after_load

# All UTC offsets are multiples of 15 minutes, so this interval aligns with midnight in every time zone.
WAKE_INTERVAL_SECONDS = 15 * 60


class _FileStream(NamedTuple):
    """A stream, its checkpoint name, and a function that resolves a micro-batch to its dropped files."""

    name: str
    stream: DataFrame
    files_of: Callable[[DataFrame], AbstractContextManager[DataFrame]]


def _create_file_stream(
    store: Store, drop_folder: str | DataFrame, wake_seconds: int, quiet_seconds: float
) -> _FileStream:
    spark = store.spark
    if not isinstance(drop_folder, str):
        return _FileStream("dropped_files", drop_folder, nullcontext)
    if filesystem.qualify_path(spark, drop_folder).startswith("file:"):
        changes_df = stream_drop_folder(
            spark, drop_folder, wake_seconds=wake_seconds, quiet_seconds=quiet_seconds
        )
        # Materialize the batch: otherwise each action would list the folder again and could see different files.
        return _FileStream(
            "drop_folder_changes",
            changes_df,
            lambda batch_df: nullcontext(materialize(batch_df)),
        )
    checkpoint_name = "drop_folder_polls"
    folders = drop_folder, f"{store.checkpoint(checkpoint_name)}/listing"
    return _FileStream(
        checkpoint_name,
        create_tick_stream(spark),
        lambda _: poll_changed_files(spark, *folders, quiet_seconds=quiet_seconds),
    )


def watch_dropped_files(
    store: Store,
    drop_folder: str | DataFrame,
    default_currency: str = USD,
    profiles: Sequence[CsvProfile] = STANDARD_PROFILES,
    report_date: Callable[[], date] | None = None,
    trigger_interval: str | None = None,
    keep_history: bool = False,
    archive: str | None = None,
    quiet_seconds: float = 0,
) -> StreamingQuery:
    """Ingest CSV files as they arrive, recording each file's outcome in ``store.drop_log``.

    ``drop_folder`` is either a path containing ``<org_id>/<provider>/*.csv`` or a streaming DataFrame of files. The
    folder can be on any file system the session supports. An unchanged folder is only listed, and a corrected file
    may reuse the original file name. If ``archive`` is set, loaded files are moved there to keep the listing small.
    With ``keep_history``, ``store.revisions`` retains every version of each amount. With ``quiet_seconds``, a file in
    the folder is loaded only once it has been unmodified for that long, so a stalled upload is not treated as complete.

    If ``report_date`` is set (e.g. ``date.today``), each micro-batch ends with ``refresh_figures`` as of the date it
    returns. The first batch for a date runs a full refresh. Later batches refresh only the affected organisations,
    even after a restart. When a folder receives no files, metrics are still refreshed for a new date or for spend or
    budgets changed by another job. This is checked at startup and on the first trigger of each 15-minute interval.
    """
    is_folder = isinstance(drop_folder, str)
    if archive and not is_folder:
        raise ValueError("only the files of a folder can be archived")
    checkpoint_name, stream_df, get_batch_files = _create_file_stream(
        store, drop_folder, WAKE_INTERVAL_SECONDS if report_date else 0, quiet_seconds
    )
    state_folder = f"{store.checkpoint(checkpoint_name)}/figures"

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        as_of = report_date() if report_date else None
        with get_batch_files(batch_df) as files_df:
            if (
                is_folder
                and files_df.isEmpty()
                and (not as_of or metrics_are_current(store, as_of, state_folder))
            ):
                return
            with (
                refresh_after_load(store, files_df, as_of, state_folder)
                if as_of
                else nullcontext()
            ):
                ingest_dropped_files(
                    store,
                    files_df,
                    default_currency,
                    profiles,
                    keep_history=keep_history,
                )
            if archive:
                archive_loaded_files(store, files_df, archive)

    return start_stream(
        stream_df, store, checkpoint_name, process_batch, trigger_interval
    )


def watch_collector_runs(
    store: Store, runs_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply collector runs as they are saved, allowing out-of-order arrival. See ``plans.collection.collector_health``."""

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        collect_runs(store, batch_df, incremental=True)

    return start_stream(
        runs_df, store, "collector_runs", process_batch, trigger_interval
    )
