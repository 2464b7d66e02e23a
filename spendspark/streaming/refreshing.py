"""Keep budget metrics and the outbox in sync with a stream of dropped files, including across restarts."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendspark.plans.budgeting import refresh_figures
from spendspark.sinks.editions import get_current_version, write_next_version
from spendspark.sinks.store import Store
from spendspark.sources.csv_exports import FILE_COLUMNS


def _get_refresh_state(store: Store, as_of: date) -> dict:
    return {
        "as_of": as_of.isoformat(),
        "budgets": store.budgets.version,
        "spend": store.spend.version,
    }


def metrics_are_current(store: Store, as_of: date, state_folder: str) -> bool:
    """Return whether the last ``refresh_after_load`` completed for ``as_of`` and the current spend and budget versions."""
    return get_current_version(store.spark, state_folder).note == _get_refresh_state(
        store, as_of
    )


@contextmanager
def refresh_after_load(
    store: Store, files: DataFrame, as_of: date, state_folder: str
) -> Iterator[None]:
    """Run ``refresh_figures`` for the affected organisations after the ``with`` block has loaded ``files``.

    ``state_folder``, in the stream's checkpoint, records the date and the spend and budget versions that the metrics
    were computed from. While these match, only organisations with loaded files are recomputed. A new date or a change
    by another job triggers a full refresh. Files are recorded before loading, so the files of an interrupted batch
    are included in the next refresh even if they are never redelivered.
    """
    spark = store.spark
    files = files.select(*FILE_COLUMNS)
    state = get_current_version(spark, state_folder)
    affected_keys_df = None
    pre_load_metadata = _get_refresh_state(store, as_of)
    in_progress_metadata = pre_load_metadata | {"spend": None}
    if state.note in (pre_load_metadata, in_progress_metadata):
        if state.note == in_progress_metadata:
            files = files.union(spark.read.schema(files.schema).parquet(state.folder))
        with write_next_version(spark, state) as state:
            files.write.parquet(state.folder)
            state.note.update(in_progress_metadata)
    yield
    if state.note == in_progress_metadata:
        log_entries_df = store.drop_log.entries_of(
            spark.read.schema(files.schema).parquet(state.folder), FILE_COLUMNS
        )
        affected_keys_df = (
            log_entries_df.where(col("records") > 0)
            .select("org_id", col("folder").alias("provider"))
            .distinct()
        )
    refresh_figures(store, as_of, affected_keys_df)
    with write_next_version(spark, state) as next_state:
        next_state.note.update(pre_load_metadata, spend=store.spend.version)
