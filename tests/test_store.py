"""Tests for atomic table writes and for the location and cleanup of scratch data."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from spendspark import DayRange, Store, filesystem, task_files
from spendspark.concurrency import side_by_side
from spendspark.operators import merging
from spendspark.schemas import SPEND_KEY
from spendspark.scratch import materialize, scratch_scope, get_scratch_root
from spendspark.sinks.editions import get_current_version, write_next_version
from tests.building import day, table
from tests.failing import Stopped, inject_failure

FEBRUARY = DayRange.month("2026-02")


def spend(*rows):
    return table(
        "spend",
        [(1, provider, date, "", amount, "USD") for provider, date, amount in rows],
    )


def read_spend_amounts(store: Store) -> list[int]:
    return sorted(row.amount for row in store.spend.read().collect())


def make_series_df(provider: str):
    return table("org_id bigint, provider string", [(1, provider)])


def make_runs_df(*rows):
    return table("run_id bigint, started_at timestamp", rows)


@pytest.fixture(params=["written", "adopted"])
def filled(request, store, tmp_path) -> Store:
    special_chars_row = ("a/b %", "2026-02-05", 4)
    spend_df = spend(
        ("gcp", "2026-01-05", 1),
        ("gcp", "2026-02-05", 2),
        ("gcp", "2026-02-20", 3),
        special_chars_row,
    )
    if request.param == "written":
        store.spend.upsert(spend_df, SPEND_KEY)
    else:
        spend_df.write.parquet(str(tmp_path / "old"))
        store.spend.adopt(str(tmp_path / "old"))
    return store


def test_new_store_is_empty(store):
    assert store.spend.read().isEmpty()
    assert store.run_log.read().isEmpty()


def test_replace_range_with_no_rows_clears_range(filled):
    filled.spend.replace_range(spend(), make_series_df("gcp"), FEBRUARY)
    assert read_spend_amounts(Store(filled.spark, filled.root)) == [1, 4]


def test_only_affected_partitions_are_rewritten_and_earlier_reads_stay_valid(filled):
    before_df = filled.spend.read()
    first_half = DayRange(day("2026-02-01"), day("2026-02-15"))
    filled.spend.replace_range(
        spend(("gcp", "2026-02-06", 9)), make_series_df("gcp"), first_half
    )
    assert read_spend_amounts(filled) == [1, 3, 4, 9]
    assert sorted(row.amount for row in before_df.collect()) == [1, 2, 3, 4]
    version_dir = Path(get_current_version(filled.spark, filled.spend.path).folder)
    (partition_dir,) = {
        file.parent.relative_to(version_dir) for file in version_dir.rglob("*.parquet")
    }
    assert partition_dir.parts[:2] == ("provider=gcp", "month=2026-02-01")


def test_upsert_for_one_org_rewrites_only_its_bucket(spark, store):
    rows = [(org_id, "gcp", "2026-01-05", "", 1, "USD") for org_id in range(320)]
    store.spend.upsert(table("spend", rows), SPEND_KEY)
    reopened_store = Store(spark, store.root, org_buckets=3)
    reopened_store.spend.upsert(spend(("gcp", "2026-01-05", 2)), SPEND_KEY)
    assert read_spend_amounts(store) == [1] * 319 + [2]
    assert (
        spark.read.parquet(get_current_version(spark, store.spend.path).folder).count()
        < 40
    )


def test_failed_atomic_write_preserves_original_file(tmp_path):
    (tmp_path / "kept.txt").write_text("old")
    with pytest.raises(Stopped), task_files.atomic_write(
        f"file:{tmp_path}/kept.txt"
    ) as file:
        file.write(b"half")
        raise Stopped
    assert [file.read_text() for file in tmp_path.iterdir()] == ["old"]


def test_replace_range_rejects_out_of_range_rows_by_default(filled):
    out_of_range_df = spend(("gcp", "2026-01-31", 9))
    with pytest.raises(Exception, match="2026-01-31 lies outside the window"):
        filled.spend.replace_range(out_of_range_df, make_series_df("gcp"), FEBRUARY)
    assert read_spend_amounts(filled) == [1, 2, 3, 4]
    lenient_merge = merging.replace_range(
        filled.spend.read(),
        out_of_range_df,
        make_series_df("gcp"),
        FEBRUARY,
        append_outside=True,
    )
    assert sorted(row.amount for row in lenient_merge.result.collect()) == [1, 4, 9]


def test_write_that_fails_before_commit_marker_is_not_visible(filled):
    updates_df = spend(("gcp", "2026-01-05", 7), ("gcp", "2026-02-05", 8))
    with inject_failure(filesystem, "write_text"), pytest.raises(Stopped):
        filled.spend.upsert(updates_df, SPEND_KEY)
    assert read_spend_amounts(filled) == [1, 2, 3, 4]
    filled.spend.upsert(updates_df, SPEND_KEY)
    assert read_spend_amounts(filled) == [3, 4, 7, 8]


def test_superseded_versions_are_no_longer_in_use(store):
    for amount in (1, 2):
        store.spend.upsert(spend(("gcp", "2026-01-05", amount)), SPEND_KEY)
    assert store.spend.folders_in_use() == [
        get_current_version(store.spark, store.spend.path).folder
    ]


def test_adopt_rejects_table_already_in_use(filled):
    with pytest.raises(ValueError, match="in use"):
        filled.spend.adopt("elsewhere")


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    base_version = get_current_version(spark, str(tmp_path))
    with pytest.raises(FileExistsError), write_next_version(
        spark, base_version
    ), write_next_version(spark, base_version) as committed_version:
        pass
    assert get_current_version(spark, str(tmp_path)).name == committed_version.name


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(1)).inputFiles()[0]
        assert urlparse(scoped_file).path.startswith(
            urlparse(get_scratch_root(spark)).path
        )
    assert not Path(urlparse(scoped_file).path).exists()
    assert unscoped_df.count() == 1


def test_concurrent_steps_share_scratch_scope_and_finish_before_error_propagates(spark):
    def failing_step() -> None:
        raise Stopped

    written_files = []
    with pytest.raises(Stopped), scratch_scope(spark):
        side_by_side(
            spark,
            failing_step,
            lambda: written_files.extend(materialize(spark.range(1)).inputFiles()),
        )
    assert written_files and not Path(urlparse(written_files[0]).path).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_scratch_root(cluster_session) == "hdfs:///shared"
