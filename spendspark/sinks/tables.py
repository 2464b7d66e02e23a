"""Parquet tables maintained by the jobs: versioned partitioned tables and append-only logs."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from spendspark import filesystem
from spendspark.functions.columns import all_of, any_of
from spendspark.functions.dates import DayRange, truncate_to_month, shift_month
from spendspark.functions.money import sum_money
from spendspark.operators import merging
from spendspark.operators.grouping import union_all
from spendspark.operators.merging import ChangeSet
from spendspark.scratch import materialize, scratch_scope
from spendspark.sinks.editions import (
    OutputVersion,
    get_current_version,
    write_next_version,
    get_version_folder,
    parse_version_number,
)
from spendspark.sources.tables import empty_table


class BatchId(NamedTuple):
    """Identifies a streaming micro-batch. ``stream`` is the checkpoint id; its batches are numbered from 0."""

    stream: str
    number: int


class Table:
    """A table partitioned by ``partition_col``, by the month of the date column ``day``, or by both.

    If ``buckets`` is greater than 1, it is also partitioned by a hash of ``org_id``. The bucket count is
    fixed by the first write.

    Each write rewrites only the affected partitions into a new version, whose metadata maps every
    partition to the version that stores it. Partition names look like ``gcp/2026-07-01/5``. A table that
    was never written reads as empty. Input DataFrames are evaluated more than once, so materialize
    expensive ones first. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str | None,
        day: str | None,
        buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.section = partition_col
        self.day = day
        self._buckets_if_new = buckets

    @cached_property
    def buckets(self) -> int:
        """The number of ``org_id`` hash buckets."""
        metadata = self._edition().note
        return (
            metadata.get("buckets", 1)
            if "partitions" in metadata
            else self._buckets_if_new
        )

    @property
    def version(self) -> int:
        """The current version number, which increases with every commit."""
        return self._edition().number

    def adopt(self, parquet_path: str) -> None:
        """Initialize from an existing Parquet table, which is read in place and never modified or copied."""
        version = self._edition()
        parquet_path = filesystem.qualify_path(self.spark, parquet_path)
        if version.note.get("adopted") == parquet_path:
            return
        if version.number:
            raise ValueError(
                f"{self.path} is in use already and cannot adopt {parquet_path}"
            )
        with write_next_version(self.spark, version) as initial_version:
            initial_version.note["adopted"] = parquet_path

    def read(self, window: DayRange | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally filtered to ``window``. Later writes do not affect the result."""
        return self._read(self._edition(), window=window)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to."""
        version = self._edition()
        return self._read(version, self._partitions_of(df) if version.number else set())

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> ChangeSet:
        """Insert the rows of ``df``, replacing all existing rows with a matching key."""
        return self._apply(
            self._partitions_of(df),
            lambda existing_df: merging.replace(existing_df, df, df.select(*key_cols)),
        )

    def replace(
        self,
        df: DataFrame,
        scope: DataFrame,
        only: Column | None = None,
        compare: Mapping[str, Column] | None = None,
    ) -> ChangeSet:
        """Replace the existing rows that match ``scope`` with ``df``. See ``merging.replace``."""

        def compute_changes(existing_df: DataFrame) -> ChangeSet:
            return merging.replace(existing_df, df, scope, only, compare)

        scope_has_partition_cols = all(
            name in scope.columns for name in (self.section, self.day) if name
        )
        delete_scope = (
            scope if scope_has_partition_cols else compute_changes(self.read()).removed
        )
        return self._apply(self._partitions_of(df, delete_scope), compute_changes)

    def replace_range(
        self, df: DataFrame, scope: DataFrame, window: DayRange
    ) -> ChangeSet:
        """Replace the rows in ``window`` of each series in ``scope`` with ``df``, which must fall within ``window``."""
        months = explode(lit(window.months()).cast("array<date>"))
        partitions = self._partitions_of(scope.withColumn(self.day, months))
        return self._apply(
            partitions,
            lambda existing_df: merging.replace_range(
                existing_df, df, scope, window, self.day
            ),
        )

    def replace_spans(self, df: DataFrame, series_cols: Sequence[str]) -> ChangeSet:
        """Overwrite each series in ``df`` from its earliest to its latest date in ``df``, inclusive."""
        date_bounds = F.min(self.day).alias("first_day"), F.max(self.day).alias(
            "last_day"
        )
        date_ranges = materialize(df.groupBy(*series_cols).agg(*date_bounds))

        def compute_changes(existing_df: DataFrame) -> ChangeSet:
            return merging.replace_date_ranges(existing_df, df, date_ranges, self.day)

        return self._apply(
            self._partitions_of(df, compute_changes(self.read()).removed),
            compute_changes,
        )

    def replace_where(self, df: DataFrame, condition: Column) -> None:
        """Replace all existing rows that match ``condition`` with ``df``."""
        version = self._edition()
        partitions = self._partitions_of(df, self._read(version).where(condition))
        retained_df = self._read(version, partitions).where(~condition)
        self._write(
            version,
            retained_df.unionByName(df.select(*retained_df.columns)),
            partitions,
        )

    def accumulate(
        self, df: DataFrame, amount_cols: Sequence[str], batch_id: BatchId
    ) -> None:
        """Add a micro-batch's ``amount_cols`` to the running totals, keyed by all other columns.

        The batch id is committed together with the totals, so replaying a batch is idempotent. Batches from
        a different checkpoint are rejected, because there is no way to tell which rows were already counted.
        """
        version = self._edition()
        if version.note.get("stream", batch_id.stream) != batch_id.stream:
            raise RuntimeError(
                f"{self.path} was summed under another checkpoint; restore that or use a new store"
            )
        if batch_id.number <= version.note.get("batch_id", -1):
            return
        partitions = self._partitions_of(df)
        existing_df = self._read(version, partitions)
        key_cols = [name for name in existing_df.columns if name not in amount_cols]
        totals_df = (
            existing_df.unionByName(df)
            .groupBy(*key_cols)
            .agg(*(sum_money(name).alias(name) for name in amount_cols))
        )
        self._write(
            version,
            totals_df,
            partitions,
            stream=batch_id.stream,
            batch_id=batch_id.number,
        )

    def folders_in_use(self) -> list[str]:
        """Return the version directories with live data. The others can be deleted once no reader needs them."""
        version_names = self._edition().note.get("partitions", {}).values()
        return sorted({get_version_folder(self.path, name) for name in version_names})

    def _edition(self) -> OutputVersion:
        return get_current_version(self.spark, self.path)

    def _partition_columns(self) -> dict[str, Column]:
        columns = {self.section: col(self.section)} if self.section else {}
        columns |= {"month": truncate_to_month(self.day)} if self.day else {}
        return columns | ({"bucket": self._bucket()} if self.buckets > 1 else {})

    def _bucket(self) -> Column:
        return pmod(F.hash(col("org_id").cast("bigint")), self.buckets)

    def _partitions_of(self, *dfs: DataFrame) -> set[str]:
        """Collect the names of the partitions in ``dfs``: at most partition values x months x buckets."""
        columns = self._partition_columns()
        partitions_df = union_all(
            df.select(*columns.values()).toDF(*columns) for df in dfs
        ).distinct()
        return {
            row[0] for row in partitions_df.select(concat_ws("/", *columns)).collect()
        }

    def _falls_in(self, partitions: Collection[str]) -> Column:
        """Build a predicate for rows in ``partitions``, with date bounds that can be pushed down to a Parquet scan."""
        if not self.day:
            return col(self.section).cast("string").isin(sorted(partitions))
        months_by_value_and_bucket = defaultdict(list)
        buckets_by_value_and_months = defaultdict(list)
        for partition in sorted(partitions):
            prefix, _, bucket = (
                partition.rpartition("/") if self.buckets > 1 else (partition, "", "0")
            )
            partition_value, _, month = prefix.rpartition("/")
            months_by_value_and_bucket[partition_value, int(bucket)].append(
                f"DATE '{month}'"
            )
        for (partition_value, bucket), months in months_by_value_and_bucket.items():
            buckets_by_value_and_months[partition_value, tuple(months)].append(bucket)
        predicates = []
        for (partition_value, months), buckets in buckets_by_value_and_months.items():
            month_filter = expr(
                f"{self.day} BETWEEN {months[0]} AND last_day({months[-1]})"
                f" AND trunc({self.day}, 'month') IN ({', '.join(months)})"
            )
            value_filters = (
                [col(self.section) == partition_value] if self.section else []
            )
            bucket_filters = (
                [self._bucket().isin(buckets)] if len(buckets) < self.buckets else []
            )
            predicates.append(all_of([*value_filters, month_filter, *bucket_filters]))
        return any_of(predicates)

    def _read(
        self,
        version: OutputVersion,
        partitions: set[str] | None = None,
        window: DayRange | None = None,
    ) -> DataFrame:
        partition_versions = version.note.get("partitions", {})
        selected_partitions = (
            partition_versions.keys()
            if partitions is None
            else partition_versions.keys() & partitions
        )
        dfs = (
            [
                self._read_written(
                    {name: partition_versions[name] for name in selected_partitions},
                    window,
                )
            ]
            if selected_partitions
            else []
        )
        if "adopted" in version.note:
            adopted_df = self.spark.read.schema(self.schema).parquet(
                version.note["adopted"]
            )
            not_overwritten = (
                ~self._falls_in(partition_versions)
                if partitions is None
                else self._falls_in(partitions - selected_partitions)
            )
            dfs.append(adopted_df.where(not_overwritten))
        df = union_all(dfs) if dfs else empty_table(self.spark, self.schema)
        return df.where(window.holds_day(self.day)) if window else df

    def _read_written(
        self, partition_versions: Mapping[str, str], window: DayRange | None
    ) -> DataFrame:
        """Read each partition from the version that stores it. Partition pruning skips all other directories."""
        schema = f"{self.schema}, edition string" + (", month date" if self.day else "")
        schema += ", bucket int" if self.buckets > 1 else ""
        folders = sorted(
            {
                get_version_folder(self.path, version_name)
                for version_name in partition_versions.values()
            }
        )
        live_partitions = sorted(
            f"{version_name}/{partition}"
            for partition, version_name in partition_versions.items()
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        df = df.where(
            concat_ws("/", "edition", *self._partition_columns()).isin(live_partitions)
        )
        if window:
            df = df.where(
                DayRange(shift_month(window.start, 0), window.end).holds_day("month")
            )
        return df.select(*StructType.fromDDL(self.schema).names)

    def _apply(
        self, partitions: set[str], compute_changes: Callable[[DataFrame], ChangeSet]
    ) -> ChangeSet:
        version = self._edition()
        changes = compute_changes(self._read(version, partitions))
        self._write(version, changes.result, partitions)
        return changes

    def _spread(self, df: DataFrame) -> DataFrame:
        """Rebalance so that large partitions are split across tasks and small ones are written as a single file."""
        return df.hint("rebalance", *self._partition_columns())

    def _write(
        self,
        previous_version: OutputVersion,
        df: DataFrame,
        partitions: set[str],
        **metadata: int | str,
    ) -> None:
        if not partitions:
            return
        columns = self._partition_columns()
        sorted_df = self._spread(df.withColumns(columns)).sortWithinPartitions(
            *columns, "org_id"
        )
        with write_next_version(self.spark, previous_version) as version:
            sorted_df.write.partitionBy(*columns).parquet(version.folder)
            partition_versions = previous_version.note.get(
                "partitions", {}
            ) | dict.fromkeys(sorted(partitions), version.name)
            version.note.update(
                metadata, partitions=partition_versions, buckets=self.buckets
            )


class SummaryTable(Table):
    """An incrementally refreshed aggregate of ``source``. ``summarise`` must aggregate each partition independently.

    The result is written without rebalancing, so ``summarise`` should co-locate rows by partition value and month.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        source: Table,
        summarise: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(source.spark, path, schema, source.section, source.day)
        self._source, self._summarise = source, summarise

    @property
    def buckets(self) -> int:
        return self._source.buckets

    def current(self) -> DataFrame:
        """Recompute only the partitions that changed in the source since the last refresh, then read the table."""
        summary_version = self._edition()
        source_version = self._source._edition()
        last_processed_version = summary_version.note.get("source_edition", 0)
        if last_processed_version or "adopted" not in source_version.note:
            partition_versions = source_version.note.get("partitions", {})
            changed_partitions = {
                partition
                for partition, version_name in partition_versions.items()
                if parse_version_number(version_name) > last_processed_version
            }
            source_df = self._source._read(source_version, changed_partitions)
        else:
            source_df = self._source._read(source_version)
            changed_partitions = self._partitions_of(source_df)
        if changed_partitions:
            with scratch_scope(self.spark):
                self._write(
                    summary_version,
                    self._summarise(source_df),
                    changed_partitions,
                    source_edition=source_version.number,
                )
        return self.read()

    def _spread(self, df: DataFrame) -> DataFrame:
        return df


class LogTable:
    """An append-only table in which each job run writes its report as one entry."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new entry and return its rows read back from storage."""
        entry_path = self._write_entry(
            df.withColumn("logged_at", current_timestamp()), f"entry-{uuid.uuid4().hex}"
        )
        return self.spark.read.schema(self.schema).parquet(entry_path)

    def read(self) -> DataFrame:
        """Read the rows of all entries, including their ``logged_at`` timestamp."""
        return self._read(
            [self.path] if filesystem.exists(self.spark, self.path) else []
        )

    def _write_entry(self, df: DataFrame, name: str) -> str:
        entry_path = f"{self.path}/{name}"
        df.write.parquet(entry_path)
        return entry_path

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, logged_at timestamp"
        if not folders:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )


class InputLog(LogTable):
    """A log of ingested inputs, used to deduplicate inputs that are delivered again.

    Entries are partitioned by the UTC date of their latest ``timestamp_col`` value. Checking a batch of
    recent inputs therefore lists only recent entries, regardless of the size of the log.
    """

    _DAY_PREFIX = "until-"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, timestamp_col: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.made_at = timestamp_col

    def unlisted(self, inputs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``inputs`` whose key is not in the log yet.

        Only the keys are anti-joined against the log rows since the earliest input. The earliest timestamp
        among the new keys then bounds the scan of ``inputs``, so the large columns of older inputs are never read.
        """
        if not filesystem.exists(self.spark, self.path):
            return inputs
        logged_df = self._read_since(self._micros(inputs, F.min))
        new_keys_df = materialize(
            inputs.select(*dict.fromkeys([*key_cols, self.made_at])).join(
                logged_df, list(key_cols), "left_anti"
            )
        )
        return inputs.where(self._is_since(self._micros(new_keys_df, F.min))).join(
            new_keys_df, list(key_cols), "left_semi"
        )

    def entries_of(self, inputs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the log rows that match ``inputs`` by key, reading only rows since the earliest input."""
        earliest_micros = (
            self._micros(inputs, F.min)
            if filesystem.exists(self.spark, self.path)
            else None
        )
        return self._read_since(earliest_micros).join(
            inputs.select(*key_cols), list(key_cols), "left_semi"
        )

    def _write_entry(self, df: DataFrame, name: str) -> str:
        staged_path = super()._write_entry(df, f"_drafts/{name}")
        latest_micros = self._micros(self._read([staged_path]), F.max)
        return filesystem.move_to_directory(
            self.spark,
            staged_path,
            f"{self.path}/{self._day_folder(latest_micros or 0)}",
        )

    def _read_since(self, micros: int | None) -> DataFrame:
        if micros is None:
            return self._read([])
        names = filesystem.list_directory(self.spark, self.path)
        start_folder = self._day_folder(micros)
        recent_folders = [
            name
            for name in names
            if name.startswith(self._DAY_PREFIX) and name >= start_folder
        ]
        unpartitioned_entries = [name for name in names if name.startswith("entry-")]
        return self._read(
            [f"{self.path}/{name}" for name in recent_folders + unpartitioned_entries]
        ).where(self._is_since(micros))

    def _micros(
        self, df: DataFrame, agg_func: Callable[[Column], Column]
    ) -> int | None:
        return df.agg(agg_func(unix_micros(self.made_at))).first()[0]

    def _is_since(self, micros: int | None) -> Column:
        return col(self.made_at) >= timestamp_micros(lit(micros).cast("bigint"))

    def _day_folder(self, micros: int) -> str:
        return f"{self._DAY_PREFIX}{date(1970, 1, 1) + timedelta(microseconds=micros)}"
