"""Refresh the workload table: derive each view's daily rows, compact them and overwrite the stored rows.

A refresh reads raw and stored rows only for the months in its window. Counts and documents cover the full
history and are built from the store's monthly summaries.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from spendspark.concurrency import side_by_side
from spendspark.functions.dates import DayRange
from spendspark.functions.labels import JOB_LABEL
from spendspark.functions.money import total
from spendspark.operators import workload_views
from spendspark.operators.grouping import union_all
from spendspark.operators.workload_views import (
    ACCOUNT_VIEW,
    JOB_VIEW,
    PROJECT_VIEW,
    VIEWS,
    View,
)
from spendspark.operators.workloads import MAX_ITEMS_PER_DAY, compact_items
from spendspark.plans.publishing import publish_workloads
from spendspark.schemas import VIEW_KEY
from spendspark.scratch import materialize, scratch_scope
from spendspark.sinks.store import Store


class DerivedView(NamedTuple):
    """A view's newly derived rows, their raw source table, and the metadata used in published documents."""

    name: str
    rows: DataFrame
    source: DataFrame
    group_kind: str = "group"
    note: str = ""


class RawSource(NamedTuple):
    """A raw table, its rows within the refresh window (``recent``), and the views derived from it."""

    table: DataFrame
    recent: DataFrame
    views: Sequence[View | DerivedView]

    def covered(self, stored_views: DataFrame) -> DataFrame:
        """Filter ``stored_views`` to this source's views, for organisations with at least one row in the raw table.

        Nearly all organisations match within the window, so the full history is scanned only for the rest.
        """
        source_views = stored_views.where(
            col("view_name").isin([view.name for view in self.views])
        )
        unmatched_views = source_views
        for raw_df in (self.recent, self.table):
            min_org_id, max_org_id = unmatched_views.agg(
                F.min("org_id"), F.max("org_id")
            ).first()
            if min_org_id is None:
                break
            source_orgs = (
                raw_df.select("org_id")
                .where(col("org_id").between(min_org_id, max_org_id))
                .distinct()
            )
            unmatched_views = materialize(
                unmatched_views.join(source_orgs, "org_id", "left_anti")
            )
        return source_views.join(unmatched_views, "org_id", "left_anti")


@dataclass(frozen=True)
class WorkloadSources:
    """The raw tables and the settings that select test workloads from them. Views with missing inputs are skipped.

    ``own_views`` adds custom views to the three standard ones, each with one row per day, group and item.
    """

    gcp_export: DataFrame | None = None
    aws_items: DataFrame | None = None
    accounts: DataFrame | None = None
    label_key: str = JOB_LABEL
    job_keywords: Sequence[str] = workload_views.JOB_KEYWORDS
    project_pattern: str = workload_views.PROJECT_PATTERN
    own_views: Sequence[DerivedView] = ()

    @property
    def views(self) -> list[View]:
        """The standard views followed by the custom views."""
        return [
            *VIEWS,
            *(View(view.name, view.group_kind, view.note) for view in self.own_views),
        ]

    def derive(
        self, window: DayRange | None, skip: Collection[str] = ()
    ) -> list[tuple[DataFrame, RawSource]]:
        """Return a (derived rows, source) pair per raw table, for ``window`` or for all days if it is None."""
        in_window = window.holds_day("usage_date") if window else lit(True)
        is_recent = window.holds_instant("usage_start_time") if window else lit(False)
        custom_views = [
            (view.rows.where(in_window), view)
            for view in self.own_views
            if view.name not in skip
        ]
        derived = [
            (rows, RawSource(view.source, rows, [view])) for rows, view in custom_views
        ]
        gcp_views = [view for view in (JOB_VIEW, PROJECT_VIEW) if view.name not in skip]
        if self.gcp_export is not None and gcp_views:
            filter_args = self.label_key, self.job_keywords, self.project_pattern
            rows = workload_views.gcp_views(
                self.gcp_export, window, gcp_views, *filter_args
            )
            derived.append(
                (
                    rows,
                    RawSource(
                        self.gcp_export, self.gcp_export.where(is_recent), gcp_views
                    ),
                )
            )
        if (
            self.aws_items is not None
            and self.accounts is not None
            and ACCOUNT_VIEW.name not in skip
        ):
            rows = workload_views.by_account(self.aws_items, self.accounts, window)
            derived.append(
                (
                    rows,
                    RawSource(
                        self.aws_items, self.aws_items.where(is_recent), [ACCOUNT_VIEW]
                    ),
                )
            )
        return derived


def _get_views_to_replace(
    stored_df: DataFrame, raw_sources: Sequence[RawSource]
) -> DataFrame:
    """Return the keys of the views whose stored rows are deleted even if no new rows are derived."""
    view_keys = materialize(stored_df.select(*VIEW_KEY).distinct())
    return union_all(
        side_by_side(
            stored_df.sparkSession,
            *(partial(source.covered, view_keys) for source in raw_sources),
        )
    )


def store_workloads(
    store: Store,
    sources: WorkloadSources,
    window: DayRange | None,
    skip: Collection[str] = (),
    items_per_day: int = MAX_ITEMS_PER_DAY,
) -> DataFrame:
    """Overwrite the days in ``window``, or the full history if it is None, in every view not listed in ``skip``.

    An organisation with no rows at all in a view's raw table keeps its stored rows. Returns the records
    appended to ``store.workload_log``: the fetched and stored row counts per view.
    """
    if unknown_views := set(skip) - {view.name for view in sources.views}:
        raise ValueError(
            f"cannot skip unknown views: {', '.join(sorted(unknown_views))}"
        )
    derived = sources.derive(window, skip)
    count_dfs = []
    with scratch_scope(store.spark):
        if derived:
            new_rows, views_to_replace = side_by_side(
                store.spark,
                lambda: materialize(
                    compact_items(union_all(rows for rows, _ in derived), items_per_day)
                ),
                lambda: materialize(
                    _get_views_to_replace(
                        store.workloads.read(window), [source for _, source in derived]
                    )
                ),
            )
            scope = views_to_replace.union(new_rows.select(*VIEW_KEY).distinct())
            if window:
                store.workloads.replace_range(new_rows, scope, window)
            else:
                store.workloads.replace(new_rows, scope)
            count_dfs.append(new_rows.select("view_name", lit(1).alias("fetched")))
        daily_summaries = store.workload_summaries.current().where(isnull("item"))
        count_dfs.append(
            daily_summaries.select("view_name", lit(0).alias("fetched"), "row_count")
        )
        agg_exprs = [
            total("fetched").alias("fetched"),
            total("row_count").alias("stored"),
        ]
        return store.workload_log.append(
            union_all(count_dfs).groupBy("view_name").agg(*agg_exprs)
        )


def refresh_workloads(
    store: Store,
    sources: WorkloadSources,
    window: DayRange | None,
    generated_at: datetime,
    output: str,
    skip: Collection[str] = (),
    rebuild_only: bool = False,
) -> DataFrame:
    """Run ``store_workloads`` for a window, then publish the documents for the full history.

    With ``rebuild_only``, no rows are derived and no window is required. Fails if no workload rows are stored.
    """
    if window is None and not rebuild_only:
        raise ValueError("a refresh needs a window")
    counts = store_workloads(
        store, WorkloadSources() if rebuild_only else sources, window, skip
    )
    publish_workloads(store, generated_at, output, sources.views)
    return counts
