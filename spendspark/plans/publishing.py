"""Jobs that publish the store to a static site, with one directory of files per organisation.

Every run writes to the same paths. Files are replaced atomically, so readers never see a partial file. A file
that no longer has any data is overwritten with an empty one, so a site must not be shared between stores.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    count,
    flatten,
    lit,
)

from spendspark.concurrency import side_by_side
from spendspark.functions.money import as_double, total
from spendspark.operators.grouping import union_all
from spendspark.operators.workload_views import VIEWS, View
from spendspark.plans.budgeting import load_budget_outlook
from spendspark.scratch import scratch_scope
from spendspark.sinks.dashboard import DASHBOARD_FILE, read_dashboards, write_dashboards
from spendspark.sinks.plain_files import owner_of, read_files
from spendspark.sinks.report import REPORT_FILE, parse_report_files, write_reports
from spendspark.sinks.store import Store
from spendspark.sinks.workload_document import (
    WORKLOAD_FILE,
    read_workload_documents,
    write_workload_documents,
)


def publish_dashboards(
    store: Store, as_of: date, generated_at: datetime, site_dir: str
) -> None:
    """Write every organisation's ``dashboard.json``."""
    with scratch_scope(store.spark):
        write_dashboards(
            store.spend.read(),
            store.budgets.read(),
            store.providers,
            as_of,
            generated_at,
            site_dir,
        )


def publish_report(
    store: Store, as_of: date, site_dir: str, outlook: DataFrame | None = None
) -> None:
    """Write every organisation's ``report.csv``. Pass ``outlook`` to reuse a ``load_budget_outlook`` result."""
    with scratch_scope(store.spark):
        write_reports(
            load_budget_outlook(store, as_of) if outlook is None else outlook, site_dir
        )


def publish_workloads(
    store: Store, generated_at: datetime, site_dir: str, views: Sequence[View] = VIEWS
) -> None:
    """Write every organisation's ``scale.json`` from the full stored history of ``views``.

    Raises ``ValueError`` if none of the views has any rows, since that means nothing was ever collected.
    """
    summaries = store.workload_summaries.current()
    if summaries.where(col("view_name").isin([view.name for view in views])).isEmpty():
        raise ValueError(
            f"no workload rows are stored for {', '.join(view.name for view in views)}"
        )
    with scratch_scope(store.spark):
        write_workload_documents(summaries, generated_at, site_dir, views)


def publish_site(
    store: Store,
    as_of: date,
    generated_at: datetime,
    site_dir: str,
    views: Sequence[View] = VIEWS,
) -> None:
    """Write all dashboards and reports, plus workload documents for organisations that have workloads."""
    with scratch_scope(store.spark):
        side_by_side(
            store.spark,
            lambda: publish_dashboards(store, as_of, generated_at, site_dir),
            lambda: publish_report(store, as_of, site_dir),
            lambda: write_workload_documents(
                store.workload_summaries.current(), generated_at, site_dir, views
            ),
        )


def summarize_published_files(spark: SparkSession, site_dir: str) -> DataFrame:
    """Read back the site and return one row per file: generation time, last covered date, entry count and total.

    Entries are current services for a dashboard, lines for a report, and groups for a workload document.
    An organisation's dashboard and report must have the same total, which is its year-to-date spend.
    """

    def summarize_document(
        file_name: str, chunks: DataFrame, through_date_col: str, amounts: Column
    ) -> DataFrame:
        # An entry split across chunks has its amount in only one of them.
        amounts = array_compact(amounts)
        chunk_total = aggregate(
            amounts, lit(0.0), lambda acc, amount: acc + as_double(amount)
        )
        return chunks.groupBy("org_id", lit(file_name).alias("file_name")).agg(
            F.max(col("generatedAt").cast("timestamp")).alias("generated_at"),
            F.max(through_date_col).alias("through_date"),
            total(array_size(amounts)).alias("entry_count"),
            total(chunk_total).alias("total"),
        )

    services, groups = (
        flatten(array_compact(field))
        for field in ("providers.topServices", "clouds.groups")
    )
    report_files = read_files(spark, site_dir, REPORT_FILE)
    reports = union_all(
        [report_files.select(owner_of("path")), parse_report_files(report_files)]
    )
    reports = reports.groupBy("org_id", lit(REPORT_FILE).alias("file_name"))
    year_to_date = total("number_value", col("label") == "YTD")
    return union_all(
        [
            summarize_document(
                DASHBOARD_FILE,
                read_dashboards(spark, site_dir),
                "asOf",
                services["ytd"],
            ),
            summarize_document(
                WORKLOAD_FILE,
                read_workload_documents(spark, site_dir),
                "end",
                groups["cost"],
            ),
            reports.agg(
                count("line_no").alias("entry_count"), year_to_date.alias("total")
            ),
        ]
    )
