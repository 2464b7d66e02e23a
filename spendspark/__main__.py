"""Command-line entry point for the scheduled jobs, run with ``python -m spendspark`` or ``spark-submit``."""

import argparse
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from spendspark import DayRange, InputTables, Store, build_session
from spendspark.functions.money import USD
from spendspark.plans.archiving import work_off_drop_folder
from spendspark.plans.budgeting import apply_budget_requests
from spendspark.plans.csv_loads import ingest_dropped_files, load_usage_reports
from spendspark.plans.daily import run_daily_update
from spendspark.plans.migration import export_file_store, import_file_store
from spendspark.plans.publishing import publish_site, summarize_published_files
from spendspark.plans.restatement import restate
from spendspark.plans.workload_refresh import WorkloadSources, refresh_workloads
from spendspark.sources.csv_profiles import STANDARD_PROFILES
from spendspark.sources.folders import read_csv_files

_PROFILES = {profile.format_name: profile for profile in STANDARD_PROFILES}


def _get_restatement_window(args: argparse.Namespace) -> DayRange:
    if args.period or args.start or args.end:
        return DayRange.resolve(args.period, args.start, args.end)
    return DayRange.restated_on(args.date)


def _run(store: Store, args: argparse.Namespace) -> DataFrame:
    now = datetime.now(timezone.utc)
    if args.job == "ingest":
        ingest_kwargs = {
            name: getattr(args, name)
            for name in ("org_id", "keep_history", "quiet_seconds")
        }
        if args.archive:
            return work_off_drop_folder(
                store,
                args.drop_folder,
                args.archive,
                now,
                args.currency,
                **ingest_kwargs
            )
        return ingest_dropped_files(
            store, args.drop_folder, args.currency, **ingest_kwargs
        )
    if args.job == "usage":
        reports = read_csv_files(store.spark, args.reports, args.org_id)
        return load_usage_reports(store, reports, _PROFILES[args.format])
    if args.job == "publish":
        publish_site(store, args.date, now, args.output)
        return summarize_published_files(store.spark, args.output)
    if args.job == "import":
        return import_file_store(store, args.source, args.org_id)
    if args.job == "export":
        table_dfs = (
            table.read() for table in (store.spend, store.budgets, store.workloads)
        )
        return export_file_store(*table_dfs, store.providers, args.output)
    tables = InputTables(store.spark, args.tables)
    gcp_export = tables.get("gcp_billing_export")
    aws_items = tables.get("aws_line_items")
    if args.job == "budgets":
        return apply_budget_requests(store, tables["budget_requests"])
    if args.job == "daily":
        return run_daily_update(
            store, args.date, args.output, gcp_export, tables.get("collector_runs")
        )
    if args.job == "restate":
        return restate(store, _get_restatement_window(args), gcp_export, aws_items)
    sources = WorkloadSources(gcp_export, aws_items, tables.get("workload_accounts"))
    return refresh_workloads(
        store,
        sources,
        _get_restatement_window(args),
        now,
        args.output,
        args.skip,
        args.rebuild_only,
    )


def _build_parser() -> argparse.ArgumentParser:
    table_args, output_args, date_args, window_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    table_args.add_argument(
        "--tables",
        required=True,
        help="folder of input tables; absent ones are skipped",
    )
    output_args.add_argument("--output", required=True, help="folder to publish in")
    date_args.add_argument(
        "--date",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="run date",
    )
    window_args.add_argument(
        "--period",
        help="month to derive, as YYYY-MM; by default last month and this one",
    )
    window_args.add_argument(
        "--start", type=date.fromisoformat, help="first day to derive"
    )
    window_args.add_argument(
        "--end", type=date.fromisoformat, help="day after the last one to derive"
    )

    parser = argparse.ArgumentParser(
        prog="spendspark", description="Run one job against a store."
    )
    parser.add_argument("store", help="folder of the store")
    jobs = parser.add_subparsers(dest="job", required=True)
    jobs.add_parser(
        "daily",
        parents=[table_args, output_args, date_args],
        help="collect, publish and alert",
    )
    jobs.add_parser(
        "budgets",
        parents=[table_args],
        help="apply budget requests, and show the refused ones",
    )
    jobs.add_parser(
        "restate",
        parents=[table_args, date_args, window_args],
        help="derive GCP and AWS spend from raw rows",
    )
    jobs.add_parser(
        "publish",
        parents=[output_args, date_args],
        help="write every organisation's files for the site",
    )
    jobs.add_parser(
        "export", parents=[output_args], help="bring a file-based store up to date"
    )

    workloads_parser = jobs.add_parser(
        "workloads",
        parents=[table_args, output_args, date_args, window_args],
        help="refresh workload views",
    )
    workloads_parser.add_argument(
        "--skip",
        action="append",
        default=[],
        metavar="VIEW",
        help="view to leave as it is",
    )
    workloads_parser.add_argument(
        "--rebuild-only", action="store_true", help="only publish from the stored rows"
    )

    ingest_parser = jobs.add_parser(
        "ingest", help="load the new CSV files of a drop folder"
    )
    ingest_parser.add_argument("drop_folder")
    ingest_parser.add_argument(
        "--org-id",
        type=int,
        help="whose folder it is, if it has no subfolder per organisation",
    )
    ingest_parser.add_argument(
        "--currency", default=USD, help="currency of rows that name none"
    )
    ingest_parser.add_argument(
        "--keep-history",
        action="store_true",
        help="also keep every version of each figure",
    )
    ingest_parser.add_argument(
        "--archive", help="folder to move the loaded files to; by default they stay"
    )
    ingest_parser.add_argument(
        "--quiet-seconds",
        type=float,
        default=0,
        help="leave files younger than this for a later run",
    )

    import_parser = jobs.add_parser(
        "import", help="move a file-based store into the tables"
    )
    import_parser.add_argument("source")
    import_parser.add_argument(
        "--org-id",
        type=int,
        help="whose folder it is, if it has no subfolder per organisation",
    )

    usage_parser = jobs.add_parser(
        "usage", help="load line-level usage reports as daily sums"
    )
    usage_parser.add_argument("reports", nargs="+", help="CSV files of any size")
    usage_parser.add_argument(
        "--org-id", type=int, required=True, help="whose reports they are"
    )
    usage_parser.add_argument("--format", choices=_PROFILES, default="aws-csv")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and print the first rows of its report."""
    args = _build_parser().parse_args(argv)
    _run(Store(build_session(), args.store), args).show(truncate=False)


if __name__ == "__main__":
    main()
