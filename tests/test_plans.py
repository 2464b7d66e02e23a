"""Tests that physical query plans have the properties needed to scale."""

import re

import pytest

from spendspark import DayRange, InputTables
from spendspark.operators import aws as aws_operators
from spendspark.operators import gcp as gcp_operators
from spendspark.operators.workloads import compact_items, monthly_summaries
from spendspark.plans.workload_refresh import WorkloadSources
from spendspark.queries import (
    aws,
    budgets,
    collectors,
    gcp,
    models,
    reports,
    spend,
    workloads,
)
from spendspark.sinks import dashboard


def get_executed_plan(spark, df) -> str:
    """Execute the DataFrame and return its final physical plan, with scan metadata untruncated."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (budgets.monthly_snapshots, "spend"),
        (budgets.budget_alert_history, "spend"),
        (spend.top_spenders, "spend"),
        (spend.provider_comparison, "spend"),
        (spend.spend_store_audit, "spend"),
        (models.spend_anomalies, "spend"),
        (gcp.gcp_label_filter, "gcp_billing_export"),
        (gcp.gcp_cost_movers, "gcp_billing_export"),
        (gcp.approx_costly_instances, "gcp_billing_export"),
        (gcp.unlabelled_cost_allocation, "gcp_billing_export"),
        (aws.aws_tag_chargeback, "aws_line_items"),
        (workloads.workload_compact, "workload_rows"),
        (workloads.workload_top_items, "workload_rows"),
        (collectors.invoice_reconcile, "collector_runs"),
    ],
)
def test_single_scan_without_python_udfs_or_cross_joins(
    spark, sample_folder, query, table
):
    plan = get_executed_plan(spark, query(spark, sample_folder))
    assert len(re.findall(rf"FileScan.*/{table}\.parquet", plan)) == 1
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_gcp_date_filter_is_pushed_down_and_labels_are_pruned(spark, sample_folder):
    export_df = InputTables(spark, sample_folder)["gcp_billing_export"]
    scan = re.search(
        "FileScan.*",
        get_executed_plan(
            spark, gcp_operators.daily_spend(export_df, DayRange.month("2026-07"))
        ),
    )[0]
    assert (
        "GreaterThanOrEqual(usage_start_time" in scan
        and "LessThan(usage_start_time" in scan
    )
    assert "labels" not in scan


def test_aws_filters_are_pushed_down_and_tags_are_pruned(spark, sample_folder):
    where = aws_operators.AwsFilter(dimensions={"REGION": ["north-1"]})
    line_items_df = InputTables(spark, sample_folder)["aws_line_items"]
    breakdown = aws_operators.cost_breakdown(
        line_items_df, DayRange.month("2026-07"), where=where
    )
    scan = re.search("FileScan.*", get_executed_plan(spark, breakdown.rows))[0]
    assert "EqualTo(region,north-1)" in scan and "LessThan(usage_start_time" in scan
    assert "tags" not in scan


@pytest.mark.parametrize(
    "query",
    [gcp.gcp_label_value_ranking, spend.top_spenders, workloads.workload_compact],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_folder, query):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(spark, query(spark, sample_folder)),
    )


def test_each_response_is_parsed_once(spark, sample_folder):
    assert (
        get_executed_plan(
            spark, collectors.invoice_reconcile(spark, sample_folder)
        ).count("from_json")
        == 1
    )


def get_operators_above_scan(plan: str, table: str) -> list[str]:
    """Return the join, sort and hash aggregate operators above a table's scan, in execution order."""
    plan_above_scan = plan[: re.search(rf"FileScan.*/{table}\.parquet", plan).start()]
    return re.findall(r"(Join|Sort|HashAggregate)[ (]", plan_above_scan)[::-1]


def test_spend_table_is_hash_aggregated_without_sorting(spark, sample_folder):
    plan = get_executed_plan(spark, budgets.spend_metrics(spark, sample_folder))
    assert get_operators_above_scan(plan, "spend")[:2] == ["HashAggregate"] * 2


def test_line_items_are_joined_to_accounts_before_aggregation(spark, sample_folder):
    plan = get_executed_plan(spark, workloads.workload_by_account(spark, sample_folder))
    assert get_operators_above_scan(plan, "aws_line_items") == [
        "Join",
        "HashAggregate",
        "HashAggregate",
    ]


def test_both_gcp_views_share_one_scan(spark, sample_folder):
    ((workload_df, _),) = WorkloadSources(
        InputTables(spark, sample_folder)["gcp_billing_export"]
    ).derive(None)
    assert (
        len(
            re.findall("FileScan", get_executed_plan(spark, compact_items(workload_df)))
        )
        == 1
    )


def test_dashboard_scans_spend_table_twice(spark, sample_folder, monkeypatch):
    def record_scans(func):
        def wrapper(df, *args):
            scans.extend(
                re.findall(r"FileScan.*/spend\.parquet", get_executed_plan(spark, df))
            )
            return func(df, *args)

        return wrapper

    scans = []
    for name in ("materialize", "write_edition"):
        monkeypatch.setattr(dashboard, name, record_scans(getattr(dashboard, name)))
    monkeypatch.setattr(
        dashboard, "side_by_side", lambda _, *steps: [step() for step in steps]
    )
    reports.dashboard_document(spark, sample_folder)
    assert len(scans) == 2


def test_monthly_summaries_are_computed_and_stored_with_one_shuffle(
    spark, sample_folder, store, monkeypatch
):
    monkeypatch.setattr("spendspark.operators.workloads.CROWDED_ROWS", 1000)
    summaries_df = monthly_summaries(InputTables(spark, sample_folder)["workload_rows"])
    plan = get_executed_plan(spark, summaries_df)
    assert (
        re.findall(r"Exchange (\w+)", plan) == ["rangepartitioning"]
        and "HashAggregate" not in plan
    )
    assert store.workload_summaries._spread(summaries_df) is summaries_df
