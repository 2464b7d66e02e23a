"""Queries over the GCP billing export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendspark.functions.dates import DayRange
from spendspark.functions.labels import JOB_LABEL, LABEL_SOURCES
from spendspark.operators import gcp, gcp_labels, job_costs
from spendspark.operators.gcp import GcpFilter
from spendspark.plans.cost_questions import export_gcp_costs
from spendspark.queries.common import AS_OF
from spendspark.scratch import new_scratch_path
from spendspark.sources.tables import InputTables


def _load_billing_export(spark: SparkSession, folder: str) -> DataFrame:
    return InputTables(spark, folder)["gcp_billing_export"]


def gcp_net_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return every charge with its billing day, list price, discounts and net price.

    All net GCP metrics are based on these rows, so use them to trace a total back to its charges. Tax and
    adjustments are excluded.
    """
    return gcp.net_cost(_load_billing_export(spark, folder))


def gcp_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the full export into spend rows: net cost per billing day and service.

    Returns the rows a restatement would write, without modifying the store.
    """
    return gcp.daily_spend(_load_billing_export(spark, folder))


def gcp_cost_breakdown(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return year-to-date net and list cost by day, project, SKU and region, and export it to CSV.

    The window boundaries are midnight UTC but billing days use Pacific time, so the prior 31 December can appear.
    """
    billing_df = _load_billing_export(spark, folder)
    ytd_range = DayRange.year_to_date(as_of)
    group_keys = ["project", "sku", "region"]
    breakdown = export_gcp_costs(
        billing_df,
        new_scratch_path(spark),
        start=ytd_range.start,
        end=ytd_range.end,
        group_by=group_keys,
    )
    return breakdown.rows.drop("period_end").withColumnsRenamed(
        {"period_start": "usage_date", "project": "project_id"}
    )


def gcp_label_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return cost per service for four filters on resource, system and project labels and on project.

    The filters select all test jobs, preemptible instances, production projects and control nodes in scale projects.
    A row can match more than one filter.
    """
    filters = {
        "any_job": GcpFilter(JOB_LABEL),
        "preemptible": GcpFilter("host/preemptible", "true", "system_labels"),
        "prod_projects": GcpFilter("env", "prod", "project_labels"),
        "scale_control": GcpFilter("node_role", "control", project_like="%scale%"),
    }
    return gcp.filtered_service_costs(_load_billing_export(spark, folder), filters)


def gcp_monthly_service_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly statement per service, including discounts.

    The layout matches the provider's own statement so that the two can be reconciled.
    """
    return gcp.monthly_statement(_load_billing_export(spark, folder))


def gcp_cost_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten (project, service) pairs that contribute most to each month-over-month cost change.

    New and discontinued pairs are included. ``month_change`` is the total change, for comparison with the top ten.
    """
    return gcp.top_cost_movers(_load_billing_export(spark, folder))


def gcp_label_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return every export row with its job, cluster, node role and team labels flattened into columns.

    Flat columns make the export usable in tools that cannot query arrays. For duplicate label keys, the first value
    is used.
    """
    label_keys = {
        "job": JOB_LABEL,
        "cluster_name": "cluster",
        "node_role": "node_role",
        "team": "team",
    }
    return gcp_labels.with_label_columns(
        _load_billing_export(spark, folder), label_keys
    )


def gcp_label_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the label keys of each label source by cost.

    Start here to find the labels that cover enough of the bill to use for cost attribution.
    """
    return gcp_labels.rank_keys(
        _load_billing_export(spark, folder), list(LABEL_SOURCES)
    )


def gcp_label_value_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the most expensive jobs and instances, identified by their labels.

    Each ranking uses list price and is limited to 500 values.
    """
    return gcp_labels.rank_values(
        _load_billing_export(spark, folder), [JOB_LABEL, "instance"]
    )


def approx_label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each label's distinct value count, to distinguish grouping keys from identifiers.

    Low-cardinality keys make useful report dimensions; keys with one value per instance do not.
    """
    return gcp_labels.estimate_cardinality(_load_billing_export(spark, folder))


def approx_costly_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Find the instances that account for at least 2% of a month's instance cost.

    In a large fleet, these are the few instances whose size or lifetime is worth reviewing.
    """
    return gcp_labels.find_costly_instances(_load_billing_export(spark, folder))


def job_role_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's cost by node role and SKU.

    Shows how a job's cost splits between its workers and its control plane, and which SKUs drive it.
    """
    return job_costs.cost_by_node_role(_load_billing_export(spark, folder))


def job_run_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual runs of each job and their costs.

    Runs are inferred from hourly usage, so jobs that run several times a day are also costed correctly.
    """
    return job_costs.compute_run_costs(_load_billing_export(spark, folder))


def unlabelled_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's monthly cost, including its share of the unlabelled cost in its projects.

    Shared costs such as networking and logging have no job label. Allocating them gives each job's full cost, so
    job costs sum to the monthly total.
    """
    return job_costs.allocate_unlabelled(_load_billing_export(spark, folder))


def job_project_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pools (connected components) of jobs and projects linked by shared usage, with their costs.

    Jobs run in any available project, so a pool is the smallest unit whose full cost is attributable to known jobs.
    """
    return job_costs.find_project_pools(_load_billing_export(spark, folder))
