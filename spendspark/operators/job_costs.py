"""GCP cost attribution for labelled test jobs: by node role, by run, and with shared cost allocated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lit,
    unix_micros,
    when,
)

from spendspark.functions.dates import (
    SECONDS_PER_HOUR,
    hours_since_epoch,
    truncate_to_month,
)
from spendspark.functions.labels import JOB_LABEL
from spendspark.functions.money import (
    from_micros,
    to_money,
    safe_ratio,
    sum_micros,
    total,
)
from spendspark.operators import gcp
from spendspark.operators.components import find_component_roots
from spendspark.operators.grouping import union_all, with_group_totals
from spendspark.operators.workloads import exceeds_residual_cost
from spendspark.scratch import materialize

_JOB_KEY = ["org_id", "job"]


def _with_job_and_project(cost_lines: DataFrame, job_label: str) -> DataFrame:
    return cost_lines.withColumns(
        {"job": gcp.group_key("job", job_label), "project_id": gcp.group_key("project")}
    )


def cost_by_node_role(
    export: DataFrame, job_label: str = JOB_LABEL, role_label: str = "node_role"
) -> DataFrame:
    """Aggregate net and list cost by job, node role and SKU, with each row's share of the job's net cost."""
    role = gcp.group_key(f"label:{role_label}")
    sku = gcp.group_key("sku")
    role_costs = materialize(
        _with_job_and_project(gcp.explode_cost_lines(export), job_label)
        .where(col("job") != "")
        .groupBy(*_JOB_KEY, role.alias("node_role"), sku.alias("sku"))
        .agg(
            sum_micros("net_micros").alias("net"),
            sum_micros("gross_micros").alias("gross"),
        )
    )
    return with_group_totals(
        role_costs, _JOB_KEY, ["node_role", "sku"], {"job_net": "net"}
    ).withColumns(
        {"job_net": to_money("job_net"), "job_share": safe_ratio("net", "job_net")}
    )


def compute_run_costs(export: DataFrame, job_label: str = JOB_LABEL) -> DataFrame:
    """Sessionize each job's usage per project into runs and compute their cost. A gap of over an hour ends a run.

    Runs with negligible cost relative to the job's most expensive run are flagged as leftover resources.
    """
    session_key = [*_JOB_KEY, "project_id"]
    # A gap of over an hour cannot fall within one clock hour, so pre-aggregate by hour before windowing.
    hourly_usage = (
        _with_job_and_project(gcp.dated_cost_lines(export), job_label)
        .where(col("job") != "")
        .groupBy(*session_key, hours_since_epoch("usage_start_time").alias("hour"))
        .agg(
            F.min("usage_start_time").alias("first_usage"),
            F.max("usage_start_time").alias("last_usage"),
            F.sum("net_micros").alias("net_micros"),
            F.sum("charge_count").alias("row_count"),
        )
    )
    hourly_window = Window.partitionBy(*session_key).orderBy("hour")
    gap_micros = unix_micros("first_usage") - unix_micros(
        lag("last_usage").over(hourly_window)
    )
    runs = materialize(
        hourly_usage.withColumn("restarts", gap_micros > SECONDS_PER_HOUR * 1_000_000)
        .withColumn("run", count_if("restarts").over(hourly_window))
        .groupBy(*session_key, "run")
        .agg(
            F.min("first_usage").alias("first_usage"),
            F.max("last_usage").alias("last_usage"),
            sum_micros("net_micros").alias("net"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("run")
    )
    runs_with_peak = with_group_totals(
        runs, _JOB_KEY, ["project_id"], {"peak": "net"}, F.max
    )
    return runs_with_peak.select(
        *runs.columns, (~exceeds_residual_cost("net", "peak")).alias("is_leftover")
    )


def allocate_unlabelled(export: DataFrame, job_label: str = JOB_LABEL) -> DataFrame:
    """Allocate each project's monthly unlabelled cost to its jobs in proportion to their direct cost in it.

    If no job has a positive cost, the unlabelled cost remains under the empty job name ''.
    """
    project_month_key = ["org_id", "month_start", "project_id"]
    monthly_costs = (
        _with_job_and_project(gcp.dated_cost_lines(export), job_label)
        .withColumn("month_start", truncate_to_month("usage_date"))
        .groupBy(*project_month_key, "job")
        .agg(F.sum("net_micros").alias("micros"))
    )
    is_labelled = col("job") != ""
    micros = col("micros")
    weight = when(is_labelled & (micros > 0), micros)
    weighted_df = with_group_totals(
        monthly_costs,
        project_month_key,
        ["job"],
        {"common": when(~is_labelled, micros), "weights": weight},
    )
    allocated_micros = when(
        is_labelled, col("common") * safe_ratio(weight, "weights")
    ).otherwise(micros)
    return (
        weighted_df.where(is_labelled | isnull("weights"))
        .groupBy("org_id", "month_start", "job")
        .agg(
            sum_micros(micros, is_labelled).alias("direct_cost"),
            (total(allocated_micros) / 1e6).alias("allocated_cost"),
        )
    )


def find_project_pools(export: DataFrame, job_label: str = JOB_LABEL) -> DataFrame:
    """Group jobs and projects linked by shared usage into pools, with each pool's size and total net cost.

    A pool is a connected component, identified by its smallest project ID. Each job is mapped to its own
    smallest project ID, so the connected components search runs on projects only.
    """
    usage = materialize(
        _with_job_and_project(gcp.explode_cost_lines(export), job_label)
        .where(col("project_id") != "")
        .groupBy(*_JOB_KEY, "project_id")
        .agg(F.sum("net_micros").alias("micros"))
    )
    edges = with_group_totals(
        usage.where(col("job") != ""),
        _JOB_KEY,
        ["project_id"],
        {"node": "project_id"},
        F.min,
    )
    roots = find_component_roots(
        edges.withColumnRenamed("project_id", "other"), ["org_id"]
    )

    jobs = (
        usage.where(col("job") != "")
        .groupBy(
            "org_id", lit("job").alias("member_kind"), col("job").alias("member_name")
        )
        .agg(F.min("project_id").alias("node"))
    )
    projects = (
        usage.groupBy(
            "org_id",
            lit("project").alias("member_kind"),
            col("project_id").alias("member_name"),
        )
        .agg(F.sum("micros").alias("micros"), bool_or(col("job") != "").alias("linked"))
        .where("linked")
        .withColumn("node", col("member_name"))
    )
    members = union_all([jobs, projects]).join(roots, ["org_id", "node"], "left")
    pool_members = materialize(members.withColumn("pool_id", coalesce("root", "node")))
    is_job = (col("member_kind") == "job").cast("int")
    pool_totals = {
        "job_count": is_job,
        "project_count": 1 - is_job,
        "pool_micros": "micros",
    }
    return with_group_totals(
        pool_members, ["org_id", "pool_id"], ["member_name"], pool_totals
    ).select(
        "org_id",
        "member_kind",
        "member_name",
        "pool_id",
        "job_count",
        "project_count",
        from_micros("pool_micros").alias("pool_net"),
    )
