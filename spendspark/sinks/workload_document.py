"""Write and read the nested JSON document of each organisation's test workload costs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from spendspark.functions.columns import (
    ColumnLike,
    as_column,
    collect_ordered_list,
    make_struct,
)
from spendspark.functions.money import USD, to_money
from spendspark.operators import workloads
from spendspark.operators.workload_views import VIEWS, View
from spendspark.schemas import GROUP_KEY, MONEY, VIEW_KEY
from spendspark.scratch import materialize
from spendspark.sinks.exports import generation_stamp
from spendspark.sinks.plain_files import (
    JSON_DOCUMENT,
    empty_list,
    json_text,
    opening_list,
    read_documents,
    write_edition,
)
from spendspark.sources.json_pieces import explode_list, first_given, length_so_far

WORKLOAD_FILE = "scale.json"

# The subset of document fields that ``read_workload_documents`` parses.
_DOCUMENT_SCHEMA = f"""
    generatedAt string, start date, end date,
    clouds array<struct<
        cloud: string, groupKind: string, total: {MONEY}, monthly: array<struct<month: string>>,
        groups: array<struct<
            name: string, cost: {MONEY}, gross: {MONEY}, activeDays: int,
            breakdown: array<struct<name: string>>, daily: array<struct<date: string>>>>>>"""

# Sort order of the fragments within a view. Only the first view includes the document header.
_HEAD, _OPENING, _GROUP, _CLOSING = range(4)


def _to_output_decimal(value: ColumnLike) -> Column:
    return as_column(value).cast("decimal(22,4)")


def _build_daily_array() -> Column:
    return transform(
        "daily",
        lambda day: make_struct(
            date=day["period"], cost=_to_output_decimal(day["cost"])
        ),
    )


def _build_month_struct(month: Column) -> Column:
    return make_struct(
        month=month["period"],
        cost=_to_output_decimal(month["cost"]),
        gross=_to_output_decimal(month["gross"]),
    )


def _build_group_struct() -> Column:
    return make_struct(
        name="group_name",
        cost=_to_output_decimal("cost"),
        gross=_to_output_decimal("gross"),
        activeDays="active_days",
        costPerActiveDay=_to_output_decimal("cost_per_active_day"),
        breakdown="breakdown",
        daily=_build_daily_array(),
    )


def _build_cloud_struct(views: Sequence[View], view_position: Column) -> Column:
    return make_struct(
        cloud="view_name",
        groupKind=element_at(lit([view.group_kind for view in views]), view_position),
        note=element_at(lit([view.note for view in views]), view_position),
        currency=lit(USD),
        total=_to_output_decimal("cost"),
        totalGross=_to_output_decimal("gross"),
        breakdown="breakdown",
        daily=_build_daily_array(),
        monthly=transform("monthly", _build_month_struct),
    )


def _aggregate_breakdowns(df: DataFrame) -> DataFrame:
    ranked_items = collect_ordered_list(
        make_struct(name="item", cost=_to_output_decimal("cost")), "item_rank"
    )
    return materialize(
        workloads.top_items(df)
        .groupBy(*GROUP_KEY, "grain")
        .agg(ranked_items.alias("breakdown"))
    )


def write_workload_documents(
    summaries: DataFrame,
    generated_at: datetime,
    site_root: str,
    views: Sequence[View] = VIEWS,
) -> None:
    """Write one document per organisation with rows in ``views``: its date range and each view's ranked groups.

    ``summaries`` is the output of ``workloads.monthly_summaries``. Each group is a separate fragment, so a view can
    have any number of groups. An organisation that had a document but no longer has rows gets one with no views.
    """
    view_names = [view.name for view in views]
    summaries = summaries.where(col("view_name").isin(view_names))
    daily_totals = summaries.where(isnull("item"))
    breakdowns = _aggregate_breakdowns(summaries.where(isnotnull("item")))
    view_position = array_position(lit(view_names), col("view_name")).cast("int")
    org_window = Window.partitionBy("org_id")

    def build_fragment(fragment_order: int, text: Column) -> Column:
        sort_key = make_struct(
            view=view_position,
            step=lit(fragment_order),
            cost=to_money(-col("cost")),
            name="group_name",
        )
        return make_struct(file_path=lit(WORKLOAD_FILE), place=sort_key, text=text)

    date_range = {
        "start": F.min("first_date").over(org_window),
        "end": F.max("last_date").over(org_window),
    }
    metadata = {"org_id": "org_id", "generatedAt": generation_stamp(generated_at)}
    header = opening_list(make_struct(**metadata, **date_range), "clouds")
    clouds = workloads.view_summary(daily_totals).join(
        breakdowns.where(col("grain") == "view"), VIEW_KEY
    )
    clouds = clouds.withColumn(
        "head", when(view_position == F.min(view_position).over(org_window), header)
    )
    fragment_texts = {
        _HEAD: col("head"),
        _OPENING: opening_list(_build_cloud_struct(views, view_position), "groups"),
        _CLOSING: lit("]}"),
    }
    view_fragments = clouds.select(
        "org_id",
        inline(array(*(build_fragment(*item) for item in fragment_texts.items()))),
    ).dropna()
    groups = workloads.group_summary(daily_totals).join(
        breakdowns.where(col("grain") == "group"), GROUP_KEY
    )
    group_fragments = groups.select(
        "org_id",
        inline(array(build_fragment(_GROUP, json_text(_build_group_struct())))),
    )
    empty_document = json_text(make_struct(**metadata, clouds=empty_list()))
    write_edition(
        view_fragments.unionByName(group_fragments),
        site_root,
        JSON_DOCUMENT,
        WORKLOAD_FILE,
        empty_document,
    )


def read_workload_documents(spark: SparkSession, site_root: str) -> DataFrame:
    """Read the main fields of the published documents, splitting large documents into chunks."""
    return read_documents(spark, site_root, WORKLOAD_FILE, _DOCUMENT_SCHEMA)


def summarize_workload_documents(chunks: DataFrame) -> DataFrame:
    """Flatten document chunks into one row per group, without loading a whole document in any one task."""
    array_path = ["clouds", "groups"]
    cloud_key = ["org_id", "cloud_index"]
    clouds = explode_list(chunks, "clouds", array_path[:1], "cloud")
    clouds = clouds.withColumn(
        "month_count", length_so_far("cloud.monthly", ["clouds", "monthly"])
    )
    groups = explode_list(clouds, "cloud.groups", array_path, "group")
    document_aggs = {"start_date": F.max("start"), "end_date": F.max("end")}
    cloud_aggs = {
        "group_kind": F.max("cloud.groupKind"),
        "view_total": to_money(F.max("cloud.total")),
        "month_count": F.max("month_count"),
    }
    group_aggs = {
        "list_position": (col("group_index") + 1).cast("int"),
        "cost": to_money(F.max("group.cost")),
        "gross": to_money(F.max("group.gross")),
        "active_days": F.max("group.activeDays"),
        "top_item": first_given(get("group.breakdown", 0)["name"]),
        "item_count": F.max(
            length_so_far("group.breakdown", [*array_path, "breakdown"])
        ),
        "day_count": F.max(length_so_far("group.daily", [*array_path, "daily"])),
    }
    all_aggs = (
        {"view_name": F.max("cloud.cloud"), "group_name": F.max("group.name")}
        | document_aggs
        | cloud_aggs
        | group_aggs
    )
    merged_df = groups.groupBy(*cloud_key, "group_index").agg(
        *(expr.alias(name) for name, expr in all_aggs.items())
    )
    merged_df = materialize(merged_df)
    shared_cols = ["view_name", *document_aggs, *cloud_aggs]
    clouds = merged_df.groupBy(*cloud_key).agg(
        *(F.max(name).alias(name) for name in shared_cols)
    )
    clouds = clouds.withColumns(
        {name: F.max(name).over(Window.partitionBy("org_id")) for name in document_aggs}
    )
    group_details = merged_df.where(isnotnull("group_index")).select(
        *cloud_key, "group_name", *group_aggs
    )
    return group_details.join(clouds, cloud_key).select("org_id", *all_aggs)
