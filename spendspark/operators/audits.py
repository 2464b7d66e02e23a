"""Checks of the spend table: against its own rules, against the calendar and against the raw bills."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    dayofmonth,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    month,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from spendspark.functions.dates import DayRange, truncate_to_month
from spendspark.functions.money import CENT, USD, to_money, sum_money, total
from spendspark.functions.text import default_if_empty
from spendspark.operators import aws, gcp
from spendspark.operators.grouping import split_skewed_groups, union_all
from spendspark.operators.providers import join_provider_dimension
from spendspark.schemas import DAY_KEY, SERIES_KEY, SPEND_KEY


def _count_duplicates_in_partition(spend: DataFrame) -> DataFrame:
    """Each row with the number of ``copies`` of its key, in one partition with the rest of its day."""
    # Comparing text lets the days be summed in the window's order, without hash tables.
    unit = default_if_empty("currency", USD)
    copies = count("*").over(Window.partitionBy(*SPEND_KEY))
    counts = {"rows": lit(1), "copies": copies, "low_unit": unit, "high_unit": unit}
    return spend.repartition(*DAY_KEY).withColumns(counts)


def _count_duplicates_by_key(spend: DataFrame) -> DataFrame:
    """The same columns in one row per key. That takes a second shuffle, but spreads a day of any size."""
    # Comparing hashes in place of text keeps both steps hash aggregations.
    unit = xxhash64(default_if_empty("currency", USD))
    services = spend.groupBy(*SPEND_KEY).agg(
        count("*").alias("rows"),
        F.sum("amount").alias("amount"),
        F.min(unit).alias("low_unit"),
        F.max(unit).alias("high_unit"),
    )
    return services.withColumn("copies", col("rows"))


def _aggregate_daily_stats(counted: DataFrame) -> DataFrame:
    repeated = col("copies") > 1
    is_total = col("service") == ""
    return counted.groupBy(*DAY_KEY).agg(
        F.sum("rows").alias("all_rows"),
        sum_money("amount").alias("all_amount"),
        total("rows", repeated).alias("repeated_rows"),
        sum_money("amount", repeated).alias("repeated_amount"),
        (bool_or(is_total) & bool_or(~is_total)).alias("mixed_grain"),
        (F.min("low_unit") != F.max("high_unit")).alias("mixed_units"),
    )


def find_data_quality_issues(spend: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per day and issue that makes the day's sum doubtful, with the rows and money concerned."""
    # Months are much cheaper to count than days, and no day is larger than its month.
    usual, crowded = split_skewed_groups(
        spend.withColumn("month", truncate_to_month("spend_date")),
        [*SERIES_KEY, "month"],
    )
    days = union_all(
        [
            _aggregate_daily_stats(_count_duplicates_in_partition(usual)),
            _aggregate_daily_stats(_count_duplicates_by_key(crowded)),
        ]
    )
    issues = {
        "unknown_provider": ~col("known"),
        "repeated_key": col("repeated_rows") > 0,
        "total_beside_services": col("mixed_grain"),
        "invoice_off_first": col("monthly_billed") & (dayofmonth("spend_date") != 1),
        "mixed_currency": col("mixed_units"),
    }
    found = explode(array(*(when(applies, issue) for issue, applies in issues.items())))
    about_repeats = col("issue") == "repeated_key"
    return (
        join_provider_dimension(days, providers)
        .withColumn("issue", found)
        .where(isnotnull("issue"))
        .select(
            *DAY_KEY,
            "issue",
            when(about_repeats, col("repeated_rows"))
            .otherwise(col("all_rows"))
            .alias("row_count"),
            when(about_repeats, col("repeated_amount"))
            .otherwise(col("all_amount"))
            .alias("amount"),
        )
    )


def find_coverage_gaps(
    spend: DataFrame, providers: DataFrame, as_of: date
) -> DataFrame:
    """The stretches of days, or of months for monthly billing, that have no rows, up to ``as_of``."""
    monthly = col("monthly_billed")
    epoch = lit(date(1970, 1, 1))

    def period_number(day: Column) -> Column:
        return when(monthly, (year(day) - 1970) * 12 + month(day) - 1).otherwise(
            unix_date(day)
        )

    def first_day(period: Column) -> Column:
        return when(monthly, add_months(epoch, period)).otherwise(
            date_add(epoch, period)
        )

    covered = (
        spend.where(col("spend_date") <= as_of)
        .join(providers, "provider")
        .select(*SERIES_KEY, monthly, period_number(col("spend_date")).alias("period"))
        .distinct()
        .withColumn(
            "following",
            lead("period").over(Window.partitionBy(*SERIES_KEY).orderBy("period")),
        )
    )
    first = col("period") + 1
    last = coalesce(col("following") - 1, period_number(lit(as_of)))
    return covered.where(first <= last).select(
        *SERIES_KEY,
        first_day(first).alias("first_missing"),
        first_day(last).alias("last_missing"),
        (last - first + 1).alias("missing_periods"),
        isnull("following").alias("is_trailing"),
    )


def join_stored_and_raw_totals(
    spend: DataFrame,
    gcp_export: DataFrame,
    aws_items: DataFrame,
    window: DayRange | None = None,
) -> DataFrame:
    """Each provider's day totals, ``stored`` and from the ``raw`` billing rows; null where a side has no rows."""
    sides = [
        (
            spend.where(window.holds_day("spend_date")) if window else spend
        ).withColumnRenamed("amount", "stored")
    ]
    raw_days = {
        "gcp": gcp.daily_consumption(gcp_export, window),
        "aws": aws.daily_consumption(aws_items, window),
    }
    for provider, days in raw_days.items():
        sides.append(
            days.select("org_id", lit(provider), "usage_date", "amount").toDF(
                *DAY_KEY, "raw"
            )
        )
    return (
        union_all(sides)
        .groupBy(*DAY_KEY)
        .agg(*(to_money(F.sum(side)).alias(side) for side in ("stored", "raw")))
    )


def reconcile(
    spend: DataFrame, gcp_export: DataFrame, aws_items: DataFrame
) -> DataFrame:
    """Stored against raw GCP and AWS spend per month, with the days that differ by a cent or more."""
    days = join_stored_and_raw_totals(
        spend.where(col("provider").isin("gcp", "aws")), gcp_export, aws_items
    )
    difference = zeroifnull("stored") - zeroifnull("raw")
    differs = F.abs(difference) >= CENT
    worst = F.min(when(differs, struct(-F.abs(difference), "spend_date")))
    return days.groupBy(
        *SERIES_KEY, truncate_to_month("spend_date").alias("month_start")
    ).agg(
        sum_money("stored").alias("stored_amount"),
        sum_money("raw").alias("raw_amount"),
        sum_money(difference).alias("difference"),
        count_if(differs).cast("int").alias("days_differing"),
        worst["spend_date"].alias("worst_day"),
    )
