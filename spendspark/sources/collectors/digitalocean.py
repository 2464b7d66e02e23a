"""Parse DigitalOcean invoices and invoice summaries.

An invoice's amount is the balance due after credits. Spend measures consumption before credits, so it is
taken from the invoice summary when one is available.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from spendspark.functions.columns import ColumnLike, make_struct
from spendspark.functions.dates import parse_iso_month
from spendspark.functions.money import USD, to_money, sum_money
from spendspark.functions.text import (
    parse_decimal,
    empty_to_null,
    default_if_empty,
    trim_whitespace,
)
from spendspark.operators.grouping import top_n_per_group
from spendspark.sources.collectors.responses import RUN_COLUMNS, parsed_responses

# Line names for unnamed items, overages, and the residual between gross and the itemised amounts.
UNNAMED_LINE = "Product charges"
OVERAGES_LINE = "Overages"
RESIDUAL_LINE = "(other)"

# No residual line is added if gross and the sum of the lines differ by at most this amount.
TOLERANCE = Decimal("0.005")

_INVOICE_SCHEMA = "struct<invoice_uuid: string, amount: string, invoice_period: string>"
_PAGE_SCHEMA = (
    f"struct<invoices: array<{_INVOICE_SCHEMA}>, invoice_preview: {_INVOICE_SCHEMA}>"
)
_SUMMARY_SCHEMA = """struct<
    product_charges: struct<amount: string, items: array<struct<name: string, amount: string>>>,
    overages: struct<amount: string>>"""


def _parse_amount(text: ColumnLike) -> Column:
    return zeroifnull(parse_decimal(trim_whitespace(text)))


def _build_single_line_array(name: str, amount: ColumnLike) -> Column:
    return array(make_struct(line_name=lit(name), amount=to_money(amount)))


def _append_line_if(name: str, amount: Column, condition: Column) -> Column:
    return when(
        condition, concat("lines", _build_single_line_array(name, amount))
    ).otherwise(col("lines"))


def _parse_summaries(runs: DataFrame) -> DataFrame:
    """Parse each summary response into its ``gross`` and itemised ``lines``. Line names may repeat."""

    def item_to_line(item: Column) -> Column:
        return make_struct(
            line_name=default_if_empty(trim_whitespace(item["name"]), UNNAMED_LINE),
            amount=_parse_amount(item["amount"]),
        )

    overages = col("overages")
    residual = col("residual")
    gross_minus_lines = aggregate(
        "lines", col("gross"), lambda acc, line: to_money(acc - line["amount"])
    )
    return (
        parsed_responses(runs, ["digitalocean"], _SUMMARY_SCHEMA)
        .where(col("endpoint") == "invoice_summary")
        .withColumn("overages", _parse_amount("body.overages.amount"))
        .withColumn(
            "gross", to_money(_parse_amount("body.product_charges.amount") + overages)
        )
        .withColumn(
            "lines",
            coalesce(transform("body.product_charges.items", item_to_line), array()),
        )
        .withColumn("lines", _append_line_if(OVERAGES_LINE, overages, overages != 0))
        .withColumn("residual", when(size("lines") > 0, gross_minus_lines))
        .withColumn(
            "lines",
            _append_line_if(RESIDUAL_LINE, residual, F.abs(residual) > TOLERANCE),
        )
        .withColumnRenamed("request_key", "invoice_uuid")
        .select(
            "run_id",
            "org_id",
            "response_no",
            "invoice_uuid",
            "problem",
            "gross",
            "lines",
        )
    )


def extract_reconciled_lines(runs: DataFrame) -> DataFrame:
    """Return each valid summary's product lines, reconciled to its gross. Summaries without items yield no rows."""
    return (
        _parse_summaries(runs)
        .select("*", inline_outer("lines"))
        .where(isnotnull("line_name"))
        .groupBy("run_id", "response_no", "line_name", "org_id", "invoice_uuid")
        .agg(sum_money("amount").alias("amount"), F.max("gross").alias("gross"))
    )


def _parse_invoices(runs: DataFrame, include_preview: bool) -> DataFrame:
    """Return one row per listed invoice or empty page, deduplicating the preview, which repeats across pages."""
    has_preview = isnotnull(empty_to_null("body.invoice_preview.invoice_period")) & lit(
        include_preview
    )
    running_preview_count = count_if(has_preview).over(
        Window.partitionBy("run_id").orderBy("response_no")
    )
    preview = when(
        has_preview & (running_preview_count == 1), col("body.invoice_preview")
    )
    preview_and_invoices = concat(array("preview"), coalesce("body.invoices", array()))
    # Filter before exploding so that a run with no invoice pages yields one null response, which fails the run.
    pages = runs.withColumn(
        "responses",
        F.filter("responses", lambda response: response["endpoint"] == "invoices"),
    )
    return (
        parsed_responses(pages, ["digitalocean"], _PAGE_SCHEMA)
        .withColumn("preview", preview)
        .select(
            *RUN_COLUMNS,
            "response_no",
            "problem",
            posexplode(preview_and_invoices).alias("position", "invoice"),
        )
        .select(
            *RUN_COLUMNS,
            col("response_no").alias("page_no"),
            "position",
            concat(lit("invoice list: "), "problem").alias("page_problem"),
            parse_iso_month(trim_whitespace("invoice.invoice_period")).alias(
                "month_start"
            ),
            empty_to_null("invoice.invoice_uuid").alias("invoice_uuid"),
            _parse_amount("invoice.amount").alias("invoiced"),
        )
    )


def entries(runs: DataFrame, include_preview: bool = True) -> DataFrame:
    """Return spend rows per invoice and product, dated to the first day of the invoice's month.

    An invoice without a UUID or without lines yields a single total row. A missing summary fails the
    run for a listed invoice, whereas a preview without one is skipped. A run covers every month from
    its earliest spend row to its latest.
    """
    summaries = top_n_per_group(
        _parse_summaries(runs),
        ["run_id", "invoice_uuid"],
        ["response_no"],
        1,
        "attempt",
    )
    has_month = isnotnull("month_start")
    has_uuid = isnotnull("invoice_uuid")
    has_summary = isnotnull("attempt") & isnull("problem")
    is_summary_missing = has_month & has_uuid & ~has_summary & (col("position") > 0)
    failure = coalesce(
        "page_problem",
        when(is_summary_missing, format_string("no summary for %s", "invoice_uuid")),
    )
    lines = (
        when(~has_uuid, _build_single_line_array("", "invoiced"))
        .when(has_summary & (size("lines") == 0), _build_single_line_array("", "gross"))
        .when(has_summary, col("lines"))
    )
    is_spend_row = (col("service") == "") | (col("amount") != 0)
    run_window = Window.partitionBy("run_id")
    return (
        _parse_invoices(runs, include_preview)
        .join(summaries.drop("org_id"), ["run_id", "invoice_uuid"], "left")
        .select(
            *RUN_COLUMNS,
            "page_no",
            "position",
            "month_start",
            failure.alias("failure"),
            inline_outer(lines),
        )
        .repartition("run_id")
        .groupBy(
            *RUN_COLUMNS,
            "page_no",
            "position",
            "month_start",
            "failure",
            col("line_name").alias("service"),
        )
        .agg(sum_money("amount").alias("amount"))
        .withColumn("spend_date", when(is_spend_row, col("month_start")))
        .select(
            *RUN_COLUMNS,
            "failure",
            F.min("spend_date").over(run_window).alias("cover_start"),
            add_months(F.max("spend_date").over(run_window), 1).alias("cover_end"),
            "spend_date",
            "service",
            "amount",
            lit(USD).alias("currency"),
        )
    )
