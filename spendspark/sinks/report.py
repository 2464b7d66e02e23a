"""Write and read the finance report as a spreadsheet-friendly CSV with one row per provider and metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    when,
)

from spendspark.functions.columns import make_struct
from spendspark.functions.money import as_double
from spendspark.sinks.plain_files import csv_frame, csv_line, read_files, write_edition
from spendspark.sources.pieces import read_chunks

REPORT_FILE = "report.csv"

_REPORT_SCHEMA = """
    org_id bigint, provider string, line_no int, display_name string, label string,
    number_value double, text_value string, cell_format string"""

# A record ends at the first line break outside quotes.
_CSV_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++'

# Report lines in display order: (label, ``budget_outlook`` column, cell format).
REPORT_LINES = (
    ("Last month's average daily spend", "last_month_avg_daily", "money"),
    ("Monthly spend (month-to-date)", "monthly_spend", "money"),
    ("This month projected (full month)", "monthly_projected", "money"),
    ("Yearly spend based on this month", "yearly_based_on_this_month", "money"),
    ("YTD", "ytd", "money"),
    ("(burn rate) Total spend on 31 Dec", "burn_rate_31_dec", "money"),
    ("This month's daily average over one year", "daily_avg_over_one_year", "money"),
    ("Annual budget", "annual_budget", "money"),
    ("Projected year total", "projected_year_total", "money"),
    ("Budget utilization", "budget_utilization", "percent"),
    ("Budget alert", "budget_alert", "plain"),
    ("Months until budget exhausted", "months_until_budget_exhausted", "plain"),
)


def write_reports(outlook: DataFrame, site_root: str) -> None:
    """Write one CSV per organisation, with providers in report order. Budget lines are omitted without a budget.

    An organisation that previously had a report but no longer has any metrics gets a header-only file.
    """
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    alert_text = when(col("budget_alert"), "YES").when(~col("budget_alert"), "no")
    line_structs = [
        make_struct(
            line_no=lit(line_no),
            display_name="display_name",
            label=lit(label),
            number_value=null_double if metric == "budget_alert" else as_double(metric),
            text_value=alert_text if metric == "budget_alert" else null_string,
            cell_format=lit(cell_format),
        )
        for line_no, (label, metric, cell_format) in enumerate(REPORT_LINES, start=1)
    ]
    lines_df = outlook.select(
        "org_id", "provider", "sort_order", inline(array(*line_structs))
    )
    column_names = [column_ddl.split()[0] for column_ddl in _REPORT_SCHEMA.split(",")]
    fragment_cols = {
        "file_path": lit(REPORT_FILE),
        "place": struct("sort_order", "line_no"),
        "text": csv_line(*column_names),
    }
    non_null_df = lines_df.where(isnotnull("number_value") | isnotnull("text_value"))
    write_edition(
        non_null_df.withColumns(fragment_cols),
        site_root,
        csv_frame(*column_names),
        REPORT_FILE,
        lit(",".join(column_names)),
    )


def read_reports(spark: SparkSession, site_root: str) -> DataFrame:
    """Read the lines of all published reports."""
    return parse_report_files(read_files(spark, site_root, REPORT_FILE))


def parse_report_files(files: DataFrame) -> DataFrame:
    """Parse the report files found by ``read_files``, skipping headers and failing on malformed records."""
    # Report size is bounded by the number of providers, so each file is read as a single chunk.
    reports = read_chunks(files, lambda reader: reader.whole())
    records = regexp_extract_all(
        replace("content", lit("\r\n"), lit("\n")), lit(_CSV_RECORD_PATTERN), 0
    )
    lines_df = reports.select(posexplode(records).alias("index", "text")).where(
        col("index") > 0
    )
    return lines_df.select(
        inline(
            array(from_csv("text", _REPORT_SCHEMA, {"escape": '"', "mode": "FAILFAST"}))
        )
    )
