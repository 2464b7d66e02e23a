"""Shared collector helpers for parsing responses and separating successful runs from failed ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)

from spendspark.functions import strict_json

RUN_COLUMNS = ["run_id", "org_id", "provider", "started_at"]
RUN_ORDER = ["started_at", "run_id"]
MISSING_WINDOW_ERROR = "the run has no window"


def parsed_responses(
    runs: DataFrame, providers: Sequence[str], body_schema: str
) -> DataFrame:
    """Return one row per response for the given providers, with either a parsed ``body`` or an error in ``problem``."""
    parsed, status = col("parsed"), col("status")
    error_message = when(
        ~status.eqNullSafe(200),
        format_string("response %d has status %s", "response_no", status),
    ).when(
        ~strict_json.is_valid_json(parsed) | parsed["value"].isNull(),
        format_string(
            "response %d is not a JSON object of the expected form", "response_no"
        ),
    )
    run_and_window_columns = [*RUN_COLUMNS, "window_start", "window_end"]
    return (
        runs.where(col("provider").isin(*providers))
        .select(
            *run_and_window_columns,
            posexplode_outer("responses").alias("index", "response")
        )
        .select(
            *run_and_window_columns,
            (col("index") + 1).alias("response_no"),
            "response.*"
        )
        .withColumn("parsed", strict_json.parse_strict_json("body", body_schema))
        .withColumn("problem", error_message)
        .withColumn("body", when(isnull("problem"), parsed["value"]))
        .drop("parsed")
    )


def get_run_outcomes(entries: DataFrame) -> DataFrame:
    """Return one row per run. ``failure`` is null if the run succeeded."""
    failures = entries.select(*RUN_COLUMNS, "failure").distinct()
    return failures.groupBy(*RUN_COLUMNS).agg(F.min("failure").alias("failure"))


def filter_successful_runs(entries: DataFrame) -> DataFrame:
    """Keep only the entries of runs that have no failure."""
    failed_run_ids = entries.where(isnotnull("failure")).select("run_id")
    return entries.join(failed_run_ids, "run_id", "left_anti").drop("failure")


def extract_spend_rows(entries: DataFrame) -> DataFrame:
    """Return the spend rows of successful runs."""
    return (
        filter_successful_runs(entries)
        .where(isnotnull("spend_date"))
        .drop("cover_start", "cover_end")
    )
