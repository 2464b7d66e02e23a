"""Write spend, budget and workload rows to the file-based store that ``sources.file_store`` reads.

Each file's sort order depends only on its rows, so the same tables always produce identical bytes. Each writer
returns the ``org_id`` and ``file_path`` of the files it wrote. With ``versioned``, files from an earlier
version that no longer have any rows are emptied; otherwise they are left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, format_string, lit, struct, to_json

from spendspark.functions.columns import make_struct
from spendspark.functions.text import empty_to_null
from spendspark.operators.workloads import normalize_workloads
from spendspark.sinks.plain_files import (
    JSON_ARRAY,
    Frame,
    json_text,
    write_edition,
    write_files,
)
from spendspark.sources.file_store import BUDGET_PATH, SPEND_PATH, WORKLOAD_PATH


def write_spend_files(
    spend: DataFrame, root: str, versioned: bool = False
) -> DataFrame:
    """Write one JSON array per organisation and provider, omitting the ``service`` field when it is empty."""
    record = make_struct(
        provider="provider",
        date="spend_date",
        amount="amount",
        currency="currency",
        service=empty_to_null("service"),
    )
    path = format_string(SPEND_PATH, "provider")
    sort_cols = ["spend_date", "service", "amount", "currency"]
    return _write(
        _build_file_fragments(spend, path, sort_cols, json_text(record)),
        root,
        JSON_ARRAY,
        "spend",
        versioned,
    )


def write_budget_files(
    budgets: DataFrame, root: str, versioned: bool = False
) -> DataFrame:
    """Write one JSON array per organisation and provider, sorted by year."""
    record = make_struct(
        provider="provider",
        year="budget_year",
        annualBudget="annual_budget",
        currency="currency",
        alertThreshold="alert_threshold",
    )
    path = format_string(BUDGET_PATH, "provider")
    sort_cols = ["budget_year", "annual_budget"]
    return _write(
        _build_file_fragments(budgets, path, sort_cols, json_text(record)),
        root,
        JSON_ARRAY,
        "budgets",
        versioned,
    )


def write_workload_files(
    workloads: DataFrame, root: str, versioned: bool = False
) -> DataFrame:
    """Write sorted ``[date, group, item, cost, gross]`` lines per organisation and view, to four decimal places."""
    columns = ["usage_date", "group_name", "item", "cost", "gross"]
    line = to_json(array(*(col(name).cast("variant") for name in columns)))
    fragments = _build_file_fragments(
        normalize_workloads(workloads),
        format_string(WORKLOAD_PATH, "view_name"),
        columns,
        line,
    )
    return _write(fragments, root, Frame(), "scale", versioned)


def _write(
    fragments: DataFrame, root: str, framing: Frame, dataset_name: str, versioned: bool
) -> DataFrame:
    if versioned:
        return write_edition(
            fragments,
            root,
            framing,
            dataset_name,
            lit(framing.opening.strip() + framing.closing.strip()),
        )
    return write_files(fragments, root, framing)


def _build_file_fragments(
    df: DataFrame, path: Column, sort_cols: Sequence[str], text: Column
) -> DataFrame:
    return df.select(
        "org_id",
        path.alias("file_path"),
        struct(*sort_cols).alias("place"),
        text.alias("text"),
    )
