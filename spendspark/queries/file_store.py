"""Queries that import and export the JSON files of file-based stores."""

from pyspark.sql import DataFrame, SparkSession

from spendspark.plans import migration
from spendspark.queries.common import create_scratch_store
from spendspark.scratch import new_scratch_path
from spendspark.sources.file_store import load_workloads
from spendspark.sources.tables import InputTables


def spend_json_load(spark: SparkSession, folder: str) -> DataFrame:
    """Import all valid spend files into a spend table and return their records.

    This is the first step in migrating from a file-based store. A malformed file is rejected entirely and logged.
    """
    tables = InputTables(spark, folder)
    return migration.import_spend_files(
        create_scratch_store(tables), tables["store_files"]
    ).rows


def budget_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the budgets from all valid budget files, in either format, and store those in effect.

    Legacy files contain a single budget object, while newer files contain an array of yearly budgets.
    """
    tables = InputTables(spark, folder)
    return migration.import_budget_files(
        create_scratch_store(tables), tables["store_files"]
    ).rows


def spend_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the spend table to JSON and read it back; ``service`` is null where the export omits it.

    Record order is deterministic, so two exports differ only where the data does.
    """
    return migration.export_spend_files(
        create_scratch_store(InputTables(spark, folder), "spend"),
        new_scratch_path(spark),
    )


def workload_jsonl_io(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the records of all valid workload files in the current format and read them back.

    Legacy records have no list price, so it defaults to their net cost. The rewrite is idempotent.
    """
    tables = InputTables(spark, folder)
    valid_df, rejected_df = load_workloads(tables["store_files"])
    create_scratch_store(tables).rejected_store_files.append(rejected_df)
    return migration.export_workload_files(valid_df, new_scratch_path(spark))
