"""Shared helpers for the predefined queries: the reporting date, input loaders and the scratch store for jobs."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendspark.operators.budgets import budget_outlook
from spendspark.scratch import new_scratch_path
from spendspark.sinks.store import Store
from spendspark.sources.tables import InputTables

AS_OF = date(2026, 8, 17)
GENERATED_AT = datetime(2026, 8, 17, 6, tzinfo=timezone.utc)


def load_spend_and_providers(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``spend`` and ``providers`` input tables used by most spend queries."""
    tables = InputTables(spark, folder)
    return tables["spend"], tables["providers"]


def load_input_outlook(
    spark: SparkSession, folder: str, as_of: date, snapshots: bool = False
) -> DataFrame:
    """Run ``operators.budgets.budget_outlook`` on the input tables."""
    tables = InputTables(spark, folder)
    return budget_outlook(
        tables["spend"], tables["budgets"], tables["providers"], as_of, snapshots
    )


def create_scratch_store(tables: InputTables, *seed_tables: str) -> Store:
    """Create a store in the scratch folder, seeded from the named input tables.

    All organisations are written in a single bulk load, so bucketing is unnecessary.
    """
    store = Store(
        tables.spark, new_scratch_path(tables.spark), tables["providers"], org_buckets=1
    )
    target_tables = {
        "spend": store.spend,
        "budgets": store.budgets,
        "workload_rows": store.workloads,
    }
    for name in seed_tables:
        target_tables[name].adopt(tables.path(name))
    return store


def read_provider_spend(store: Store, *providers: str) -> DataFrame:
    """Read the stored spend rows for the given providers."""
    return store.spend.read().where(col("provider").isin(*providers))
