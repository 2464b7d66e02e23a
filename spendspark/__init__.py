"""Multi-cloud spend analytics on Spark: billing ingestion, budgets, forecasts and workload costs."""

from spendspark.functions.dates import DayRange
from spendspark.session import build_session
from spendspark.sinks.store import Store
from spendspark.sources.tables import InputTables

__all__ = ["DayRange", "InputTables", "Store", "build_session"]
