"""Read input tables from a folder containing one Parquet file or directory, ``<name>.parquet``, per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from spendspark import filesystem
from spendspark.schemas import INPUT_TABLES


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


@dataclass(frozen=True)
class InputTables:
    """Reads the tables of ``spendspark.schemas.INPUT_TABLES`` from ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self[name] if filesystem.exists(self.spark, self.path(name)) else None

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source accepts a single file only if its path is a glob pattern.
        return reader.parquet(self.path(f"{{{name}}}"))
