"""The provider dimension. Operators take it as a DataFrame, so a deployment can supply its own."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from spendspark import schemas


class Provider(NamedTuple):
    """A row of the provider dimension. Monthly-billed providers date each invoice to the first day of its month."""

    provider: str
    display_name: str
    sort_order: int
    monthly_billed: bool
    default_format: str | None


# The supported providers, in report order.
STANDARD_PROVIDERS = (
    Provider("gcp", "GCP", 1, False, "gcp-csv"),
    Provider("aws", "AWS", 2, False, "aws-csv"),
    Provider("azure", "Azure", 3, False, "azure-csv"),
    Provider("fastly", "Fastly", 4, False, None),
    Provider("digitalocean", "DigitalOcean", 5, True, "digitalocean-csv"),
    Provider("ibm-power", "IBM Power", 6, True, None),
    Provider("ibm-z", "IBM Z (s390x)", 7, True, None),
)


def standard_providers(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_PROVIDERS`` as a DataFrame."""
    row_type = f"struct<{schemas.PROVIDERS}>"
    provider_structs = [
        struct(*map(lit, provider)).cast(row_type) for provider in STANDARD_PROVIDERS
    ]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*provider_structs)))


def filter_known_providers(
    df: DataFrame, providers: DataFrame, monthly_billed: bool | None = None
) -> DataFrame:
    """Keep rows whose provider is in the dimension, optionally limited to monthly- or daily-billed providers."""
    if monthly_billed is not None:
        providers = providers.where(col("monthly_billed") == monthly_billed)
    return df.join(providers, "provider", "left_semi").select(*df.columns)


def join_provider_dimension(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Left-join the provider dimension and add a ``known`` flag indicating whether the provider matched."""
    return df.join(providers, "provider", "left").select(
        *df.columns,
        col("sort_order").isNotNull().alias("known"),
        coalesce("display_name", "provider").alias("display_name"),
        "sort_order",
        coalesce("monthly_billed", lit(False)).alias("monthly_billed"),
        "default_format",
    )
