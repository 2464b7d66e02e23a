from pathlib import Path
from urllib.parse import urlparse

import pytest

from spendspark.scratch import get_scratch_root


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test datasets do not collapse into one partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def scratch_tables(spark):
    """Return a function that counts the tables the test has left in the scratch directory so far."""
    scratch_dir = Path(urlparse(get_scratch_root(spark)).path)
    existing_tables = set(scratch_dir.glob("*/"))
    return lambda: len(set(scratch_dir.glob("*/")) - existing_tables)
