import os
import uuid

import pyarrow as pa
import pytest

from spendspark import Store, build_session
from spendspark.sources import pieces
from tests.building import StorageLocation


@pytest.fixture(scope="session", autouse=True)
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Far from both billing time zones and not a whole-hour offset, to expose any dependence on the session zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def mounted(tmp_path) -> StorageLocation:
    (tmp_path / "files").mkdir()
    return StorageLocation(tmp_path / "files", str(tmp_path / "files"))


@pytest.fixture(params=["mounted", "spark-only"])
def place(request, spark, mounted) -> StorageLocation:
    """Return an empty directory, addressed either by its local path or by a ViewFS URI that only Spark can open."""
    if request.param == "mounted":
        return mounted
    mount_table = f"test{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./files", mounted.folder.as_uri()
    )
    return mounted._replace(path=f"viewfs://{mount_table}/files")


@pytest.fixture
def tiny_pieces(monkeypatch) -> None:
    monkeypatch.setattr(pieces, "PIECE_BYTES", 37)
