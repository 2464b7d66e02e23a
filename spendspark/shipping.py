"""Make this package importable in the executors' Python workers, regardless of where a job is launched."""

import io
import os
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

from spendspark import filesystem
from spendspark.scratch import get_scratch_root

_PACKAGE = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(_PACKAGE.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = filesystem.qualify_path(
            spark, f"{get_scratch_root(spark)}/package-{uuid.uuid4().hex}.zip"
        )
        filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register one of the package's data sources.

    Spark fetches stream offsets in a separate Python process on the driver host, which does not receive the
    shipped files. The source is therefore registered with the package's driver-side location on ``PYTHONPATH``.
    """
    ship_package(spark)
    sc = spark.sparkContext
    with _lock:
        original_env = sc.environment
        python_path = os.pathsep.join(
            filter(
                None, [original_env.get("PYTHONPATH"), str(_PACKAGE.parent.absolute())]
            )
        )
        sc.environment = original_env | {"PYTHONPATH": python_path}
        try:
            spark.dataSource.register(source)
        finally:
            sc.environment = original_env
