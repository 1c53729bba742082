"""Distribute this package to executors that don't have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from claimflow.sources import files
from claimflow.sources.scratch import get_application_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_applications: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Skipped if it was loaded from a ``--py-files`` archive."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_applications or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        path = f"{get_application_folder(spark)}/{_PACKAGE.name}-modules.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)
