"""Distribute the library's source to executors, so it only needs to be installed where jobs are submitted."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import vulncast
from vulncast.session import new_run_folder
from vulncast.sources.filesystem import Folder

_ARCHIVE_NAME = "vulncast-source.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in this application's Python workers. Subsequent calls are no-ops.

    Skipped if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(vulncast.__file__).parent
    with _SHIP_LOCK:
        if package_dir.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            staging_dir = Folder(spark, new_run_folder(spark, "source"))
            staging_dir.write(_ARCHIVE_NAME, _zip_package(package_dir))
            sc.addPyFile(staging_dir / _ARCHIVE_NAME)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
