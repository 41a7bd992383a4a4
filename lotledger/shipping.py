"""Distribute this package to the executors, for jobs whose tasks run its Python code."""

import functools
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from lotledger.filesystem import qualify_path, write_file
from lotledger.scratch import get_application_dir

_PACKAGE_DIR = Path(__file__).parent


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, even where it is not installed."""
    # If the package is not a directory, it is in an archive already distributed by ``--py-files``.
    if _PACKAGE_DIR.is_dir():
        _add_package_archive(spark, get_application_dir(spark))


@functools.cache
def _add_package_archive(spark: SparkSession, folder: str) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    archive_path = qualify_path(spark, f"{folder}/{folder.rpartition('/')[2]}.zip")
    write_file(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
