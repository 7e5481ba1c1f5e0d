"""Distribute this package to executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from carerota.sources import files
from carerota.sources.scratch import create_scratch_folder

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and ship it to the workers once per application, unless it was submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    scratch_dir = create_scratch_folder(spark)
    archive_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    files.create_file(spark, archive_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _shipped_app_ids.add(app_id)
