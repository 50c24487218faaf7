"""Distribution of this package to executors so that Python workers can import it."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from holdfast.session import get_checkpoint_dir
from holdfast.sources import files

_PACKAGE_DIR = Path(__file__).resolve().parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-code.zip"
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors once per application, unless it was submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source_file.relative_to(_PACKAGE_DIR.parent)),
                    source_file.read_bytes(),
                )
        archive_path = f"{get_checkpoint_dir(spark)}/holdfast/code-{uuid.uuid4().hex}/{_ARCHIVE_NAME}"
        files.create_file(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, archive_path))
