"""Ship Python task dependencies through the shared scratch folder, so replacement executors can also fetch them."""

import hashlib
import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIPPING_LOCK = threading.Lock()
_shipped: set[tuple[str, str]] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed."""
    key = (spark.sparkContext.applicationId, _PACKAGE_DIR.name)
    with _SHIPPING_LOCK:
        # If the package is not a directory, it was imported from an archive that the executors already have.
        if key in _shipped or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(
            _stage_file(spark, f"{_PACKAGE_DIR.name}-tasks.zip", buffer.getvalue())
        )
        _shipped.add(key)


def ship_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Distribute ``content`` to every executor as a local file and return the name to pass to ``SparkFiles.get``."""
    name = f"{hashlib.sha256(content).hexdigest()[:16]}-{name}"
    key = (spark.sparkContext.applicationId, name)
    with _SHIPPING_LOCK:
        if key not in _shipped:
            spark.sparkContext.addFile(_stage_file(spark, name, content))
            _shipped.add(key)
    return name


def _stage_file(spark: SparkSession, name: str, content: bytes) -> str:
    folder = Folder(spark, new_scratch_path(spark, "shipped"))
    folder.publish(name, content)
    return f"{folder.uri()}/{name}"
