"""Makes the package importable in Python workers, once per Spark context.

Functions that keep a cache for the life of a worker process must be imported
there, not rebuilt from a pickle with every task.
"""

from __future__ import annotations

import pathlib
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's source files to the executors as one small archive."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = pathlib.Path(__file__).resolve().parent.parent
    if package.is_dir():
        archive = pathlib.Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(package.rglob("*.py")):
                out.write(source, source.relative_to(package.parent))
        sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)
