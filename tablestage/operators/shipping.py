"""Making this package importable by the Python workers that run its pandas functions.

Functions handed to ``mapInPandas`` / ``applyInPandas`` are pickled by
reference to their module, so every executor must be able to import
``tablestage``. A cluster's executors do not see the driver's working folder
or ``sys.path``; the package is therefore sent to them as a zip archive,
which every worker adds to its import path before loading a function.
"""

from __future__ import annotations

import os
import zipfile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def package_dir() -> str:
    import tablestage

    return os.path.dirname(os.path.abspath(tablestage.__file__))


def _archive(folder: str) -> str:
    """The package's modules as ``tablestage-package.zip`` in ``folder``."""
    root = package_dir()
    path = os.path.join(folder, "tablestage-package.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for parent, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith(".py"):
                    file = os.path.join(parent, name)
                    archive.write(file, os.path.relpath(file, os.path.dirname(root)))
    return path


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors once per Spark application.

    The archive lies in a new folder beside the driver's own Spark files, which Spark removes when it stops.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    folder = os.path.join(SparkFiles.getRootDirectory(), f"package-{app}")
    os.makedirs(folder, exist_ok=True)
    sc.addPyFile(_archive(folder))
    _SHIPPED.add(app)
