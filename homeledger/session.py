"""SparkSession setup for the CLI. The library itself works with any session."""

import os
from pathlib import Path

from pyspark.sql import SparkSession


def session_builder() -> SparkSession.Builder:
    """Return a builder configured for these jobs; the caller sets the master and resources."""
    return SparkSession.builder.appName("homeledger").config(
        map={
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
            # Capturing a Python call site for every expression slows down building wide plans.
            "spark.python.sql.dataFrameDebugging.enabled": False,
            # Maximize codegen cache hits: the same generated code runs across tables and stages.
            "spark.sql.codegen.cache.maxEntries": 2000,
            "spark.sql.codegen.useIdInClassName": False,
        }
    )


def share_package_with_workers(spark: SparkSession) -> None:
    """Add the package's parent directory to ``PYTHONPATH`` so local Python workers can import it.

    Remote workers need the package installed or distributed with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (root := str(Path(__file__).resolve().parents[1])) not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
