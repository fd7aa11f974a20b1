"""Spark session configuration for the locusflow jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # HotSpot does not JIT-compile longer methods, which a large tree or many classes can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A full analysis generates more distinct codegen stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, leaving the master and resource sizing to ``spark-submit``.

    The jobs return the same results in any other session, regardless of time zone or ANSI mode.
    """
    conf = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("locusflow").config(map=conf).getOrCreate()
