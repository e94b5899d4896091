"""Spark session creation and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect performance only, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master to ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName("tablewright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def defaults_within(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
