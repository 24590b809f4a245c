"""Spark session setup and configuration helpers. The settings do not affect job results."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A lookup table too large to broadcast is shuffle-joined, and its hot keys must be split.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` to use the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("txnlab").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextlib.contextmanager
def override_conf(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def override_shuffle_partitions(
    spark: SparkSession, n_partitions: int
) -> contextlib.AbstractContextManager[None]:
    """Override :func:`shuffle_partitions` for the duration of a ``with`` block."""
    return override_conf(spark, "spark.sql.shuffle.partitions", n_partitions)
