"""Spark session creation and configuration."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Performance tuning only: every job produces the same results without these settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution (AQE) splits skewed partitions in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The jobs have most stages in common, so let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# When steps share a shuffle, skewed partitions must be split even if that adds a shuffle. Tasks also
# buffer their rows once per step, at many times the compressed size, so use smaller partitions.
SHARED_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# In local mode tasks are small and short, which favours small memory pages and file splits.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs, using the master passed to spark-submit."""
    builder = SparkSession.builder.appName("dealprism")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for development and small inputs."""
    cores = cores or os.cpu_count()
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **parallelism_settings, **(settings or {})})


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def enable_shared_shuffles(spark: SparkSession) -> None:
    """Apply `SHARED_SHUFFLE_SETTINGS` without overriding values already set on the session."""
    for name, value in SHARED_SHUFFLE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library's location to the workers' `PYTHONPATH`, for runs without `--py-files`."""
    environment = spark.sparkContext.environment
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths = dict.fromkeys(
        filter(None, [*existing_paths, str(Path(__file__).resolve().parents[1])])
    )
    environment["PYTHONPATH"] = os.pathsep.join(paths)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing this number to `repartition` stops AQE from coalescing the partitions, which helps
    steps that are expensive relative to their input size.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
