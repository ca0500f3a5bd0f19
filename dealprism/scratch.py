"""Scratch storage that survives executor loss.

Intermediate results are written as Parquet under the shared directory configured in
`spark.checkpoint.dir`. Each application creates its own subdirectory and removes it on exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from dealprism.files import ManagedFolder
from dealprism.session import is_local_session
from dealprism.sources.formats import PARQUET

_application_folders: dict[str, ManagedFolder] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory; only local mode falls back to the temp directory."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir := checkpoint_dir or spark.sparkContext.getCheckpointDir():
        return checkpoint_dir
    if is_local_session(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is cleaned up on application exit."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _application_folders:
        folder = ManagedFolder(spark, f"{shared_dir}/dealprism-{uuid4().hex}")
        folder.remove_at_exit()
        _application_folders[shared_dir] = folder
    return f"{_application_folders[shared_dir].path}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back, truncating lineage and making its size known.

    The result is read with `spark` if given, otherwise with the DataFrame's own session.
    """
    spark = spark or df.sparkSession
    folder = ManagedFolder(spark, new_scratch_path(spark, "table"))
    try:
        df.write.options(**PARQUET.write_options).parquet(f"{folder.path}/rows")
    except Exception:
        folder.remove()
        raise
    materialized = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _table_folders[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of `materialize`, which must not be read afterwards."""
    for df in dfs:
        _table_folders.pop(df).remove()


@contextmanager
def staged(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` as a staging table and drop the table on exit."""
    materialized = materialize(df, spark)
    try:
        yield materialized
    finally:
        release(materialized)


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Cache a stored DataFrame and unpersist it on exit; lost partitions are reread from storage."""
    df.persist()
    try:
        yield
    finally:
        df.unpersist()
