"""Intermediate tables, materialized to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import is_local
from tablewright.sources.files import Location, write_parquet

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session that names none gets a temporary one. A cluster must name its own.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
        path = context.getCheckpointDir()
    return Location(spark, path)


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, at application exit.
    """
    folder = shared_folder(spark).new_folder("scratch")
    scope = _cleanup.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back.

    This truncates the lineage and prevents recomputation. Unlike a checkpoint, the copy is columnar
    and has a known size, so Spark can prune columns and tell whether it is safe to broadcast.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(build(), path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    with ExitStack() as scope:
        scope.callback(_cleanup.reset, _cleanup.set(scope))
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block; Spark recomputes any lost partitions."""
    try:
        # Populate the cache eagerly, or Spark won't know its partitioning and will shuffle again.
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
