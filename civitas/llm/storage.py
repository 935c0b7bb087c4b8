"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from civitas.operators.files import hadoop_fs
from civitas.session import new_checkpoint_folder

REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Folders to remove when the block of ``passing_tables`` ends that they belong to, innermost last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing_tables", default=())


def stored(rows: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``rows`` once as Parquet in the shared checkpoint folder and read them back.

    Later steps then neither repeat the work nor depend on executors that may be lost. The
    shuffle files of the work are removed at once. Within ``passing_tables`` the table goes when
    that block ends; a ``lasting`` one belongs to the block around it, if there is one.
    """
    spark = rows.sparkSession
    folder = new_checkpoint_folder(spark, name)
    blocks = _passing.get()[:-1] if lasting else _passing.get()
    if blocks:
        blocks[-1].append(folder)
    before = spark.conf.get(REMOVE_SHUFFLE_FILES)
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)
    return spark.read.schema(rows.schema).parquet(folder)


def stored_compactly(rows: DataFrame, name: str) -> DataFrame:
    """``stored`` for rows of a few numbers each: one file for each core, however many tasks made them.

    For every new file in a local or mounted folder, Hadoop starts processes that set its
    permissions. With many tiny files this takes longer than writing the rows, and each of
    these processes may count with the memory of the executor that starts it.
    """
    return stored(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism), name)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python in batches of a few MB, so memory doesn't grow with the length of texts."""
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables stored within this block when it ends.

    What the block returns must not read them any more: store it as ``lasting``. Yields the
    folders to remove, which grow as tables are stored.
    """
    folders: list[str] = []
    token = _passing.set((*_passing.get(), folders))
    try:
        yield folders
    finally:
        _passing.reset(token)
        for folder in folders:
            files, path = hadoop_fs(spark, folder)
            files.delete(path, True)
