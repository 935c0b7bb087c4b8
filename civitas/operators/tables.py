"""Writing results to catalog tables or folders.

Jobs write to tables of the session catalog. A partitioned table is replaced one
partition at a time with dynamic partition overwrite: Spark stages the new files and
swaps the partition directories at job commit, so a failed write leaves the old
partition in place.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import new_checkpoint_folder, new_run_folder

WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def fresh_database(spark: SparkSession, job: str) -> str:
    """Create an empty database for one run of ``job``, located in a new run folder."""
    name = f"civitas_{job}_{uuid.uuid4().hex[:12]}"
    location = new_run_folder(spark, job)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def cast_columns(df: DataFrame, column_types: dict[str, str] | None) -> DataFrame:
    """Cast the named columns to declared Spark SQL types; others keep their type."""
    if not column_types:
        return df
    unknown = set(column_types) - set(df.columns)
    if unknown:
        raise ValueError(f"declared types for missing columns: {sorted(unknown)}")
    return df.select(*[F.col(c).cast(column_types[c]).alias(c) if c in column_types else F.col(c) for c in df.columns])


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on executors that may be lost, and the
    planner knows the size of the result.
    """
    folder = new_checkpoint_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes a file into every partition it has rows for (tasks x
    partitions small files). The rebalance hint shuffles rows by the partition columns,
    and adaptive execution splits a partition that is too big into several tasks and
    merges small ones, so files come out near the advisory size even for a hot day.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "fail",
    column_types: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` to catalog table ``table`` in ``fail``, ``replace`` or ``append`` mode.

    ``column_types`` declares column types (applied as casts, so the stored schema is
    the declared one). An empty DataFrame still creates the table with its schema.
    """
    writer = rebalanced(cast_columns(df, column_types), partition_by).write.format(fmt).mode(WRITE_MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def write_folder(
    df: DataFrame,
    path: str,
    mode: str = "fail",
    column_types: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """As ``write_table`` but to a folder, for consumers outside the catalog."""
    writer = cast_columns(df, column_types).write.format(fmt).mode(WRITE_MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_overwrite_lock = threading.Lock()
_overwriting: dict[int, tuple[int, str]] = {}


@contextmanager
def dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Overwrite partitions dynamically inside the block, also while other threads do so.

    The setting belongs to the session. The first block to begin sets it and the last one to
    end restores it; otherwise one thread could reset it just before another writes, and
    that write would then replace the whole table.
    """
    session = id(spark._jsparkSession)
    with _overwrite_lock:
        users, before = _overwriting.get(session, (0, spark.conf.get(_OVERWRITE_MODE)))
        _overwriting[session] = (users + 1, before)
        spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        with _overwrite_lock:
            users, before = _overwriting.pop(session)
            if users > 1:
                _overwriting[session] = (users - 1, before)
            else:
                spark.conf.set(_OVERWRITE_MODE, before)


def replace_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace exactly the partitions of ``table`` that ``df`` holds rows for.

    Dynamic partition overwrite writes the new files to a staging folder and swaps the
    touched partition folders only when the job commits, so ``df`` may read the very
    partitions it replaces: until the commit the old files stay in place, also for tasks
    that are retried after an executor loss. Rows are rebalanced by the partition
    columns first.
    """
    stored = spark.table(table)
    partition_by = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    aligned = rebalanced(df.select(*[F.col("`" + c.replace("`", "``") + "`") for c in stored.columns]), partition_by)
    with dynamic_overwrite(spark):
        aligned.write.insertInto(table, overwrite=True)


def replace_rows(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace all rows of an unpartitioned Parquet table in one step; ``rows`` may read the table.

    The new rows go to a folder of their own, and only when they are complete does the
    catalog point the table to it. A write that stops at any step leaves the table as it was,
    and queries under way finish on the old files. Older folders stay beside the table,
    in ``<table>.versions``, until they are cleared.
    """
    fields = spark.table(table).schema.fields
    database, _, name = table.rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/")
    folder = f"{home}/{name}.versions/{uuid.uuid4().hex}"
    rows.select(*[F.col("`" + f.name.replace("`", "``") + "`").cast(f.dataType) for f in fields]).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def partition_rows(spark: SparkSession, table: str, column: str) -> DataFrame:
    """Row count per value of partition column ``column`` (non-empty partitions only)."""
    return spark.table(table).groupBy(F.col(column)).agg(F.count(F.lit(1)).alias("rows"))
