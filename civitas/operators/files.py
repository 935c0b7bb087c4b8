"""Named single-file outputs, for deliverables whose consumers expect one file per group.

Spark writes a folder of part files per partition value. For a deliverable that must be
one file with a given name, the group is written by a single task into a staging
folder made by this run, the part file is renamed to its final name, and the staging
folder is removed. File-system calls go through the session's Hadoop configuration,
so the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def write_csv_per_group(
    spark: SparkSession,
    df: DataFrame,
    group_column: str,
    folder: str,
    names: dict[str, str],
    columns: list[str] | None = None,
    order_by: list[str] | None = None,
) -> None:
    """Write one CSV with header per value of ``group_column`` to ``folder/<names[value]>``.

    ``names`` maps each group value to its file name. ``columns`` (default: all but the
    group column) are written in that order, rows sorted by ``order_by`` within a file.
    An existing file of the same name is an error, never overwritten.
    Null and empty text are both written as empty fields, quotes are doubled.
    """
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    columns = columns or [c for c in df.columns if c != group_column]
    rows = df.repartition(group_column)
    if order_by:
        rows = rows.sortWithinPartitions(*order_by)
    rows = rows.select(group_column, *columns)
    (
        rows.write.partitionBy(group_column)
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(staging)
    )
    fs, staging_path = hadoop_fs(spark, staging)
    jvm = spark.sparkContext._jvm
    for value, name in names.items():
        group_dir = jvm.org.apache.hadoop.fs.Path(staging_path, f"{group_column}={value}")
        parts = [s.getPath() for s in fs.listStatus(group_dir) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {group_column}={value}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
        if fs.exists(target):
            raise FileExistsError(f"{target} already exists")
        if not fs.rename(parts[0], target):
            raise RuntimeError(f"could not move {parts[0]} to {target}")
    fs.delete(staging_path, True)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly inside ``folder``."""
    fs, path = hadoop_fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isFile())
