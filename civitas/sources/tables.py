"""Reading the platform's tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a file or a partitioned directory)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(folder, name))
