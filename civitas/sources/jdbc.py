"""Reading a relational table or query result in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_scan(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """A database table (or ``(SELECT ...) alias``) read by ``num_partitions`` parallel range queries.

    With ``partition_column`` (numeric, date or timestamp) and bounds, each task reads one
    stride of the column; filters and column selections on the result are pushed into
    the queries by Spark's JDBC source.
    """
    options = dict(properties or {})
    options["fetchsize"] = str(fetch_size)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(
            url, table_or_query, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=options,
        )
    return spark.read.jdbc(url, table_or_query, properties=options)
