"""Monthly storage of an event log, with a default partition and retention.

A row belongs to the partition ``yyyy_MM`` of its timestamp (UTC) when that month is no
later than ``horizon_months`` after the month of ``as_of``; later rows wait in
``default``. Retention drops whole monthly partitions that start before the cut-off;
``default`` is never dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.tables import partition_rows
from civitas.session import checkpoint_root

DEFAULT_PARTITION = "default"
PARTITION_COLUMN = "partition"


def month_start(as_of: dt.date | str) -> Column:
    return F.trunc(F.lit(as_of).cast("date"), "month")


def month_label(ts: Column, as_of: dt.date | str, horizon_months: int = 3) -> Column:
    """The partition label of each timestamp for a routing run on ``as_of``."""
    horizon_end = F.add_months(month_start(as_of), horizon_months + 1)
    return F.when(F.to_date(ts) < horizon_end, F.date_format(ts, "yyyy_MM")).otherwise(F.lit(DEFAULT_PARTITION))


def store_by_month(
    spark: SparkSession,
    log: DataFrame,
    table: str,
    as_of: dt.date | str,
    ts_column: str = "ts",
    horizon_months: int = 3,
    cluster_by: tuple[str, ...] = ("host", "ts"),
) -> None:
    """Write ``log`` to ``table`` partitioned by month label.

    Rows are rebalanced by month (adaptive execution splits a big month into several
    tasks of about the advisory size) and sorted within each task by (partition, host,
    ts), so files come out few, sized, and with Parquet min/max statistics that skip row
    groups on host and time filters.
    """
    labelled = log.withColumn(PARTITION_COLUMN, month_label(F.col(ts_column), as_of, horizon_months))
    order = [PARTITION_COLUMN, *[c for c in cluster_by if c in log.columns]]
    (
        labelled.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(*order)
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy(PARTITION_COLUMN)
        .saveAsTable(table)
    )


def append_by_month(spark: SparkSession, rows: DataFrame, table: str, as_of: dt.date | str, horizon_months: int = 3) -> None:
    """Append rows to their monthly partitions of ``table``.

    The rows are checkpointed first, since they may have been worked out from the table.
    """
    checkpoint_root(spark)
    labelled = rows.withColumn(PARTITION_COLUMN, month_label(F.col("ts"), as_of, horizon_months))
    settled = labelled.select(*spark.table(table).columns).checkpoint(eager=True)
    settled.hint("rebalance", PARTITION_COLUMN).write.mode("append").insertInto(table)


def route_default(spark: SparkSession, table: str, as_of: dt.date | str, horizon_months: int = 3) -> int:
    """Move rows of the ``default`` partition whose month is now within the horizon.

    Only ``default`` and the monthly partitions receiving rows are read and rewritten,
    in one dynamic-overwrite job, so the move is atomic and the rest of the log is never
    touched. When every default row moves, the emptied ``default`` partition is dropped
    right after that job. Returns the number of monthly partitions that received rows.
    """
    from civitas.operators.tables import replace_partitions

    log = spark.table(table)
    pending = log.where(F.col(PARTITION_COLUMN) == DEFAULT_PARTITION)
    ts_column = "ts"
    relabelled = pending.withColumn(PARTITION_COLUMN, month_label(F.col(ts_column), as_of, horizon_months))
    targets = [r[0] for r in relabelled.where(F.col(PARTITION_COLUMN) != DEFAULT_PARTITION)
               .select(PARTITION_COLUMN).distinct().collect()]
    if not targets:
        return 0
    emptied = not relabelled.where(F.col(PARTITION_COLUMN) == DEFAULT_PARTITION).limit(1).collect()
    existing = log.where(F.col(PARTITION_COLUMN).isin(targets))
    replace_partitions(spark, existing.unionByName(relabelled), table)
    if emptied:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PARTITION_COLUMN}='{DEFAULT_PARTITION}')")
    return len(targets)


def partition_sizes(spark: SparkSession, table: str) -> DataFrame:
    """``partition, rows`` per non-empty partition of a month-partitioned table."""
    return partition_rows(spark, table, PARTITION_COLUMN)


def expired(partition: Column, as_of: dt.date | str, keep_months: int = 6) -> Column:
    """True for monthly partitions whose month starts before the retention cut-off."""
    cutoff = F.add_months(month_start(as_of), -keep_months)
    start = F.to_date(F.concat(F.regexp_replace(partition, "_", "-"), F.lit("-01")))
    return (partition != F.lit(DEFAULT_PARTITION)) & F.coalesce(start < cutoff, F.lit(False))


def apply_retention(
    spark: SparkSession, table: str, as_of: dt.date | str, keep_months: int = 6
) -> DataFrame:
    """Drop expired monthly partitions of ``table``; return what each partition held.

    The result has one row per partition present before the run (``partition, rows,
    dropped``) and is materialised before any partition is dropped. Only partition
    labels reach the driver, never rows.
    """
    report = partition_sizes(spark, table).withColumn(
        "dropped", expired(F.col(PARTITION_COLUMN), as_of, keep_months)
    )
    rows = report.collect()
    for row in rows:
        if row["dropped"]:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PARTITION_COLUMN}='{row[PARTITION_COLUMN]}')")
    return spark.createDataFrame(rows, report.schema)
