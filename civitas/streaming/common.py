"""Shared pieces of the streaming jobs: file-stream sources and run-to-completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitas.operators.files import hadoop_fs
from civitas.operators.tables import replace_partitions, write_table


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` read as a stream, in file order, with the table's schema.

    ``path`` is normally a folder that new files land in; a table stored as one file is
    streamed from its parent folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hadoop_path = hadoop_fs(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(hadoop_path.getParent().toString())
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def append_batches(table: str):
    """A ``foreachBatch`` function that adds each micro-batch to ``table`` as a partition of its own.

    Rows that are already stored are neither read nor written again, and an empty batch
    writes nothing. A batch that is repeated after a failure replaces its own partition
    (``batch_id``), so it is never stored twice.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        session, rows = batch.sparkSession, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if session.catalog.tableExists(table):
            replace_partitions(session, rows, table)
        else:
            write_table(rows, table, mode="fail", partition_by=["batch_id"])

    return upsert_batches(append)


def upsert_batches(apply):
    """A ``foreachBatch`` function that persists each micro-batch once and skips empty ones.

    The micro-batch is read several times by an upsert (key pick, merge, write);
    persisting it keeps the streaming plan from running again for each read.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                apply(batch, batch_id)
        finally:
            batch.unpersist()

    return run
