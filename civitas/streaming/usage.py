"""The daily usage rollup computed continuously from the model-call stream.

Two queries read the same stream:

* the rollup: one-day tumbling windows per usage key behind a one-day watermark, in
  update mode; every micro-batch upserts the windows it changed into ``daily_usage``
  (partial windows are visible until their day closes);
* the ledger: how many rows arrived for every UTC day, written idempotently per batch id.

Rows that arrive after their day has closed are dropped by the rollup, but the ledger
counts them. A day whose calls in ``daily_usage`` differ from its rows in the ledger is
therefore incomplete, however either query cut the stream into batches, and ``reconcile``
rolls all such days up again from the log. Both queries checkpoint, so a restart resumes
without double counting. A later row for a repaired day may bring back the rollup's
smaller count; the next reconciliation finds and mends that too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.tables import fresh_database, replace_partitions, write_table
from civitas.plans.usage import USAGE_COLUMNS, USAGE_KEYS, normalised_keys, p95_discrete, spam_verdict
from civitas.plans.usage import upsert_daily_usage, usage_by_day
from civitas.session import new_checkpoint_folder, use_utc
from civitas.sources.tables import read_table, table_path
from civitas.streaming.common import file_stream, run_available, upsert_batches

WATERMARK = "1 day"


def windowed_usage(calls: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """The daily rollup over one-day event-time windows of a stream."""
    keyed = calls.withWatermark("ts", watermark).select(
        F.window("ts", "1 day").alias("w"), *normalised_keys(calls),
        "input_tokens", "output_tokens", "cost", "latency_ms", spam_verdict().alias("verdict"),
    )
    return keyed.groupBy("w", *USAGE_KEYS[1:]).agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("sum_input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("sum_output_tokens"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,6)").alias("sum_cost"),
        p95_discrete("latency_ms").cast("int").alias("p95_latency_ms"),
        F.count_if(F.col("verdict") == "SPAM").alias("spam_calls"),
        F.count_if(F.col("verdict") == "NOT_SPAM").alias("not_spam_calls"),
    ).select(F.to_date(F.col("w.start")).alias("day"), *USAGE_COLUMNS[1:])


def start_rollup(spark: SparkSession, calls: DataFrame, table: str, checkpoint: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_daily_usage(batch.sparkSession, table, batch)

    return (
        windowed_usage(calls).writeStream.queryName("daily_usage_rollup").outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(upsert))
        .trigger(availableNow=True)
        .start()
    )


def start_ledger(spark: SparkSession, calls: DataFrame, table: str, checkpoint: str):
    """Rows per micro-batch and day; a repeated batch replaces its own entries."""

    def record(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        entries = counted.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        session = batch.sparkSession
        if session.catalog.tableExists(table):
            replace_partitions(session, entries, table)
        else:
            write_table(entries, table, mode="fail", partition_by=["batch_id"])

    return (
        calls.select("ts").writeStream.queryName("daily_usage_ledger")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(record)
        .trigger(availableNow=True)
        .start()
    )


def incomplete_days(ledger: DataFrame, usage: DataFrame) -> DataFrame:
    """Days for which the rollup holds another number of calls than arrived, with both numbers."""
    arrived = ledger.where("day is not null").groupBy("day").agg(F.sum("rows").alias("arrived"))
    rolled_up = usage.groupBy("day").agg(F.sum("calls").alias("rolled_up"))
    both = arrived.join(rolled_up, "day", "left").withColumn("rolled_up", F.coalesce("rolled_up", F.lit(0)))
    return both.where(F.col("arrived") != F.col("rolled_up"))


def reconcile(spark: SparkSession, log: DataFrame, usage_table: str, ledger_table: str) -> int:
    """Roll incomplete days up again from ``log``, all in one pass; return their number."""
    for table in (usage_table, ledger_table):
        spark.catalog.refreshTable(table)  # The streams write in sessions of their own.
    days = sorted(r.day for r in incomplete_days(spark.table(ledger_table), spark.table(usage_table)).collect())
    if days:
        until = F.date_add(F.lit(days[-1]), 1).cast("timestamp")
        touched = log.where((F.col("ts") >= F.lit(days[0]).cast("timestamp")) & (F.col("ts") < until) & F.to_date("ts").isin(days))
        upsert_daily_usage(spark, usage_table, usage_by_day(touched))
    return len(days)


def run_stream_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    database = fresh_database(spark, "stream_daily_usage")
    usage_table, ledger_table = f"{database}.daily_usage", f"{database}.daily_usage_ledger"
    path = table_path(folder, "model_calls")
    run_available(start_rollup(spark, file_stream(spark, path), usage_table, new_checkpoint_folder(spark, "usage_rollup")))
    run_available(start_ledger(spark, file_stream(spark, path), ledger_table, new_checkpoint_folder(spark, "usage_ledger")))
    reconcile(spark, read_table(spark, folder, "model_calls"), usage_table, ledger_table)
    return spark.table(usage_table).select(*USAGE_COLUMNS)
