"""Model-usage rollups over the language-model call log.

The daily rollup groups calls per UTC day, host, content type, provider and model.
Null keys become ``''`` (provider ``'openai'``) *before* grouping, so null and ``''``
share one row and one upsert key.

Scale notes. Every aggregate is partial-aggregatable: counts and sums combine map-side,
and the exact discrete p95 keeps a value -> count map per group, so a hot host costs
memory in proportion to its distinct latencies, not its rows. The backfill is one
aggregation over all days, one shuffle, instead of one scan per day. Day filters are
plain timestamp ranges and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators import partitions
from civitas.operators.tables import fresh_database
from civitas.operators.upsert import upsert_table
from civitas.session import use_utc
from civitas.sources.tables import read_table

USAGE_KEYS = ["day", "host", "content_type", "provider", "model"]
USAGE_COLUMNS = USAGE_KEYS + [
    "calls", "sum_input_tokens", "sum_output_tokens", "sum_cost", "p95_latency_ms", "spam_calls", "not_spam_calls",
]
DEFAULT_PROVIDER = "openai"


def _day(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def normalised_keys(calls: DataFrame) -> list[Column]:
    return [
        F.coalesce(F.col("host"), F.lit("")).alias("host"),
        F.coalesce(F.col("content_type"), F.lit("")).alias("content_type"),
        F.coalesce(F.col("provider"), F.lit(DEFAULT_PROVIDER)).alias("provider"),
        F.coalesce(F.col("model"), F.lit("")).alias("model"),
    ]


def spam_verdict() -> Column:
    """``metadata.output`` upper-cased (not trimmed); null when missing or not valid JSON.

    The text is parsed strictly (``try_parse_json``), so a truncated document never
    yields a verdict.
    """
    parsed = F.try_parse_json(F.col("metadata"))
    return F.upper(F.try_variant_get(parsed, "$.output", "string"))


def p95_discrete(column: str) -> Column:
    """Smallest value with at least 95% of the group's non-null values at or below it."""
    return F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {column})")


def rollup(calls: DataFrame, day: Column) -> DataFrame:
    """Usage per ``day`` expression and normalised key, in the daily usage schema."""
    verdict = spam_verdict()
    keyed = calls.select(
        day.alias("day"), *normalised_keys(calls),
        "input_tokens", "output_tokens", "cost", "latency_ms", verdict.alias("verdict"),
    )
    return keyed.groupBy(*USAGE_KEYS).agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("sum_input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("sum_output_tokens"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,6)").alias("sum_cost"),
        p95_discrete("latency_ms").cast("int").alias("p95_latency_ms"),
        F.count_if(F.col("verdict") == "SPAM").alias("spam_calls"),
        F.count_if(F.col("verdict") == "NOT_SPAM").alias("not_spam_calls"),
    )


def on_day(calls: DataFrame, day: dt.date | str) -> DataFrame:
    """Calls with ``ts`` in [day, day + 1) UTC, as a range the scan can push down."""
    start = _day(day).cast("timestamp")
    end = F.date_add(_day(day), 1).cast("timestamp")
    return calls.where((F.col("ts") >= start) & (F.col("ts") < end))


def daily_usage(calls: DataFrame, day: dt.date | str) -> DataFrame:
    """The usage rollup of one UTC day."""
    return rollup(on_day(calls, day), _day(day))


def usage_by_day(calls: DataFrame) -> DataFrame:
    """The usage rollup of every UTC day holding calls, in one aggregation."""
    return rollup(calls, F.to_date("ts"))


def monthly_usage(calls: DataFrame) -> DataFrame:
    """Cost and token totals per UTC month, host and model, for billing review."""
    return calls.groupBy(
        F.date_format("ts", "yyyy-MM").alias("month"),
        F.coalesce(F.col("host"), F.lit("")).alias("host"),
        F.coalesce(F.col("model"), F.lit("")).alias("model"),
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("sum_input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("sum_output_tokens"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,6)").alias("sum_cost"),
    )


def approx_latency_p95(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p95 latency per UTC day and host; rank error about n / accuracy.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a hot host
    costs the same memory as any other.
    """
    return calls.groupBy(
        F.to_date("ts").alias("day"), F.coalesce(F.col("host"), F.lit("")).alias("host")
    ).agg(
        F.count("latency_ms").alias("n"),
        F.percentile_approx("latency_ms", 0.95, accuracy).cast("int").alias("approx_p95_latency_ms"),
    )


# --- stored tables --------------------------------------------------------------------


def upsert_daily_usage(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Upsert rollup rows into the daily usage table, keyed by day and the four keys.

    The table is partitioned by month (``yyyy-MM`` of the day): a daily run reads and
    rewrites one month of rollup rows, and a year of history is twelve partitions
    rather than 365 small ones.
    """
    batch = rows.select(*USAGE_COLUMNS).withColumn("month", F.date_format("day", "yyyy-MM"))
    upsert_table(spark, table, batch, USAGE_KEYS, partition_by=["month"], assume_unique=True)


def unstored_calls(raw_calls: DataFrame, stored: DataFrame, since: dt.date) -> DataFrame:
    """Calls from ``since`` on that the stored log lacks, repeated rows counted.

    Only days whose row counts differ are compared row by row; the counts read no other
    column than the timestamp. Calls without a timestamp are compared as a day of their own.
    """
    recent = F.col("ts").isNull() | (F.col("ts") >= F.lit(since).cast("timestamp"))
    columns = raw_calls.columns
    raw, kept = (log.select(*columns).where(recent).withColumn("_day", F.to_date("ts")) for log in (raw_calls, stored))
    new, old = (log.groupBy("_day").agg(F.count(F.lit(1)).alias(name)) for log, name in ((raw, "new"), (kept, "old")))
    old = old.withColumnRenamed("_day", "_stored_day")
    grown = new.join(old, F.col("_day").eqNullSafe(F.col("_stored_day")), "left").where(F.col("new") > F.coalesce("old", F.lit(0)))
    days = grown.select(F.col("_day").alias("_grown_day"))
    raw, kept = (log.join(days, F.col("_day").eqNullSafe(F.col("_grown_day")), "left_semi").drop("_day") for log in (raw, kept))
    return raw.exceptAll(kept)


def maintain_usage(
    spark: SparkSession,
    raw_calls: DataFrame,
    database: str,
    run_date: dt.date | str,
    keep_months: int = 6,
    horizon_months: int = 3,
) -> DataFrame:
    """Daily maintenance: route the log by month, drop expired months, upsert yesterday.

    ``raw_calls`` is the log as it stands. The first run stores it by month; later runs
    append the new and late calls that the stored log lacks and move the rows of the
    ``default`` partition that the new horizon reaches. Returns the daily usage rows of the target day (run date minus one).
    """
    run = dt.date.fromisoformat(str(run_date)[:10])
    target = run - dt.timedelta(days=1)
    log_table = f"{database}.model_calls"
    usage_table = f"{database}.daily_usage"
    if spark.catalog.tableExists(log_table):
        first_kept = run.year * 12 + run.month - 1 - keep_months
        since = dt.date(first_kept // 12, first_kept % 12 + 1, 1)
        partitions.append_by_month(spark, unstored_calls(raw_calls, spark.table(log_table), since), log_table, run, horizon_months)
        partitions.route_default(spark, log_table, run, horizon_months)
    else:
        partitions.store_by_month(spark, raw_calls, log_table, run, horizon_months=horizon_months)
    partitions.apply_retention(spark, log_table, run, keep_months)
    labels = [target.strftime("%Y_%m"), partitions.DEFAULT_PARTITION]
    stored = spark.table(log_table).where(F.col(partitions.PARTITION_COLUMN).isin(labels))
    upsert_daily_usage(spark, usage_table, daily_usage(stored, target))
    month = F.lit(target.strftime("%Y-%m"))
    return spark.table(usage_table).where((F.col("month") == month) & (F.col("day") == _day(target))).select(*USAGE_COLUMNS)


# --- jobs over a folder of tables ------------------------------------------------------


def run_daily_usage(spark: SparkSession, folder: str, day: str = "2025-03-30") -> DataFrame:
    use_utc(spark)
    return daily_usage(read_table(spark, folder, "model_calls"), day)


def run_daily_usage_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild daily usage for every day of the log and upsert it by key."""
    use_utc(spark)
    database = fresh_database(spark, "daily_usage_backfill")
    table = f"{database}.daily_usage"
    upsert_daily_usage(spark, table, usage_by_day(read_table(spark, folder, "model_calls")))
    return spark.table(table).select(*USAGE_COLUMNS)


def run_daily_usage_maintenance(spark: SparkSession, folder: str, run_date: str = "2025-03-31") -> DataFrame:
    use_utc(spark)
    database = fresh_database(spark, "daily_usage_maintenance")
    return maintain_usage(spark, read_table(spark, folder, "model_calls"), database, run_date)


def run_model_usage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return monthly_usage(read_table(spark, folder, "model_calls"))


def run_approx_latency_p95(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return approx_latency_p95(read_table(spark, folder, "model_calls"))


def run_route_monthly(spark: SparkSession, folder: str, as_of: str = "2025-03-31") -> DataFrame:
    """Store the log by month for ``as_of``; return rows per stored partition."""
    use_utc(spark)
    database = fresh_database(spark, "route_monthly")
    table = f"{database}.model_calls"
    partitions.store_by_month(spark, read_table(spark, folder, "model_calls"), table, as_of)
    return partitions.partition_sizes(spark, table)


def run_apply_retention(spark: SparkSession, folder: str, as_of: str = "2025-09-15") -> DataFrame:
    """Store the log by month for ``as_of``, then drop months before the cut-off."""
    use_utc(spark)
    database = fresh_database(spark, "apply_retention")
    table = f"{database}.model_calls"
    partitions.store_by_month(spark, read_table(spark, folder, "model_calls"), table, as_of)
    return partitions.apply_retention(spark, table, as_of)
