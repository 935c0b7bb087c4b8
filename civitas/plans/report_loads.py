"""Nightly load of web-analytics payloads into one evolving table per report.

For the loaded day (the run date minus one) and every (tenant, report), the latest
fetch decides: a non-empty list loads every entry at every depth, an object loads one
row, an empty list or a non-JSON/non-container payload loads nothing, and an error is
quarantined with its message while the rest of the run goes on. Each report's table is
partitioned by tenant and date; a load replaces exactly the (tenant, day) partitions it
has rows for, after lower-casing column names, adding new columns and widening types.
Campaign reports get stable column names and a split source-medium.

All tenants and reports are parsed in one pass, and every entry keeps its part of the parsed
payload. Rows, column names, types and first days are all read from there. Column names
and types per report are collected (metadata only) to fix each table's schema.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.json import KIND_ERROR, KIND_LIST, KIND_OBJECT, as_written, parse_keeping_numbers
from civitas.operators.evolving import append_evolving, quoted
from civitas.operators.tables import fresh_database, stored_once, write_table
from civitas.plans.reports import (
    CAMPAIGN_COLUMNS, CAMPAIGN_SOURCE_MEDIUM, FETCH_KEYS, SOURCE_MEDIUM_SEPARATOR, column_log, entries_of, latest_of,
    node_columns, parsed_fetches, payload_nodes, typed_column, with_kind,
)
from civitas.session import checkpoint_root, use_utc
from civitas.sources.tables import read_table

STATUS_COLUMNS = "client string, report string, day date, status string, rows_loaded bigint"


def fetches_of_day(payloads: DataFrame, day: dt.date) -> DataFrame:
    """The latest fetch of ``day`` per (tenant, report), with its kind."""
    return latest_of(payloads.where(F.col("day") == F.lit(day)), with_kind)


def load_status(fetches: DataFrame) -> DataFrame:
    loaded = ((F.col("kind") == KIND_LIST) & (F.col("entries") > 0)) | (F.col("kind") == KIND_OBJECT)
    return fetches.withColumn(
        "status",
        F.when(F.col("kind") == KIND_ERROR, F.lit("error")).when(loaded, F.lit("loaded")).otherwise(F.lit("empty")),
    )


def campaign_columns(wide: DataFrame) -> DataFrame:
    """Rename vendor campaign columns and split the combined source-medium where it has a value.

    Rows without it keep their own source and medium. The four campaign columns are always
    there, whatever the batch holds.
    """
    lowered = {old.lower(): new for old, new in CAMPAIGN_COLUMNS.items()}
    out = wide.select(*[F.col(quoted(c)).alias(lowered.get(c, c)) for c in wide.columns])
    combined = CAMPAIGN_SOURCE_MEDIUM.lower()
    if combined in out.columns:
        parts = F.split(F.col(quoted(combined)), SOURCE_MEDIUM_SEPARATOR)
        for place, name in enumerate(("campaign_source", "campaign_medium")):
            own = F.col(name) if name in out.columns else F.lit(None).cast("string")
            out = out.withColumn(name, F.when(F.col(quoted(combined)).isNotNull(), F.get(parts, place)).otherwise(own))
        out = out.drop(combined)
    for name in CAMPAIGN_COLUMNS.values():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast("string"))
    return out


def stored_nodes(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """The nodes of parsed ``fetches``, written once so that no later step parses again."""
    return stored_once(payload_nodes(spark, fetches), "report_nodes")


def _value(sources: list[list[str]]) -> Column:
    """The entry's value under the first of ``sources`` (lists of keys) that has one, as text.

    ``texts`` holds the values of the entry's own keys; deeper ones are read from ``entry``.
    """

    def at(keys: list[str]) -> Column:
        if len(keys) == 1:
            return F.col("texts")[keys[0]]
        value = F.col("entry")
        for key in keys:
            value = value.try_cast("map<string,variant>")[key]
        return value.cast("string")

    return as_written(F.coalesce(*[at(keys) for keys in sources]))


def wide_report_tables(nodes: DataFrame) -> dict[str, DataFrame]:
    """One wide DataFrame per report: ``client, date, sub_type`` then one typed column per key.

    Column names are lower-cased; keys of nested objects are dotted paths. Names and widened
    types come from the rows given (collected as metadata), in alphabetical order.
    """
    texts = F.expr("transform_values(try_cast(entry AS map<string,variant>), (k, v) -> CAST(v AS STRING))")
    rows = entries_of(nodes).withColumn("texts", texts)
    schema: dict[str, list] = {}
    for column in node_columns(nodes.where("is_latest")).collect():
        schema.setdefault(column.report, []).append(column)
    tables = {}
    for report, columns in schema.items():
        own = sorted((c for c in columns if c.sources and c.column_name not in ("client", "date", "sub_type")), key=lambda c: c.column_name)
        wide = rows.where(F.col("report") == report).select(
            "client", F.col("day").alias("date"), as_written(F.col("sub_type")).alias("sub_type"),
            *[typed_column(_value(c.sources), c.spark_type).alias(c.column_name) for c in own],
        )
        tables[report] = campaign_columns(wide) if report.startswith("campaign") else wide
    return tables


def load_report_tables(
    spark: SparkSession, nodes: DataFrame, database: str, parallelism: int = 4, by_month: bool = False
) -> None:
    """Store each report's rows in ``<database>.<report>`` with schema evolution.

    Each table is partitioned by tenant and date (or, for history tables, by month), and
    a load replaces the partitions it holds rows for. The tables are independent, so
    ``parallelism`` of them are written at once.
    """
    tables = wide_report_tables(nodes)
    partition_by = ["month"] if by_month else ["client", "date"]

    def load(report: str) -> None:
        rows = tables[report]
        if by_month:
            rows = rows.withColumn("month", F.date_format("date", "yyyy-MM"))
        append_evolving(spark, f"{database}.{report}", rows, partition_by=partition_by)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(load, sorted(tables)))


def ingest_day(
    spark: SparkSession, payloads: DataFrame, database: str, day: dt.date, parallelism: int = 4
) -> DataFrame:
    """Load one day into ``<database>.<report>`` tables; return the status per (tenant, report)."""
    checkpoint_root(spark)
    fetches = load_status(fetches_of_day(payloads, day)).checkpoint(eager=True)
    errors = fetches.where(F.col("status") == "error").select(
        "client", "report", "day", "fetched_at",
        F.expr("try_variant_get(try_parse_json(payload), '$.message', 'string')").alias("message"),
    )
    write_table(errors, f"{database}.report_quarantine", mode="append")
    loaded = fetches.where(F.col("status") == "loaded").withColumn("parsed", parse_keeping_numbers(F.col("payload")))
    nodes = stored_nodes(spark, loaded)
    load_report_tables(spark, nodes, database, parallelism)
    counts = entries_of(nodes).groupBy("client", "report").agg(F.count(F.lit(1)).alias("rows_loaded"))
    return fetches.join(counts, ["client", "report"], "left").select(
        "client", "report", "day", "status",
        F.when(F.col("status") == "loaded", F.coalesce("rows_loaded", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def flagged_fetches(payloads: DataFrame) -> DataFrame:
    """Every fetch that loads rows, parsed, with ``is_latest`` true for one fetch of each day."""
    newest_first = Window.partitionBy(*FETCH_KEYS).orderBy(F.desc("fetched_at"))
    return parsed_fetches(payloads).withColumn("is_latest", F.row_number().over(newest_first) == 1)


def evolve_history(
    spark: SparkSession, payloads: DataFrame, database: str, batches: int = 2, parallelism: int = 4
) -> DataFrame:
    """Load the stored history of every report in ``batches`` date ranges, oldest first.

    Each range is a separate load with its own observed columns and types, so columns
    that appear later are added (older rows read null) and a type that widens later
    rewrites the older files. History tables are partitioned by month and a load replaces
    whole months, so ranges begin at month starts. Only the first and last day reach the driver.

    Returns the parsed nodes of all fetches, replaced ones included.
    """
    nodes = stored_nodes(spark, flagged_fetches(payloads))
    first, last = nodes.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return nodes
    span = (last - first).days + 1
    starts = {first, *((first + dt.timedelta(days=span * i // batches)).replace(day=1) for i in range(1, batches))}
    bounds = sorted(start for start in starts if start >= first) + [last + dt.timedelta(days=1)]
    for start, end in zip(bounds, bounds[1:]):
        part = nodes.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))
        load_report_tables(spark, part, database, parallelism, by_month=True)
    return nodes


def run_nightly_report_ingest(spark: SparkSession, folder: str, run_date: str = "2025-06-21") -> DataFrame:
    use_utc(spark)
    day = dt.date.fromisoformat(run_date[:10]) - dt.timedelta(days=1)
    database = fresh_database(spark, "nightly_report_ingest")
    return ingest_day(spark, read_table(spark, folder, "report_payloads"), database, day)


def run_append_evolving(spark: SparkSession, folder: str) -> DataFrame:
    """Store every report's history in evolving tables, loaded in two date ranges; return
    the column log (report, column, widened type, first day with a value)."""
    use_utc(spark)
    payloads = read_table(spark, folder, "report_payloads")
    return column_log(evolve_history(spark, payloads, fresh_database(spark, "append_evolving")))
