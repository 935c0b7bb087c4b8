"""Reviews for the operations team: platform outages, missing reports and calls logged twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.json import KIND_LIST, KIND_OBJECT, json_kind
from civitas.functions.text import empty_if_null
from civitas.plans.reports import request_grid
from civitas.session import use_utc
from civitas.sources.tables import read_table


def platform_outages(observations: DataFrame) -> DataFrame:
    """Every unbroken run of polls in which a platform was not ready.

    Polls that don't say ``True`` or ``False`` are passed over. ``ended_at`` is the first
    ready poll after the outage, null while it lasts.
    """
    ready = F.filter("status.conditions", lambda condition: condition["type"] == "Ready")
    polls = observations.select(
        empty_if_null(F.col("metadata.namespace")).alias("namespace"),
        empty_if_null(F.col("metadata.name")).alias("name"),
        "observed_at",
        F.try_element_at(ready, F.lit(-1))["status"].alias("ready"),
    ).where(F.col("ready").isin("True", "False"))
    polls = polls.groupBy("namespace", "name", "observed_at").agg(F.max(F.col("ready") == "False").alias("down"))
    in_order = Window.partitionBy("namespace", "name").orderBy("observed_at")
    placed = polls.select(
        "*",
        F.sum((~F.col("down")).cast("long")).over(in_order).alias("ready_before"),
        F.when(~F.lead("down").over(in_order), F.lead("observed_at").over(in_order)).alias("ready_next"),
    )
    outages = placed.where("down").groupBy("namespace", "name", "ready_before").agg(
        F.min("observed_at").alias("started_at"),
        F.max("observed_at").alias("last_seen_at"),
        F.max("ready_next").alias("ended_at"),
        F.count(F.lit(1)).alias("polls"),
    )
    return outages.drop("ready_before")


def report_backfill_plan(payloads: DataFrame, tenants: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Runs of days for which a tenant's report was never answered, cut at both ends of the range.

    ``failed_days`` are those of a run that were fetched, but brought an error or no report.
    """
    answered = json_kind(F.col("payload")).isin(KIND_LIST, KIND_OBJECT)
    fetched = payloads.select("client", "report", "day", answered.alias("answered")).groupBy("client", "report", "day").agg(F.max("answered").alias("answered"))
    days = request_grid(tenants, first_day, last_day).select("client", "report", "day").join(fetched, ["client", "report", "day"], "left")
    missing = days.where(~F.coalesce("answered", F.lit(False)))
    place = F.row_number().over(Window.partitionBy("client", "report").orderBy("day"))
    runs = missing.withColumn("run", F.date_sub("day", place)).groupBy("client", "report", "run")
    return runs.agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count("answered").cast("int").alias("failed_days"),
    ).drop("run")


def double_logged_calls(model_calls: DataFrame) -> DataFrame:
    """Per month and host, the rows that log a call again and the cost they add.

    A call is known by its host and request id and belongs to the month of its first row. Its
    greatest cost is taken as the true one. Rows without a request id are left out.
    """
    request = F.try_variant_get(F.try_parse_json("metadata"), "$.request_id", "string")
    rows = model_calls.select("ts", empty_if_null(F.col("host")).alias("host"), request.alias("request_id"), F.coalesce("cost", F.lit(0).cast("decimal(18,6)")).alias("cost"))
    calls = rows.where("request_id is not null").groupBy("host", "request_id").agg(
        F.trunc(F.min("ts"), "month").alias("month"),
        (F.count(F.lit(1)) - 1).alias("extra_rows"),
        (F.sum("cost") - F.max("cost")).alias("extra_cost"),
    )
    found = calls.groupBy("month", "host").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("extra_rows").alias("extra_rows"), F.sum("extra_cost").cast("decimal(28,6)").alias("extra_cost")
    )
    return found.where("extra_rows > 0")


# --- jobs over a folder of tables ------------------------------------------------------


def run_platform_outages(spark: SparkSession, folder: str) -> DataFrame:
    return platform_outages(read_table(spark, folder, "platform_observations"))


def run_report_backfill_plan(spark: SparkSession, folder: str, first_day: str = "2025-01-01", last_day: str = "2025-12-31") -> DataFrame:
    return report_backfill_plan(read_table(spark, folder, "report_payloads"), read_table(spark, folder, "components"), first_day, last_day)


def run_double_logged_calls(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return double_logged_calls(read_table(spark, folder, "model_calls"))
