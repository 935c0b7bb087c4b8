"""Deployed-platform inventory: snapshots, version changes, history and notifications.

Observations are 15-minute polls of platform resources (``metadata``, ``spec``,
``status.conditions[]``). A snapshot at a cut-off is the latest poll at or before it,
flattened to eight text fields with column expressions only (array ``filter`` for the
last ``Ready`` condition, ``substring_index`` for image names and tags).

A poll run diffs the new snapshot against the stored one, appends the changes to a
history keyed by (namespace, name, minute, old version, new version) so a rerun within
the minute adds nothing, queues one JSON message per change in an outbox table, and
finally upserts the stored snapshot by (namespace, name). Removed platforms are not
reported and stay in the stored snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import empty_if_null, strip
from civitas.operators.tables import fresh_database, write_table
from civitas.operators.upsert import upsert_table
from civitas.session import checkpoint_root, use_utc
from civitas.sources.tables import read_table

POLL_MINUTES = 15
PLATFORM_COLUMNS = ["Namespace", "Name", "Host", "Ready", "Status", "Version", "LastTransitionTime", "Image"]
SNAPSHOT_KEYS = ["Namespace", "Name"]
HISTORY_KEYS = ["Namespace", "Name", "Changed_At", "Old_Version", "New_Version"]
CHANGE_COLUMNS = ["Namespace", "Name", "Host", "Image", "Old_Version", "New_Version", "Ready", "Status", "LastTransitionTime"]
HISTORY_COLUMNS = ["Namespace", "Name", "Old_Version", "New_Version", "Change_Type", "Changed_At"]


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp")


def poll_slot(observed_at: Column) -> Column:
    """Start of the 15-minute poll slot holding ``observed_at``."""
    return F.window(observed_at, f"{POLL_MINUTES} minutes").start


def latest_poll(observations: DataFrame, cutoff: dt.datetime | str, lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Observations of the latest poll slot starting at or before ``cutoff`` that holds rows.

    The slot is searched in the ``lookback`` before the cut-off first (a time range the
    Parquet scan prunes by row-group statistics), and in the whole history only when
    that range is empty. Only the slot start (one value) reaches the driver; the slot's
    rows are then read with a time-range filter too.
    """
    end_of_slot = _ts(cutoff) + F.expr(f"INTERVAL {POLL_MINUTES} MINUTES")

    def latest_start(since: Column | None):
        rows = observations.where(F.col("observed_at") < end_of_slot)
        if since is not None:
            rows = rows.where(F.col("observed_at") >= since)
        slots = rows.select(poll_slot(F.col("observed_at")).alias("slot")).where(F.col("slot") <= _ts(cutoff))
        return slots.agg(F.max("slot")).first()[0]

    start = latest_start(_ts(cutoff) - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS"))
    if start is None:
        start = latest_start(None)
    if start is None:
        return observations.limit(0)
    end = start + dt.timedelta(minutes=POLL_MINUTES)
    return observations.where((F.col("observed_at") >= F.lit(start)) & (F.col("observed_at") < F.lit(end)))


def image_repository(image: Column) -> Column:
    """Last path segment before the first ``:``; ``''`` for null or empty images."""
    return F.substring_index(F.substring_index(empty_if_null(image), ":", 1), "/", -1)


def version_of(version: Column, image: Column) -> Column:
    """Non-empty ``status.version``, else the text after the image's last ``:``, else ``''``."""
    tag = F.when(empty_if_null(image).contains(":"), F.substring_index(image, ":", -1))
    return F.when(empty_if_null(version) != "", version).otherwise(F.coalesce(tag, F.lit("")))


def flatten_platforms(observations: DataFrame) -> DataFrame:
    """One row of eight text fields per observation, sorted by namespace and name."""
    ready = F.try_element_at(F.filter(F.col("status.conditions"), lambda c: c["type"] == "Ready"), F.lit(-1))
    return observations.select(
        empty_if_null(F.col("metadata.namespace")).alias("Namespace"),
        empty_if_null(F.col("metadata.name")).alias("Name"),
        empty_if_null(F.col("spec.host")).alias("Host"),
        F.coalesce(ready["status"], F.lit("Unknown")).alias("Ready"),
        empty_if_null(ready["message"]).alias("Status"),
        version_of(F.col("status.version"), F.col("spec.image")).alias("Version"),
        empty_if_null(ready["lastTransitionTime"]).alias("LastTransitionTime"),
        image_repository(F.col("spec.image")).alias("Image"),
        "observed_at",
    )


def snapshot_at(observations: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Flattened platforms listed in the latest poll at ``cutoff``, one row per platform."""
    flat = flatten_platforms(latest_poll(observations, cutoff))
    latest = F.max_by(F.struct(*PLATFORM_COLUMNS), F.col("observed_at"))
    return (
        flat.groupBy("Namespace", "Name").agg(latest.alias("p"))
        .select(*[F.col(f"p.{c}").alias(c) for c in PLATFORM_COLUMNS])
        .orderBy("Namespace", "Name")
    )


def platform_snapshot(observations: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Snapshot plus ``Last_Update``: the readiness transition's UTC date, else the cut-off's."""
    parsed = F.to_date(F.try_to_timestamp(F.col("LastTransitionTime")))
    return snapshot_at(observations, cutoff).withColumn(
        "Last_Update", F.coalesce(parsed, F.to_date(_ts(cutoff)))
    )


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Platforms whose stripped version changed, plus platforms new in ``new``."""
    def stripped(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(*[strip(F.col(c)).alias(c) if c in ("Namespace", "Name", "Version", "Host", "Image") else F.col(c) for c in cols])

    o = stripped(old, ["Namespace", "Name", "Version"]).withColumnRenamed("Version", "Old_Version").withColumn("_in_old", F.lit(True))
    n = stripped(new, PLATFORM_COLUMNS).withColumnRenamed("Version", "New_Version")
    joined = n.join(o, SNAPSHOT_KEYS, "left")
    known = F.col("_in_old").isNotNull()
    return joined.where(~known | (F.col("Old_Version") != F.col("New_Version"))).select(
        "Namespace", "Name", "Host", "Image",
        F.when(known, F.col("Old_Version")).otherwise(F.lit("")).alias("Old_Version"),
        "New_Version", "Ready", "Status", "LastTransitionTime",
    )


def change_history(changes: DataFrame, polled_at: dt.datetime | str) -> DataFrame:
    """Changes stamped with the poll minute; ``new`` when the old version is empty."""
    return changes.select(
        "Namespace", "Name", "Old_Version", "New_Version",
        F.when(F.col("Old_Version") == "", F.lit("new")).otherwise(F.lit("updated")).alias("Change_Type"),
        F.date_trunc("minute", _ts(polled_at)).alias("Changed_At"),
    )


def change_messages(changes: DataFrame) -> DataFrame:
    """One JSON message per change with nine text fields, nulls written out."""
    history = changes.withColumn(
        "Change_Type", F.when(F.col("Old_Version") == "", F.lit("new")).otherwise(F.lit("updated"))
    )
    body = F.struct(
        F.col("Namespace").alias("namespace"), F.col("Name").alias("name"), F.col("Host").alias("host"),
        strip(F.col("Old_Version")).alias("old_version"), strip(F.col("New_Version")).alias("new_version"),
        F.col("Ready").alias("ready"), F.col("Status").alias("status"),
        F.col("LastTransitionTime").alias("last_transition_time"), F.col("Change_Type").alias("change_type"),
    )
    return history.select("Namespace", "Name", F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


def sync_poll(
    spark: SparkSession, observations: DataFrame, database: str, polled_at: dt.datetime | str
) -> DataFrame:
    """One poll run: diff, history, messages, snapshot upsert. Returns the appended history rows.

    Expects ``<database>.platform_snapshot`` to hold the stored snapshot (it may be absent
    on a first run, when every platform is new).
    """
    snapshot_table = f"{database}.platform_snapshot"
    history_table = f"{database}.platform_history"
    outbox_table = f"{database}.notification_outbox"
    poll = platform_snapshot(observations, polled_at)
    if spark.catalog.tableExists(snapshot_table):
        stored = spark.table(snapshot_table)
    else:
        stored = poll.limit(0)
    checkpoint_root(spark)
    changes = version_changes(stored, poll).checkpoint(eager=True)
    history = change_history(changes, polled_at)
    appended = history
    if spark.catalog.tableExists(history_table):
        appended = history.join(spark.table(history_table), HISTORY_KEYS, "left_anti")
    appended = appended.select(*HISTORY_COLUMNS).checkpoint(eager=True)
    # Messages go first and carry the poll's time: a rerun after a stop finds them queued.
    messages = change_messages(changes).withColumn("Polled_At", F.date_trunc("minute", _ts(polled_at)))
    if spark.catalog.tableExists(outbox_table):
        queued = spark.table(outbox_table).select("Namespace", "Name", "Polled_At")
        messages = messages.join(queued, ["Namespace", "Name", "Polled_At"], "left_anti").checkpoint(eager=True)
    write_table(messages, outbox_table, mode="append")
    write_table(appended, history_table, mode="append")
    upsert_table(spark, snapshot_table, poll, SNAPSHOT_KEYS)
    return appended


# --- jobs over a folder of tables ------------------------------------------------------

T_OLD = "2025-11-10 00:00:00"
T_NEW = "2025-11-20 00:00:00"


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "platform_observations")


def run_flatten_platforms(spark: SparkSession, folder: str, t: str = T_NEW) -> DataFrame:
    return snapshot_at(_observations(spark, folder), t)


def run_platform_snapshot(spark: SparkSession, folder: str, t: str = T_NEW) -> DataFrame:
    """Snapshot at ``t`` upserted into a stored snapshot table; returns the stored rows."""
    observations = _observations(spark, folder)
    database = fresh_database(spark, "platform_snapshot")
    table = f"{database}.platform_snapshot"
    upsert_table(spark, table, platform_snapshot(observations, t), SNAPSHOT_KEYS)
    return spark.table(table).orderBy("Namespace", "Name")


def run_version_changes(spark: SparkSession, folder: str, t_old: str = T_OLD, t_new: str = T_NEW) -> DataFrame:
    observations = _observations(spark, folder)
    return version_changes(snapshot_at(observations, t_old), snapshot_at(observations, t_new))


def run_change_history(spark: SparkSession, folder: str, t_old: str = T_OLD, t_new: str = T_NEW) -> DataFrame:
    """Changes between the two cut-offs appended to a history table; returns the history."""
    observations = _observations(spark, folder)
    changes = version_changes(snapshot_at(observations, t_old), snapshot_at(observations, t_new))
    database = fresh_database(spark, "change_history")
    table = f"{database}.platform_history"
    upsert_table(spark, table, change_history(changes, t_new), HISTORY_KEYS)
    return spark.table(table).select(*HISTORY_COLUMNS)


def run_notification_outbox(spark: SparkSession, folder: str, t_old: str = T_OLD, t_new: str = T_NEW) -> DataFrame:
    observations = _observations(spark, folder)
    changes = version_changes(snapshot_at(observations, t_old), snapshot_at(observations, t_new))
    database = fresh_database(spark, "notification_outbox")
    table = f"{database}.notification_outbox"
    write_table(change_messages(changes), table, mode="append")
    return spark.table(table)


def run_platform_inventory_sync(spark: SparkSession, folder: str, t_old: str = T_OLD, t_new: str = T_NEW) -> DataFrame:
    """Store the snapshot at ``t_old``, then run the poll at ``t_new`` against it."""
    observations = _observations(spark, folder)
    database = fresh_database(spark, "platform_inventory")
    write_table(platform_snapshot(observations, t_old), f"{database}.platform_snapshot", mode="fail")
    return sync_poll(spark, observations, database, t_new)
