"""Spark session construction and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every civitas job relies on: UTC clocks, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "civitas",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for civitas jobs.

    ``master`` defaults to the ``SPARK_MASTER`` environment variable, else ``local[*]``.
    ``shuffle_partitions`` is the initial shuffle width: set it for the largest shuffle
    (shuffled bytes / ~128 MB, e.g. several thousand on a large cluster); adaptive
    execution then coalesces small partitions to the 128 MB advisory size and splits
    skewed ones, so smaller shuffles do not pay for the width.
    """
    builder = SparkSession.builder.appName(app_name)
    builder = builder.master(master or os.environ.get("SPARK_MASTER", "local[*]"))
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Bind new DataFrames to UTC: calendar days, months and minutes are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the warehouse for one run of ``job``.

    Jobs that demonstrate their side effects write their tables there, so two runs
    never see each other's state unless the caller passes the same folder again.
    """
    return f"{warehouse_root(spark)}/civitas_runs/{job}/{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: the context's, else ``spark.checkpoint.dir``.

    When the session names none, one is set under the warehouse directory so that
    ``DataFrame.checkpoint`` and streaming checkpoints land on shared storage.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = (spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints").rstrip("/")
    context.setCheckpointDir(folder)
    return folder


def new_checkpoint_folder(spark: SparkSession, job: str) -> str:
    """A fresh streaming-checkpoint folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/civitas/{job}/{uuid.uuid4().hex}"
