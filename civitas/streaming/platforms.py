"""Platform version changes tracked continuously from the observation stream.

Per platform (stripped namespace and name) the state holds the last observation time
and version. Each micro-batch sorts a platform's new observations by time, counts
repeats at one time once, ignores observations not newer than the state, and emits a
change row for the first observation and for every version that differs from the
previous one. The state lives in the checkpoint, so a restart resumes where it left off.
Changes are only ever added to the history, one partition for each micro-batch that has any.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civitas.functions.text import strip
from civitas.operators.tables import fresh_database
from civitas.plans.platforms import HISTORY_COLUMNS, flatten_platforms
from civitas.session import new_checkpoint_folder, use_utc
from civitas.sources.tables import table_path
from civitas.streaming.common import append_batches, file_stream, run_available

CHANGE_SCHEMA = (
    "Namespace string, Name string, Old_Version string, New_Version string, Change_Type string, Changed_At timestamp"
)
STATE_SCHEMA = "last_observed_at timestamp, last_version string"


def observed_versions(observations: DataFrame) -> DataFrame:
    """Stripped platform key, observation time and stripped version of every observation."""
    flat = flatten_platforms(observations)
    return flat.select(
        strip(F.col("Namespace")).alias("Namespace"), strip(F.col("Name")).alias("Name"),
        "observed_at", strip(F.col("Version")).alias("Version"),
    )


def track_versions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the version changes of one platform's new observations; keep the last in state."""
    namespace, name = key
    last_ts, last_version = state.get if state.exists else (None, None)
    frames = [b for b in batches if not b.empty]
    rows = pd.concat(frames) if frames else pd.DataFrame(columns=["observed_at", "Version"])
    rows = rows.sort_values(["observed_at", "Version"]).drop_duplicates("observed_at", keep="first")
    if last_ts is not None:
        rows = rows[rows["observed_at"] > pd.Timestamp(last_ts)]
    changes = []
    for ts, version in zip(rows["observed_at"], rows["Version"]):
        if last_version is None:
            changes.append((namespace, name, "", version, "new", ts.floor("min")))
        elif version != last_version:
            kind = "new" if last_version == "" else "updated"
            changes.append((namespace, name, last_version, version, kind, ts.floor("min")))
        last_ts, last_version = ts, version
    if last_ts is not None:
        state.update((pd.Timestamp(last_ts).to_pydatetime(), last_version))
    yield pd.DataFrame(changes, columns=["Namespace", "Name", "Old_Version", "New_Version", "Change_Type", "Changed_At"])


def version_change_stream(observations: DataFrame) -> DataFrame:
    return observed_versions(observations).groupBy("Namespace", "Name").applyInPandasWithState(
        track_versions, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_version_change_stream(
    spark: SparkSession, observations: DataFrame, table: str, checkpoint: str, name: str = "platform_versions"
):
    return (
        version_change_stream(observations).writeStream.queryName(name).outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_batches(table))
        .trigger(availableNow=True)
        .start()
    )


def run_stream_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    database = fresh_database(spark, "stream_version_changes")
    table = f"{database}.platform_history"
    observations = file_stream(spark, table_path(folder, "platform_observations"))
    run_available(
        start_version_change_stream(spark, observations, table, new_checkpoint_folder(spark, "stream_version_changes"))
    )
    return spark.table(table).select(*HISTORY_COLUMNS)
