"""New prospects from the stream of identity exports.

Each normalised identity (stripped, lower-cased email, first and last name; null equal
to null) is kept with the first export day that showed it. The state of an identity is
that day, held in the checkpoint, so a restart resumes without reporting known identities
again. An identity is emitted when it is new, and once more only if an earlier export
arrives late. Emitted rows are added to a table; exports that bring nobody new write nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civitas.operators.tables import fresh_database
from civitas.plans.contacts import PROSPECT_KEYS, normalised_identity
from civitas.session import new_checkpoint_folder, use_utc
from civitas.sources.tables import table_path
from civitas.streaming.common import append_batches, file_stream, run_available


SIGHTING = "email string, prenom string, nom string, first_seen date"


def emit_if_earlier(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit an identity with its export day unless the same or an earlier day is known."""
    day = min(batch["export_day"].min() for batch in batches)
    known = state.get[0] if state.exists else None
    if known is None or day < known:
        state.update((day,))
        names = [None if pd.isna(part) else part for part in key]
        yield pd.DataFrame([(*names, day)], columns=[*PROSPECT_KEYS, "first_seen"])


def sightings(exports: DataFrame) -> DataFrame:
    """The stream of identities that are new or turn out to be older than known."""
    identities = exports.select(*normalised_identity(exports), "export_day")
    return identities.groupBy(*PROSPECT_KEYS).applyInPandasWithState(
        emit_if_earlier, SIGHTING, "first_seen date", "append", GroupStateTimeout.NoTimeout
    )


def start_first_seen_stream(
    spark: SparkSession, exports: DataFrame, table: str, checkpoint: str, name: str = "first_seen_prospects"
):
    """Start the stream, which adds each micro-batch's sightings to ``table``."""
    return (
        sightings(exports).writeStream.queryName(name).outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_batches(table))
        .trigger(availableNow=True)
        .start()
    )


def first_seen(table: DataFrame) -> DataFrame:
    """One row per identity with its earliest sighting."""
    return table.groupBy(*PROSPECT_KEYS).agg(F.min("first_seen").alias("first_seen"))


def run_stream_new_prospects(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    database = fresh_database(spark, "stream_new_prospects")
    table = f"{database}.prospects_seen"
    exports = file_stream(spark, table_path(folder, "identity_exports"))
    run_available(start_first_seen_stream(spark, exports, table, new_checkpoint_folder(spark, "stream_new_prospects")))
    return first_seen(spark.table(table))
