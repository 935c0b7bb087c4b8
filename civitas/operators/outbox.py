"""Outbox tables: messages queued by a job and delivered later.

A job appends one JSON message per event to an outbox table in the same run that
records the event, so nothing is lost if delivery is down. ``deliver`` offers the queued
messages to a receiver from the executors and records every offer in a ledger table.
Acknowledged messages are never offered again. Refused ones stay queued, hold up no other
message, and are offered again in the next round.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.tables import write_table

#: Takes a message, its id and the number of this offer (from 1); returns whether it was acknowledged.
Receiver = Callable[[str, str, int], bool]

LEDGER = "message_id string, offer int, acknowledged boolean, offered_at timestamp"


def message_id(message: str = "message") -> Column:
    """A message's id: equal messages are one message."""
    return F.sha2(F.col(message), 256)


def offers(spark: SparkSession, ledger: str) -> DataFrame:
    """``message_id, offers, acknowledged`` (how often each) of all messages ever offered."""
    rows = spark.table(ledger) if spark.catalog.tableExists(ledger) else spark.createDataFrame([], LEDGER)
    return rows.groupBy("message_id").agg(F.count(F.lit(1)).alias("offers"), F.count_if("acknowledged").alias("acknowledged"))


def queued(outbox: DataFrame, ledger: str) -> DataFrame:
    """Messages of ``outbox`` without an acknowledgement, with the number of their next offer."""
    messages = outbox.select("message", message_id().alias("message_id")).distinct()
    made = messages.join(offers(outbox.sparkSession, ledger), "message_id", "left")
    waiting = made.where(F.coalesce("acknowledged", F.lit(0)) == 0)
    return waiting.select("message", "message_id", (F.coalesce("offers", F.lit(0)) + 1).cast("int").alias("offer"))


def offer_once(outbox: DataFrame, ledger: str, receive: Receiver, tasks: int | None = None) -> None:
    """Offer every queued message once and record the answers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = []
            for row in batch.itertuples():
                try:
                    acknowledged = receive(row.message, row.message_id, row.offer)
                except OSError:
                    acknowledged = False
                answers.append((row.message_id, row.offer, acknowledged, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(answers, columns=["message_id", "offer", "acknowledged", "offered_at"])

    waiting = queued(outbox, ledger)
    answers = (waiting.repartition(tasks, "message_id") if tasks else waiting).mapInPandas(run, LEDGER)
    write_table(answers, ledger, mode="append")


def deliver(outbox: DataFrame, ledger: str, receive: Receiver, tasks: int | None = None, rounds: int = 5) -> int:
    """Offer the messages of ``outbox`` in up to ``rounds`` rounds; return how many are still queued.

    ``tasks`` bounds how many messages are offered at the same time. ``receive`` raises
    ``OSError`` or returns False for a message that did not arrive. Answers are recorded when a
    round ends. If an executor is lost during a round, its task offers its messages again
    under the same ids and offer numbers, by which a receiver can tell the repeats.
    """
    left = queued(outbox, ledger).count()
    for _ in range(rounds):
        if not left:
            break
        offer_once(outbox, ledger, receive, tasks)
        left = queued(outbox, ledger).count()
    return left
