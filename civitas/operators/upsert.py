"""Keyed upserts: insert new keys, overwrite mapped columns of matched keys, delete nothing.

Keys compare null-safely (null equals null), as a sheet or a primary key with nullable
parts would. The merge is one full outer equi-join, so both sides shuffle on the key
(or the smaller side is broadcast when Catalyst measures it small) and no key group is
ever gathered in one place. A row is taken from the batch by a presence flag rather
than by ``coalesce``, so an incoming null overwrites a stored value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.tables import replace_partitions, replace_rows, write_table

_IN_BATCH = "__in_batch"
_IN_TARGET = "__in_target"


class DuplicateKeyError(ValueError):
    """A batch holds two different rows for one key."""


def distinct_batch(
    batch: DataFrame, keys: list[str], check_unique: bool = True, tie_break: list[str] | None = None
) -> DataFrame:
    """Collapse exact repeats; fail when one key still maps to two different rows.

    With ``tie_break`` columns, such a key keeps the row greatest in that order instead
    (an aggregation on the key, so no key group is collected anywhere).
    """
    if tie_break:
        values = [c for c in batch.columns if c not in keys]
        best = F.max_by(F.struct(*values), F.struct(*tie_break, *values))
        return batch.groupBy(*keys).agg(best.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
    batch = batch.dropDuplicates()
    if check_unique:
        clash = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if clash:
            raise DuplicateKeyError(f"batch holds different rows for key {clash[0].asDict()}")
    return batch


def merge_keyed(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    update_columns: list[str] | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``; result has ``target``'s columns.

    ``update_columns`` (default: every batch column that is not a key) are overwritten
    for matched keys. New keys are inserted with the batch's values; target columns the
    batch lacks read null there. Target rows whose key is not in the batch are kept.
    """
    if update_columns is None:
        update_columns = [c for c in batch.columns if c not in keys and c in target.columns]
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    b = batch.withColumn(_IN_BATCH, F.lit(True)).alias("b")
    on = reduce(lambda a, c: a & c, [F.col(f"t.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
    joined = t.join(b, on, "full_outer")
    from_batch = F.col(f"b.{_IN_BATCH}").isNotNull()
    from_target = F.col(f"t.{_IN_TARGET}").isNotNull()
    out = []
    for c in target.columns:
        if c in keys or c in update_columns:
            out.append(F.when(from_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in batch.columns:
            out.append(F.when(from_target, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def upsert_table(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: list[str],
    update_columns: list[str] | None = None,
    partition_by: list[str] | None = None,
    check_unique: bool = True,
    assume_unique: bool = False,
    tie_break: list[str] | None = None,
) -> None:
    """Upsert ``batch`` into catalog table ``table``, creating it on first use.

    With ``partition_by`` (which must be part of the key), only the partitions the
    batch touches are read and rewritten; the rest of the table is never scanned. Other
    tables are replaced in one step by ``replace_rows``.
    Applying the same batch twice leaves the table unchanged. ``assume_unique`` skips
    the repeat collapse and the key check for batches unique by construction (the
    output of an aggregation on the key); ``tie_break`` settles keys listed twice.
    """
    if not assume_unique:
        batch = distinct_batch(batch, keys, check_unique, tie_break)
    if not spark.catalog.tableExists(table):
        write_table(batch, table, mode="fail", partition_by=partition_by)
        return
    target = spark.table(table)
    if partition_by:
        touched = batch.select(*partition_by).distinct()
        target = target.join(touched, partition_by, "left_semi")
    merged = merge_keyed(target, batch, keys, update_columns)
    if partition_by:
        replace_partitions(spark, merged, table)
    else:
        replace_rows(spark, merged, table)
