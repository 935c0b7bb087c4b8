"""Tables whose columns evolve by addition, with type widening.

A batch is appended (or replaces its partitions) after its column names are lower-cased
and reconciled with the stored table:

* a column the table lacks is added (``ALTER TABLE ... ADD COLUMNS``), so older rows read
  null there;
* a column whose batch type is wider than the stored one widens the table: the stored
  rows are rewritten with the wider type (materialised in the checkpoint folder first);
* a batch column narrower than the stored type is cast up to it.

Widening goes bigint -> double -> string; boolean mixed with anything else is string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.tables import rebalanced, replace_partitions, write_table
from civitas.session import checkpoint_root

_RANK = {"bigint": 0, "double": 1, "string": 2}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def widen(stored: str, incoming: str) -> str:
    """The narrowest type holding both ``stored`` and ``incoming`` values."""
    if stored == incoming:
        return stored
    if stored in _RANK and incoming in _RANK:
        return max(stored, incoming, key=_RANK.get)
    return "string"


def lower_columns(batch: DataFrame) -> DataFrame:
    return batch.select(*[F.col(quoted(c)).alias(c.lower()) for c in batch.columns])


def _types(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def append_evolving(
    spark: SparkSession, table: str, batch: DataFrame, partition_by: list[str], replace: bool = True
) -> None:
    """Store ``batch`` in ``table`` with schema evolution.

    ``replace`` replaces the partitions the batch holds (dynamic partition overwrite);
    otherwise rows are appended.
    """
    batch = lower_columns(batch)
    if not spark.catalog.tableExists(table):
        write_table(batch, table, mode="fail", partition_by=partition_by)
        return
    stored = _types(spark.table(table))
    incoming = _types(batch)
    added = [c for c in incoming if c not in stored]
    widened = {
        c: widen(stored[c], incoming[c])
        for c in incoming
        if c in stored and c not in partition_by and widen(stored[c], incoming[c]) != stored[c]
    }
    if added:
        columns = ", ".join(f"{quoted(c)} {incoming[c]}" for c in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
    current = spark.table(table)
    target = {c: widened.get(c, t) for c, t in _types(current).items()}
    aligned = batch.select(
        *[
            (F.col(quoted(c)).cast(t) if c in incoming else F.lit(None).cast(t)).alias(c)
            for c, t in target.items()
        ]
    )
    if not widened:
        if replace:
            replace_partitions(spark, aligned, table)
        else:
            aligned.write.insertInto(table)
        return
    # A widened type rewrites the stored rows: the new table is the stored rows cast up
    # (without the partitions the batch replaces) plus the batch, materialised in the
    # checkpoint folder first because a whole-table overwrite deletes before it writes.
    checkpoint_root(spark)
    old_rows = current.select(*[F.col(quoted(c)).cast(t).alias(c) for c, t in target.items()])
    if replace:
        touched = aligned.select(*partition_by).distinct()
        old_rows = old_rows.join(touched, partition_by, "left_anti")
    rewritten = rebalanced(old_rows.unionByName(aligned).checkpoint(eager=True), partition_by)
    rewritten.write.mode("overwrite").format("parquet").partitionBy(*partition_by).saveAsTable(table)
