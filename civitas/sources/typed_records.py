"""Landed typed-document records (spreadsheet tables exported as JSON lines).

Records are ``{"table": ..., "id": ..., "fields": {...}}``; column metadata is
``{"table": ..., "col": ..., "type": ...}`` with types such as ``Text``, ``Numeric``,
``Ref:<table>`` or ``RefList:<table>``. Field values are read as text (strings as they
are, everything else as its JSON text), to be decoded per column type afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

METADATA_PREFIX = "_grist_"
RECORD_SCHEMA = "table string, id bigint, fields map<string,string>"
COLUMN_SCHEMA = "table string, col string, type string"


def read_typed_records(spark: SparkSession, path: str, include_metadata: bool = False) -> DataFrame:
    """``table, id, fields`` per record; the record id wins over a field named ``id``.

    Metadata tables (``_grist_*``) are skipped unless ``include_metadata``.
    """
    records = spark.read.schema(RECORD_SCHEMA).json(path)
    if not include_metadata:
        records = records.where(~F.col("table").startswith(METADATA_PREFIX))
    return records.select("table", "id", F.map_filter("fields", lambda k, v: k != "id").alias("fields"))


def read_column_types(spark: SparkSession, path: str, include_metadata: bool = False) -> dict[str, dict[str, str]]:
    """Column types per table (metadata: one row per column, collected to the driver)."""
    columns = spark.read.schema(COLUMN_SCHEMA).json(path)
    if not include_metadata:
        columns = columns.where(~F.col("table").startswith(METADATA_PREFIX))
    types: dict[str, dict[str, str]] = {}
    for r in columns.collect():
        types.setdefault(r.table, {})[r.col] = r.type
    return types
