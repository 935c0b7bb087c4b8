"""Landed JSON entities read with declared schemas.

Platform resources, identity-provider users, invoices, invoice lines and help-centre
articles with their categories land as JSON lines. Each is read with a declared schema (no inference pass over the data), and the
text fields of platform snapshots that an older export may lack default to ``""``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTITY_SCHEMAS = {
    "platforms": (
        "observed_at timestamp, apiVersion string, kind string, metadata struct<namespace:string,name:string>, "
        "spec struct<host:string,image:string>, status struct<version:string,"
        "conditions:array<struct<type:string,status:string,message:string,lastTransitionTime:string>>>"
    ),
    "identity_users": (
        "export_day date, username string, firstName string, lastName string, email string, emailVerified boolean, "
        "createdTimestamp bigint, attributes string"
    ),
    "invoices": (
        "id bigint, name string, move_type string, partner_id struct<id:bigint,label:string>, invoice_date string, "
        "invoice_date_due string, create_date string, line_ids array<bigint>, status_in_payment string, "
        "is_csv_generated boolean"
    ),
    "invoice_lines": "id bigint, move_id bigint, name string, debit double, credit double, account_id struct<id:bigint,label:string>",
    "articles": "id bigint, name string, status string, publicUrl string, updatedAt timestamp, category_ids array<bigint>",
    "categories": "id bigint, name string",
    "platform_snapshot": (
        "Namespace string, Name string, Host string, Ready string, Status string, Version string, "
        "LastTransitionTime string, Image string"
    ),
}
# Snapshot fields an older export may lack, read as empty text.
SNAPSHOT_DEFAULTS = {"Host": "", "Ready": "", "Status": "", "Version": "", "LastTransitionTime": "", "Image": ""}


def read_json_entity(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read one landed entity; malformed lines keep their readable fields (permissive)."""
    df = spark.read.schema(ENTITY_SCHEMAS[entity]).option("mode", "PERMISSIVE").json(path)
    if entity == "platform_snapshot":
        df = df.select(*[F.coalesce(F.col(c), F.lit(SNAPSHOT_DEFAULTS[c])).alias(c) if c in SNAPSHOT_DEFAULTS else F.col(c) for c in df.columns])
    return df


def read_json_entities(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The rows of several landed entities (entity name to path) in one table.

    ``entity`` names a row's entity. Its fields are in the struct column of that name, which
    is null in the rows of other entities, so equal field names may have different types.
    """
    rows = [read_json_entity(spark, path, entity).select(F.lit(entity).alias("entity"), F.struct("*").alias(entity)) for entity, path in paths.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
