"""Stacking one table read from every tenant database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.files import hadoop_fs


def tenant_union(tables: dict[str, DataFrame], tenant_column: str = "client") -> DataFrame:
    """One table with the tenant name first, every tenant's rows kept (duplicates too).

    Tenants whose table lacks a column read null there (union by name). Each input stays
    its own scan, so the stack is one plan with no shuffle. For tables that lie in files,
    ``scan_tenants`` needs one scan only.
    """
    if not tables:
        raise ValueError("no tenant tables to stack")
    tagged = [df.select(F.lit(name).alias(tenant_column), *[F.col(f"`{c}`") for c in df.columns]) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def scan_tenants(spark: SparkSession, folders: dict[str, str], tenant_column: str = "client") -> DataFrame:
    """``tenant_union`` over one folder of Parquet files per tenant, in a single scan.

    The tenant of a row follows from the folder that its file lies in, so neither the plan
    nor the number of jobs grows with the number of tenants.
    """
    if not folders:
        raise ValueError("no tenant tables to stack")
    names = {hadoop_fs(spark, folder)[1].toUri().getPath().rstrip("/"): name for name, folder in folders.items()}
    lookup = F.create_map(*[F.lit(part) for pair in names.items() for part in pair])
    # File paths come as encoded URIs: without scheme and host, up to the last slash, decoded.
    path = F.regexp_extract(F.col("_metadata.file_path"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?(/.*)/[^/]*$", 1)
    folder = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    rows = spark.read.option("mergeSchema", True).parquet(*folders.values())
    return rows.select(lookup[folder].alias(tenant_column), *[F.col(f"`{c}`") for c in rows.columns])
