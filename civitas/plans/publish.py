"""Nightly publication of the cross-tenant metrics as aggregate tables.

Every metric runs once over all tenants together (``client`` leads each table) and
replaces ``aggregate_by_<name>``. Replacing a table is an overwrite of the whole table,
so running the job twice gives the same tables; an empty result still replaces its
table with an empty one of the right columns. Tables are written from a small thread
pool: each write is its own Spark job, and running a few at once keeps the cluster
busy while one job's last tasks finish.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from civitas.operators.tables import fresh_database, write_table
from civitas.plans import reports, tenants

Metric = Callable[[SparkSession, str], DataFrame]

# The published metrics: table suffix -> job over a folder of tables.
METRICS: dict[str, Metric] = {
    "all_users": tenants.run_all_users,
    "users": tenants.run_users,
    "users_growth": tenants.run_users_growth,
    "participations": tenants.run_participations,
    "participation_date": tenants.run_participation_date,
    "participating_users": tenants.run_participating_users,
    "authoring_users": tenants.run_authoring_users,
    "proposal_authoring_users": tenants.run_proposal_authoring_users,
    "comment_authoring_users": tenants.run_comment_authoring_users,
    "processes": tenants.run_processes,
    "components": tenants.run_components,
    "participatory_spaces": tenants.run_participatory_spaces,
    "form_answerers_status": tenants.run_form_answerers_status,
    "referrers": reports.run_referrers,
    "initiatives": tenants.run_initiatives,
    "country_of_visit": reports.run_country_of_visit,
}


def publish_aggregates(
    spark: SparkSession, folder: str, database: str, metrics: dict[str, Metric] | None = None, parallelism: int = 4
) -> DataFrame:
    """Replace ``<database>.aggregate_by_<name>`` for every metric; return name, table and rows."""
    metrics = metrics or METRICS

    def publish(name: str) -> tuple[str, str, int]:
        table = f"{database}.aggregate_by_{name}"
        write_table(metrics[name](spark, folder), table, mode="replace")
        return name, f"aggregate_by_{name}", spark.table(table).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        report = list(pool.map(publish, list(metrics)))
    return spark.createDataFrame(report, "name string, table_name string, row_count bigint")


def run_cross_tenant_publish(spark: SparkSession, folder: str) -> DataFrame:
    database = fresh_database(spark, "cross_tenant_publish")
    return publish_aggregates(spark, folder, database)


def run_write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user list with declared column types in each mode; return the final table.

    ``fail`` creates the table, ``append`` adds a second copy of the rows, ``replace``
    leaves exactly one copy again; writing in ``fail`` mode once more must be refused.
    """
    from pyspark.errors import AnalysisException

    database = fresh_database(spark, "write_table")
    table = f"{database}.users"
    declared = {"sign_in_count": "int", "decidim_user_id": "bigint"}
    rows = tenants.run_users(spark, folder)
    write_table(rows, table, mode="fail", column_types=declared)
    write_table(rows, table, mode="append", column_types=declared)
    write_table(rows, table, mode="replace", column_types=declared)
    try:
        write_table(rows, table, mode="fail", column_types=declared)
    except AnalysisException:
        return spark.table(table)
    raise RuntimeError(f"fail mode overwrote existing table {table}")
