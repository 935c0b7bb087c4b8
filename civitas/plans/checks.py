"""Key checks over the platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitas.operators.constraints import Relation, foreign_key_violations, publish_checked
from civitas.operators.tables import fresh_database
from civitas.sources.tables import read_table

# References between the platform tables, all within a tenant.
PLATFORM_RELATIONS = [
    Relation("participations", "user_id", "members"),
    Relation("participations", "decidim_component_id", "components"),
    Relation("proposals", "first_author_id", "members"),
    Relation("form_answers", "decidim_user_id", "members"),
    Relation("form_answers", "decidim_component_id", "components"),
]


def run_check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the participations key (client, participation_id).

    The table is published to a fresh database only if the key holds.
    """
    participations = read_table(spark, folder, "participations")
    database = fresh_database(spark, "check_primary_key")
    violations = publish_checked(participations, f"{database}.participations", "participation_id", scope=["client"])
    return violations.select("client", "participation_id", "kind", "rows")


def run_check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    names = {r.table for r in PLATFORM_RELATIONS} | {r.target for r in PLATFORM_RELATIONS}
    tables = {name: read_table(spark, folder, name) for name in names}
    return foreign_key_violations(tables, PLATFORM_RELATIONS, scope=["client"])
