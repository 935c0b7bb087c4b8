"""Contacts and content exports: identity-provider prospects and proposal sheets.

Prospects come from weekly full exports of identity-provider accounts. Each export is
formatted to the sheet's French column names and upserted on the raw
(email, prenom, nom) key; an account whose *normalised* identity (stripped,
lower-cased) appears in no earlier export is a new prospect and gets one outbox
message. Proposal exports copy one tenant's proposals to a shared sheet keyed by id.

Scale notes. New prospects are one null-safe anti-join against the distinct
identities of earlier exports. Replaying every export through the sheet is computed in
one aggregation (the last export holding a key wins, exactly what successive upserts
leave) and then applied as a single upsert.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import strip_lower
from civitas.operators.tables import fresh_database, write_table
from civitas.operators.upsert import upsert_table
from civitas.session import checkpoint_root, use_utc
from civitas.sources.tables import read_table

PROSPECT_KEYS = ["email", "prenom", "nom"]
PROSPECT_VALUES = ["pseudo", "email_verifie", "date_de_creation", "structure"]
PROSPECT_COLUMNS = ["pseudo", "prenom", "nom", "email", "email_verifie", "date_de_creation", "attributes", "structure"]
PROPOSAL_COLUMNS = [
    "id", "decidim_participatory_space_slug", "title", "body", "url", "translated_state", "first_category",
    "comments_count", "endorsements_count",
]


def _day(value: dt.date | str) -> Column:
    return F.lit(str(value)[:10]).cast("date")


def format_users(exports: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Identity accounts as prospect rows: French names, ``structure``, creation date text.

    ``carry`` names input columns passed through after the prospect columns.
    """
    attributes = F.try_parse_json(F.col("attributes"))
    return exports.select(
        F.col("username").alias("pseudo"),
        F.col("firstName").alias("prenom"),
        F.col("lastName").alias("nom"),
        "email",
        F.col("emailVerified").alias("email_verifie"),
        F.date_format(F.timestamp_millis(F.col("createdTimestamp")), "dd-MM-yyyy").alias("date_de_creation"),
        "attributes",
        F.try_variant_get(attributes, "$.structure[0]", "string").alias("structure"),
        *carry,
    )


def normalised_identity(exports: DataFrame) -> list[Column]:
    return [
        strip_lower(F.col("email")).alias("email"),
        strip_lower(F.col("firstName")).alias("prenom"),
        strip_lower(F.col("lastName")).alias("nom"),
    ]


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def new_prospects(exports: DataFrame, day: dt.date | str) -> DataFrame:
    """Accounts of export ``day`` whose normalised identity is in no earlier export."""
    today = exports.where(F.col("export_day") == _day(day)).select(*normalised_identity(exports))
    earlier = exports.where(F.col("export_day") < _day(day)).select(*normalised_identity(exports)).distinct()
    return today.join(earlier, _null_safe_on(today, earlier, PROSPECT_KEYS), "left_anti")


def latest_per_key(rows: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """For each null-safe key, the values of the row with the greatest ``order``.

    Two different rows for one key in the same batch are settled by their values (the
    greatest wins), so the result never depends on scan order.
    """
    latest = F.max_by(F.struct(*columns), F.struct(F.col(order), *columns))
    return rows.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in columns])


def replay_exports(exports: DataFrame) -> DataFrame:
    """The prospects sheet after upserting every export in day order, starting empty."""
    batches = format_users(exports, carry=("export_day",))
    return latest_per_key(batches, PROSPECT_KEYS, "export_day", PROSPECT_VALUES)


def prospect_messages(prospects: DataFrame) -> DataFrame:
    """One JSON message per new prospect with its email, first name and last name."""
    return prospects.select(F.to_json(F.struct(*PROSPECT_KEYS), {"ignoreNullFields": "false"}).alias("message"))


def sync_prospects(spark: SparkSession, exports: DataFrame, database: str, day: dt.date | str) -> DataFrame:
    """Upsert export ``day`` into the prospects sheet and queue messages for new prospects.

    A prospect is new once, so a message that is already queued is not queued again.
    """
    sheet = f"{database}.prospects"
    outbox = f"{database}.prospect_outbox"
    batch = format_users(exports.where(F.col("export_day") == _day(day))).select(*PROSPECT_KEYS, *PROSPECT_VALUES)
    checkpoint_root(spark)
    fresh = new_prospects(exports, day).checkpoint(eager=True)
    upsert_table(spark, sheet, batch, PROSPECT_KEYS, PROSPECT_VALUES, tie_break=PROSPECT_VALUES)
    messages = prospect_messages(fresh)
    if spark.catalog.tableExists(outbox):
        messages = messages.join(spark.table(outbox), "message", "left_anti").checkpoint(eager=True)
    write_table(messages, outbox, mode="append")
    return fresh


def proposals_export(proposals: DataFrame, tenant: str, as_of: dt.datetime | str) -> DataFrame:
    """One tenant's proposals, nine columns plus the import time to the millisecond, by id."""
    imported_at = F.date_trunc("millisecond", F.lit(str(as_of)).cast("timestamp"))
    return (
        proposals.where(F.col("client") == tenant)
        .select(*PROPOSAL_COLUMNS, imported_at.alias("imported_at"))
        .orderBy("id")
    )


ARTICLE_COLUMNS = ["id", "name", "category", "status", "published", "url", "updated_at"]


def articles_with_category(articles: DataFrame, categories: DataFrame) -> DataFrame:
    """Help-centre articles with their category name and a ``published`` flag.

    ``articles`` carry a list of category ids; an article listed in two categories gives
    two rows with the same id, which a sync must settle (the latest ``updated_at`` and
    then the category name win). Categories are a small dimension, joined by
    equi-join on the exploded id (broadcast by Catalyst when measured small).
    """
    exploded = articles.select(
        "id", "name", "status", "url", "updated_at", F.explode_outer("category_ids").alias("category_id")
    )
    named = exploded.join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")), "category_id", "left")
    return named.select(
        "id", "name", "category", "status", (F.col("status") == "published").alias("published"), "url", "updated_at"
    )


def sync_articles(spark: SparkSession, table: str, articles: DataFrame, categories: DataFrame) -> None:
    """Upsert articles into the sheet by article id; repeated ids settled by recency."""
    rows = articles_with_category(articles, categories)
    upsert_table(spark, table, rows, ["id"], tie_break=["updated_at", "category"])


# --- jobs over a folder of tables ------------------------------------------------------

DAY = "2025-06-30"
TENANT = "valbrune"
AS_OF = "2026-01-01 00:00:00.123456"


def _exports(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "identity_exports")


def run_format_users(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    return format_users(_exports(spark, folder).where(F.col("export_day") == _day(day)))


def run_new_prospects(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    return new_prospects(_exports(spark, folder), day)


def run_keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Every export replayed into an empty prospects sheet; returns the sheet."""
    database = fresh_database(spark, "keyed_upsert")
    sheet = f"{database}.prospects"
    upsert_table(spark, sheet, replay_exports(_exports(spark, folder)), PROSPECT_KEYS, PROSPECT_VALUES, assume_unique=True)
    return spark.table(sheet).select(*PROSPECT_KEYS, *PROSPECT_VALUES)


def run_prospect_sync(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    database = fresh_database(spark, "prospect_sync")
    return sync_prospects(spark, _exports(spark, folder), database, day)


def run_proposals_export(spark: SparkSession, folder: str, tenant: str = TENANT, as_of: str = AS_OF) -> DataFrame:
    use_utc(spark)
    return proposals_export(read_table(spark, folder, "proposals"), tenant, as_of)


def run_proposals_export_sync(spark: SparkSession, folder: str, tenant: str = TENANT, as_of: str = AS_OF) -> DataFrame:
    """Upsert the tenant's proposals into a sheet keyed by id; return the rows written."""
    use_utc(spark)
    rows = proposals_export(read_table(spark, folder, "proposals"), tenant, as_of)
    database = fresh_database(spark, "proposals_export")
    upsert_table(spark, f"{database}.proposals_sheet", rows, ["id"])
    return rows
