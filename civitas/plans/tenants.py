"""Cross-tenant participation metrics.

Every tenant's rows live in one table with a leading ``client`` column, so each
metric is one Catalyst plan over all tenants at once instead of one query per
tenant database. ``client`` is part of every join, group and window key: ids repeat
across tenants.

Scale notes. The large inputs (participations, members, proposals, form answers)
are pre-aggregated on their join keys before any join, so the shuffle carries one
row per key rather than one per event, and map-side partial aggregation absorbs a
hot tenant. Joins carry no broadcast hint: Catalyst broadcasts the fixed-size
tenant configuration (components, spaces) from its measured size, AQE re-plans from
actual shuffle sizes and splits skewed partitions, and anything larger goes through
a sort-merge join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.session import use_utc
from civitas.sources.tables import read_table

PROPOSAL_TYPE = "Decidim::Proposals::Proposal"
COMMENT_TYPE = "Decidim::Comments::Comment"

USER_COLUMNS = [
    "email", "date_of_birth", "gender", "created_at", "sign_in_count", "current_sign_in_at",
    "confirmed", "managed", "admin", "deleted_at", "blocked",
]
SPAM_COLUMNS = ["spam", "spam_reported_at", "spam_probability"]


# --- plain projections -------------------------------------------------------------


def all_users(members: DataFrame) -> DataFrame:
    """User accounts with their spam review fields; ``id`` becomes ``decidim_user_id``."""
    return members.select("client", F.col("id").alias("decidim_user_id"), *USER_COLUMNS, *SPAM_COLUMNS)


def users(members: DataFrame) -> DataFrame:
    """User accounts without the spam review fields."""
    return members.select("client", F.col("id").alias("decidim_user_id"), *USER_COLUMNS)


def processes(spaces: DataFrame) -> DataFrame:
    """Participatory processes; ``id`` becomes ``ps_id``."""
    return spaces.where(F.col("space_kind") == "participatory_process").select(
        "client", F.col("id").alias("ps_id"), "title", "subtitle", "published_at"
    )


def components(components_df: DataFrame) -> DataFrame:
    """Components with their participatory space; ``id`` becomes ``component_id``."""
    return components_df.select(
        "client", F.col("id").alias("component_id"), "manifest_name", "component_name",
        "published_at", "ps_title", "ps_subtitle", "ps_type",
    )


def with_space_title(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Rows of a component with the title of its participatory space, null if it is unknown."""
    titles = components_df.select("client", F.col("id").alias("decidim_component_id"), "ps_title")
    return rows.join(titles.dropDuplicates(["client", "decidim_component_id"]), ["client", "decidim_component_id"], "left")


def budget_projects(projects: DataFrame, components_df: DataFrame) -> DataFrame:
    """Projects put to the vote, with their budget and their space's title."""
    return with_space_title(projects, components_df).select(
        "client", "ps_title", "id", "title", "project_amount", "is_selected", "budget_id",
        F.trim("budget_title").alias("budget_title"), "categories", "project_url",
    )


def budgets(budget_rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Budgets with their total amount and their space's title."""
    return with_space_title(budget_rows, components_df).select("client", "ps_title", "id", F.trim("title").alias("title"), "total_budget")


def initiatives(spaces: DataFrame) -> DataFrame:
    """Citizen initiatives with their state."""
    return spaces.where(F.col("space_kind") == "initiative").select("client", "id", "created_at", "parsed_state")


def participatory_spaces(spaces: DataFrame) -> DataFrame:
    """Processes and assemblies, plus one placeholder row per tenant that has initiatives.

    The placeholder comes from the distinct tenants having an initiative, never from a
    row limit, so it is exactly one row per such tenant whatever the partitioning.
    """
    kind = F.col("space_kind")
    picked = spaces.where(kind.isin("participatory_process", "assembly")).select(
        "client",
        F.when(kind == "assembly", F.lit("assembly")).otherwise(F.col("type")).alias("type"),
        "id", "title", "slug", "published_at",
    )
    placeholders = (
        spaces.where(kind == "initiative").select("client").distinct().select(
            "client",
            F.lit("initiatives").alias("type"),
            F.lit(0).cast("bigint").alias("id"),
            F.lit("N/A").alias("title"),
            F.lit("N/A").alias("slug"),
            F.lit(None).cast("timestamp").alias("published_at"),
        )
    )
    return picked.unionByName(placeholders)


# --- growth --------------------------------------------------------------------------


def users_growth(members: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Running user total per signup month, and the total twelve signup months earlier.

    The lag counts signup months present in the data, not calendar months, so a month
    without signups shifts the comparison; months before ``as_of``'s month are only
    used as history. The window runs on one row per (tenant, month), a few hundred rows
    per tenant whatever the data size.
    """
    month = F.date_trunc("month", F.col("created_at"))
    monthly = (
        members.where(F.col("created_at").isNotNull())
        .groupBy("client", month.alias("created_at"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    by_month = Window.partitionBy("client").orderBy("created_at")
    running = monthly.withColumn(
        "user_count",
        F.sum("signups").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).withColumn("user_count_12_months_ago", F.lag("user_count", 12).over(by_month))
    start = F.date_trunc("month", F.lit(as_of).cast("timestamp"))
    return running.where(F.col("created_at") >= start).select(
        "client", "created_at", F.col("user_count").cast("bigint"), F.col("user_count_12_months_ago").cast("bigint")
    )


# --- participation counts ------------------------------------------------------------


def participations_summary(participations: DataFrame, components_df: DataFrame) -> DataFrame:
    """Participation count and distinct participants per type, component name and space title."""
    per_component_user = (
        participations.where(F.col("decidim_component_id").isNotNull())
        .groupBy("client", "participation_type", "decidim_component_id", "user_id")
        .agg(F.count("participation_id").alias("n"))
    )
    comps = components_df.select(
        "client", F.col("id").alias("decidim_component_id"), "component_name", "ps_title"
    )
    return (
        per_component_user.join(comps, ["client", "decidim_component_id"])
        .groupBy("client", "participation_type", "component_name", "ps_title")
        .agg(
            F.sum("n").cast("bigint").alias("participation_count"),
            F.countDistinct("user_id").alias("participating_user_count"),
        )
    )


def participation_date(participations: DataFrame) -> DataFrame:
    """Participations per tenant and UTC calendar day (rows without an id count 0)."""
    return participations.groupBy(
        "client", F.to_date("participation_date").alias("participation_date")
    ).agg(F.count("participation_id").alias("participation_count"))


def _per_known_user(acts: DataFrame, members: DataFrame, user_col: str, count_col: DataFrame) -> DataFrame:
    """Count acts per (client, user), keeping only users present in ``members``."""
    per_user = acts.where(F.col(user_col).isNotNull()).groupBy("client", user_col).agg(count_col)
    known = members.select("client", F.col("id").alias(user_col))
    return per_user.join(known, ["client", user_col], "left_semi")


def participating_users(members: DataFrame, participations: DataFrame) -> DataFrame:
    """Participations per known user."""
    acts = participations.withColumnRenamed("user_id", "decidim_user_id")
    return _per_known_user(
        acts, members, "decidim_user_id", F.count("participation_id").alias("participations_count")
    )


def authoring_users(members: DataFrame, participations: DataFrame) -> DataFrame:
    """Proposals and comments authored per known user."""
    acts = participations.where(
        F.col("participation_type").isin(PROPOSAL_TYPE, COMMENT_TYPE)
    ).withColumnRenamed("user_id", "decidim_user_id")
    return _per_known_user(
        acts, members, "decidim_user_id", F.count("participation_id").alias("participations_count")
    )


def _with_contact(per_author: DataFrame, members: DataFrame, author_col: str, count_name: str) -> DataFrame:
    contact = members.select("client", F.col("id").alias(author_col), "name", "email", "extended_data")
    return (
        per_author.join(contact, ["client", author_col])
        .select("client", author_col, "name", "email", "extended_data", count_name)
        .orderBy("client", F.desc(count_name))
    )


def proposal_authoring_users(proposals: DataFrame, members: DataFrame) -> DataFrame:
    """Proposal authors with contact details and proposal count, largest first per tenant."""
    per_author = (
        proposals.where(F.col("first_author_id").isNotNull())
        .groupBy("client", "first_author_id")
        .agg(F.count(F.lit(1)).alias("proposals_count"))
    )
    return _with_contact(per_author, members, "first_author_id", "proposals_count")


def comment_authoring_users(participations: DataFrame, members: DataFrame) -> DataFrame:
    """Comment authors with contact details and comment count, largest first per tenant."""
    per_author = (
        participations.where((F.col("participation_type") == COMMENT_TYPE) & F.col("user_id").isNotNull())
        .groupBy("client", F.col("user_id").alias("decidim_author_id"))
        .agg(F.count(F.lit(1)).alias("comments_count"))
    )
    return _with_contact(per_author, members, "decidim_author_id", "comments_count")


def form_answerers_status(form_answers: DataFrame, components_df: DataFrame) -> DataFrame:
    """Distinct respondents per questionnaire and component, split registered / anonymous.

    A respondent is a distinct (session, user) pair; null users compare equal, which
    ``distinct`` does natively.
    """
    respondents = form_answers.select(
        "client", "decidim_questionnaire_id", "questionnaire_title", "decidim_component_id",
        "session_token", "decidim_user_id",
    ).distinct()
    comps = components_df.select(
        "client", F.col("id").alias("decidim_component_id"), "component_name", "ps_title",
        F.col("published_at").alias("component_published_at"),
    )
    keyed = respondents.join(comps, ["client", "decidim_component_id"]).select(
        "client", "decidim_questionnaire_id", "questionnaire_title", "component_name", "ps_title",
        "component_published_at", "session_token", "decidim_user_id",
        F.col("decidim_user_id").isNotNull().alias("registered_answerer"),
    ).distinct()
    return (
        keyed.groupBy(
            "client", "decidim_questionnaire_id", "registered_answerer", "questionnaire_title",
            "component_name", "ps_title", "component_published_at",
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "client", "decidim_questionnaire_id", "registered_answerer", "count", "questionnaire_title",
            "component_name", "ps_title", "component_published_at",
        )
        .orderBy("client", "decidim_questionnaire_id")
    )


def approx_distinct_participants(participations: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct participants per tenant and component, with exact row counts.

    HyperLogLog++ sketches merge map-side, so a hot tenant or component costs a fixed
    sketch, never a set of its users; ``relative_error`` is the sketch's standard error.
    """
    return participations.groupBy("client", "decidim_component_id").agg(
        F.approx_count_distinct("user_id", relative_error).alias("approx_users"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_active_participants(participations: DataFrame, window_days: int = 7) -> DataFrame:
    """Distinct participating users per tenant and UTC day, and over the trailing window.

    One row per (tenant, day) with at least one participation. ``active_users`` counts
    distinct known users that day, ``active_users_7d`` over the ``window_days`` days
    ending that day. The rolling count is exact: each (tenant, user, day) is expanded to
    the days whose window it falls in and counted distinct there, so no window ever
    gathers its users in one place.
    """
    day = F.to_date("participation_date")
    days = participations.select("client", day.alias("day")).distinct()
    user_days = participations.where(F.col("user_id").isNotNull()).select("client", "user_id", day.alias("day")).distinct()
    daily = user_days.groupBy("client", "day").agg(F.count(F.lit(1)).alias("active_users"))
    spread = user_days.select(
        "client", "user_id",
        F.explode(F.sequence(F.col("day"), F.date_add("day", window_days - 1))).alias("day"),
    ).distinct()
    rolling = spread.groupBy("client", "day").agg(F.count(F.lit(1)).alias(f"active_users_{window_days}d"))
    return (
        days.join(daily, ["client", "day"], "left").join(rolling, ["client", "day"], "left")
        .select(
            "client", "day",
            F.coalesce("active_users", F.lit(0)).alias("active_users"),
            F.coalesce(f"active_users_{window_days}d", F.lit(0)).alias(f"active_users_{window_days}d"),
        )
    )


# --- jobs over a folder of tables ------------------------------------------------------


def run_all_users(spark: SparkSession, folder: str) -> DataFrame:
    return all_users(read_table(spark, folder, "members"))


def run_users(spark: SparkSession, folder: str) -> DataFrame:
    return users(read_table(spark, folder, "members"))


def run_users_growth(spark: SparkSession, folder: str, as_of: str = "2025-06-15 00:00:00") -> DataFrame:
    use_utc(spark)
    return users_growth(read_table(spark, folder, "members"), as_of)


def run_processes(spark: SparkSession, folder: str) -> DataFrame:
    return processes(read_table(spark, folder, "spaces"))


def run_components(spark: SparkSession, folder: str) -> DataFrame:
    return components(read_table(spark, folder, "components"))


def run_budget_projects(spark: SparkSession, folder: str) -> DataFrame:
    return budget_projects(read_table(spark, folder, "budgets_projects"), read_table(spark, folder, "components"))


def run_budgets(spark: SparkSession, folder: str) -> DataFrame:
    return budgets(read_table(spark, folder, "budgets"), read_table(spark, folder, "components"))


def run_initiatives(spark: SparkSession, folder: str) -> DataFrame:
    return initiatives(read_table(spark, folder, "spaces"))


def run_participatory_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return participatory_spaces(read_table(spark, folder, "spaces"))


def run_participations(spark: SparkSession, folder: str) -> DataFrame:
    return participations_summary(read_table(spark, folder, "participations"), read_table(spark, folder, "components"))


def run_participation_date(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return participation_date(read_table(spark, folder, "participations"))


def run_participating_users(spark: SparkSession, folder: str) -> DataFrame:
    return participating_users(read_table(spark, folder, "members"), read_table(spark, folder, "participations"))


def run_authoring_users(spark: SparkSession, folder: str) -> DataFrame:
    return authoring_users(read_table(spark, folder, "members"), read_table(spark, folder, "participations"))


def run_proposal_authoring_users(spark: SparkSession, folder: str) -> DataFrame:
    return proposal_authoring_users(read_table(spark, folder, "proposals"), read_table(spark, folder, "members"))


def run_comment_authoring_users(spark: SparkSession, folder: str) -> DataFrame:
    return comment_authoring_users(read_table(spark, folder, "participations"), read_table(spark, folder, "members"))


def run_form_answerers_status(spark: SparkSession, folder: str) -> DataFrame:
    return form_answerers_status(read_table(spark, folder, "form_answers"), read_table(spark, folder, "components"))


def run_approx_distinct_participants(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_participants(read_table(spark, folder, "participations"))


def run_daily_active_participants(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return daily_active_participants(read_table(spark, folder, "participations"))
