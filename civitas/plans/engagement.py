"""How tenants' members take part: monthly scorecard, retention and questionnaire results.

Months are UTC calendar months, shown as their first day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.json import KIND_ERROR, KIND_OBJECT, json_kind
from civitas.functions.text import strip_lower
from civitas.session import use_utc
from civitas.sources.tables import read_table

SCORES = ["visits", "signups", "participants", "participations", "proposals"]
QUESTION = ["client", "decidim_questionnaire_id", "position", "question_title"]


def month_of(moment: Column) -> Column:
    return F.trunc(moment, "month")


def monthly_visits(payloads: DataFrame) -> DataFrame:
    """Web visits per tenant and month, each day by its latest fetch that holds a count.

    Only the count travels to the aggregation, never the payload.
    """
    is_object = json_kind(F.col("payload")).isin(KIND_OBJECT, KIND_ERROR)
    visits = F.when(is_object, F.from_json("payload", "struct<nb_visits:bigint>")["nb_visits"])
    fetched = payloads.where(F.col("report") == "visits").select("client", "day", "fetched_at", visits.alias("nb_visits"))
    days = fetched.where("nb_visits is not null").groupBy("client", "day").agg(F.max(F.struct("fetched_at", "nb_visits")).alias("latest"))
    return days.groupBy("client", month_of(F.col("day")).alias("month")).agg(F.sum("latest.nb_visits").alias("visits"))


def monthly_scorecard(members: DataFrame, participations: DataFrame, proposals: DataFrame, payloads: DataFrame) -> DataFrame:
    """Visits, signups, participants, participations and published proposals per tenant and month.

    A month has a row if anything falls in it. Visits are null where no day was fetched, the
    other figures are 0 where nothing is counted. Each source is counted by itself first, so
    only a row a month and tenant is combined.
    """

    def per_month(rows: DataFrame, moment: str, *figures: Column) -> DataFrame:
        return rows.where(F.col(moment).isNotNull()).groupBy("client", month_of(F.col(moment)).alias("month")).agg(*figures)

    everything = F.count(F.lit(1))
    counted = (
        monthly_visits(payloads)
        .unionByName(per_month(members, "created_at", everything.alias("signups")), allowMissingColumns=True)
        .unionByName(
            per_month(
                participations, "participation_date",
                F.countDistinct("user_id").alias("participants"), F.count("participation_id").alias("participations"),
            ),
            allowMissingColumns=True,
        )
        .unionByName(per_month(proposals, "published_at", everything.alias("proposals")), allowMissingColumns=True)
    )
    total = counted.groupBy("client", "month").agg(*[F.sum(name).alias(name) for name in SCORES])
    return total.fillna(0, subset=SCORES[1:])


def member_retention(members: DataFrame, participations: DataFrame) -> DataFrame:
    """Share of each signup month's members who take part in that month and in later ones.

    Acts are reduced to one row per user and month before they meet the members.
    """
    joined = members.where("created_at is not null").select("client", F.col("id").alias("user_id"), month_of(F.col("created_at")).alias("cohort"))
    sizes = joined.groupBy("client", "cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = participations.where("user_id is not null").select("client", "user_id", month_of(F.col("participation_date")).alias("month")).distinct()
    months = F.months_between("month", "cohort").cast("int")
    later = active.join(joined, ["client", "user_id"]).where("month >= cohort").groupBy("client", "cohort", months.alias("months_since"))
    found = later.agg(F.count(F.lit(1)).alias("active_members")).join(sizes, ["client", "cohort"])
    return found.select(
        "client", "cohort", "months_since", "cohort_size", "active_members", (F.col("active_members") / F.col("cohort_size")).alias("retention")
    )


def questionnaire_results(form_answers: DataFrame) -> DataFrame:
    """How many respondents chose each option of each question, and their share.

    Options are compared without case and padding. Several answers of one respondent to one
    question first become a short list, from which both counts follow.
    """
    options = form_answers.where(F.col("question_type").isin("single_option", "multiple_option")).withColumn("option", strip_lower(F.col("answer")))
    chosen = options.where("option <> ''").groupBy(*QUESTION, "session_token").agg(F.collect_set("option").alias("options"))
    answered = chosen.groupBy(*QUESTION).agg(F.count(F.lit(1)).alias("answered"))
    respondents = chosen.select(*QUESTION, F.explode("options").alias("option")).groupBy(*QUESTION, "option").agg(F.count(F.lit(1)).alias("respondents"))
    found = respondents.join(answered, QUESTION)
    return found.select(*QUESTION, "option", "respondents", "answered", (F.col("respondents") / F.col("answered")).alias("share"))


# --- jobs over a folder of tables ------------------------------------------------------


def run_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return monthly_scorecard(*[read_table(spark, folder, name) for name in ("members", "participations", "proposals", "report_payloads")])


def run_member_retention(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return member_retention(read_table(spark, folder, "members"), read_table(spark, folder, "participations"))


def run_questionnaire_results(spark: SparkSession, folder: str) -> DataFrame:
    return questionnaire_results(read_table(spark, folder, "form_answers"))
