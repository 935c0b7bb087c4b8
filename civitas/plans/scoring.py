"""Spam scoring of user accounts, learned from the reviewed ones.

Reviewed accounts (``spam`` not null) are the labels; every other account column can be
a feature. The model is a Spark ML pipeline (feature assembly, standardisation,
regularised logistic regression) trained on the executors. Labelled accounts get
out-of-fold scores: accounts are split into folds by a seeded hash of their key, and
each fold is scored by a model that never saw it. Unlabelled accounts are scored by the model trained on all labels, which is
saved for reuse. The same seed gives the same folds, models and scores.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.ranking import top_per_group
from civitas.session import new_run_folder
from civitas.sources.tables import read_table

FEATURES = [
    "spam_probability", "spam_probability_missing", "sign_in_count", "confirmed_flag", "managed_flag", "admin_flag",
    "blocked_flag", "deleted_flag", "reported_flag", "name_missing", "email_missing", "gender_missing",
    "extended_length", "extended_missing", "created_day", "never_signed_in",
]


def _flag(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def account_features(members: DataFrame) -> DataFrame:
    """Numeric features per account; missing values become explicit indicator columns."""
    return members.select(
        "client", "id", F.col("spam").cast("double").alias("label"),
        F.coalesce(F.col("spam_probability"), F.lit(-1.0)).alias("spam_probability"),
        F.col("spam_probability").isNull().cast("double").alias("spam_probability_missing"),
        F.coalesce(F.col("sign_in_count"), F.lit(0)).cast("double").alias("sign_in_count"),
        _flag(F.col("confirmed")).alias("confirmed_flag"),
        _flag(F.col("managed")).alias("managed_flag"),
        _flag(F.col("admin")).alias("admin_flag"),
        _flag(F.col("blocked")).alias("blocked_flag"),
        F.col("deleted_at").isNotNull().cast("double").alias("deleted_flag"),
        F.col("spam_reported_at").isNotNull().cast("double").alias("reported_flag"),
        F.col("name").isNull().cast("double").alias("name_missing"),
        F.col("email").isNull().cast("double").alias("email_missing"),
        (F.col("gender").isNull() | (F.col("gender") == "")).cast("double").alias("gender_missing"),
        F.coalesce(F.length("extended_data"), F.lit(0)).cast("double").alias("extended_length"),
        F.col("extended_data").isNull().cast("double").alias("extended_missing"),
        F.coalesce(F.unix_timestamp("created_at") / 86400.0, F.lit(-1.0)).alias("created_day"),
        F.col("current_sign_in_at").isNull().cast("double").alias("never_signed_in"),
    )


def spam_pipeline() -> Pipeline:
    """Assemble, standardise, then an L2-regularised logistic regression (deterministic)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def _score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("client", "id", vector_to_array("probability")[1].alias("score"))


def score_accounts(members: DataFrame, folds: int = 5, seed: int = 7) -> tuple[DataFrame, PipelineModel]:
    """Scores for every account (out-of-fold for labelled ones) and the model on all labels."""
    features = account_features(members).withColumn(
        "fold", F.pmod(F.xxhash64("client", "id", F.lit(seed)), F.lit(folds))
    )
    labelled = features.where(F.col("label").isNotNull())
    pipeline = spam_pipeline()

    def fit(k: int) -> PipelineModel:
        return pipeline.fit(labelled if k < 0 else labelled.where(F.col("fold") != k))

    # The fold models are independent Spark jobs; fitting them concurrently keeps the
    # cluster busy while each fit waits on its short optimisation steps.
    with ThreadPoolExecutor(max_workers=folds + 1) as pool:
        models = list(pool.map(fit, [*range(folds), -1]))
    held_out = [_score(models[k], labelled.where(F.col("fold") == k)) for k in range(folds)]
    full = models[-1]
    unlabelled = _score(full, features.where(F.col("label").isNull()))
    return reduce(DataFrame.unionByName, [*held_out, unlabelled]), full


def run_spam_account_scoring(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Score every account; the model trained on all labels is saved under the warehouse."""
    scores, model = score_accounts(read_table(spark, folder, "members"), seed=seed)
    model.save(f"{new_run_folder(spark, 'spam_account_scoring')}/model")
    return scores


def review_queue(scores: DataFrame, members: DataFrame, per_tenant: int = 20) -> DataFrame:
    """Per tenant, the unreviewed accounts with the highest spam score, for moderators.

    Ties are broken by account id. The top-k runs salted, so a tenant with most of the
    accounts is still ranked by many tasks.
    """
    unreviewed = members.where(F.col("spam").isNull()).select("client", "id", "email", "created_at")
    candidates = scores.join(unreviewed, ["client", "id"])
    top = top_per_group(candidates, ["client"], [F.col("score").desc(), F.col("id").asc()], per_tenant)
    return top.select("client", "rank", "id", "email", "created_at", "score")


def run_spam_review_queue(spark: SparkSession, folder: str, per_tenant: int = 20, seed: int = 7) -> DataFrame:
    members = read_table(spark, folder, "members")
    scores, _ = score_accounts(members, seed=seed)
    return review_queue(scores, members, per_tenant)
