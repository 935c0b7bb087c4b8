import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from civitas.plans import scoring as SC


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_out_of_fold_auc_and_coverage(spark, request, which):
    folder = request.getfixturevalue(which)
    members = spark.read.parquet(f"{folder}/members.parquet")
    scores, model = SC.score_accounts(members)
    scores = scores.cache()
    assert scores.count() == members.count()
    assert scores.select("client", "id").distinct().count() == members.select("client", "id").distinct().count()
    assert scores.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    labelled = scores.join(members.where("spam IS NOT NULL").select("client", "id", "spam"), ["client", "id"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        labelled.selectExpr("score", "CAST(spam AS DOUBLE) AS label")
    )
    assert auc >= 0.85, auc
    scores.unpersist()


def test_same_seed_same_scores_and_model_reloads(spark, sf001, scratch_dir):
    members = spark.read.parquet(f"{sf001}/members.parquet")
    first, model = SC.score_accounts(members, seed=3)
    second, _ = SC.score_accounts(members, seed=3)
    a = {(r.client, r.id): r.score for r in first.collect()}
    b = {(r.client, r.id): r.score for r in second.collect()}
    assert a == b
    model.save(f"{scratch_dir}/model")
    reloaded = PipelineModel.load(f"{scratch_dir}/model")
    assert len(reloaded.stages) == 3


def test_review_queue_is_the_exact_top_per_tenant(spark, odd):
    members = spark.read.parquet(f"{odd}/members.parquet")
    scores, _ = SC.score_accounts(members)
    scores = scores.cache()
    queue = SC.review_queue(scores, members, per_tenant=5).collect()
    unreviewed = {(r.client, r.id) for r in members.where("spam IS NULL").select("client", "id").collect()}
    by_tenant = {}
    for r in scores.collect():
        if (r.client, r.id) in unreviewed:
            by_tenant.setdefault(r.client, []).append((-r.score, r.id))
    expected = {(c, rank + 1, i) for c, rows in by_tenant.items() for rank, (_, i) in enumerate(sorted(rows)[:5])}
    assert {(r.client, r.rank, r.id) for r in queue} == expected
    scores.unpersist()


def test_salted_top_k_handles_one_huge_group(spark):
    from pyspark.sql import functions as F

    from civitas.operators.ranking import top_per_group

    # Made-up skewed input: one group holds most rows, ties broken by id.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") < 4000, F.lit("hot")).otherwise(F.lit("cold")).alias("g"), "id", (F.col("id") % 97).alias("v")
    )
    got = [(r.g, r.rank, r.id) for r in top_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3, salts=16).collect()]
    rows = [(r.g, r.v, r.id) for r in df.collect()]
    expected = []
    for g in ["cold", "hot"]:
        best = sorted([(-v, i) for gg, v, i in rows if gg == g])[:3]
        expected += [(g, n + 1, i) for n, (_, i) in enumerate(best)]
    assert sorted(got) == sorted(expected)
