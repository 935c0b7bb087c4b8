import pytest
from pyspark.sql import functions as F

from civitas.operators.constraints import ConstraintViolation, primary_key_violations, require_no_violations
from civitas.plans import checks as K
from civitas.plans import checks_sql as S
from civitas.plans import tenants as T
from oracle import assert_matches_sql

CASES = [(K.run_check_primary_key, S.CHECK_PRIMARY_KEY_SQL), (K.run_check_foreign_keys, S.CHECK_FOREIGN_KEYS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_primary_key_kinds(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("a", None), ("b", 1), ("b", 2)], "client string, id long")
    got = {tuple(r) for r in primary_key_violations(df, "id", ["client"]).select("client", "id", "kind", "rows").collect()}
    assert got == {("a", None, "null", 2), ("a", 1, "duplicate", 2)}
    with pytest.raises(ConstraintViolation):
        require_no_violations(primary_key_violations(df, "id", ["client"]), "ids")
    require_no_violations(primary_key_violations(df.where("client = 'b'"), "id", ["client"]), "ids")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    participations = spark.read.parquet(f"{folder}/participations.parquet")
    exact = participations.groupBy("client", "decidim_component_id").agg(
        F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    approx = {(r.client, r.decidim_component_id): (r.approx_users, r.rows) for r in T.approx_distinct_participants(participations).collect()}
    truth = {(r.client, r.decidim_component_id): (r.exact, r.n) for r in exact.collect()}
    assert approx.keys() == truth.keys()
    for key, (est, rows) in approx.items():
        real, n = truth[key]
        assert rows == n
        assert abs(est - real) <= max(1 if real < 20 else 0, 0.05 * real)


def test_table_is_not_published_while_violations_exist(spark):
    from civitas.operators.constraints import publish_checked
    from civitas.operators.tables import fresh_database

    database = fresh_database(spark, "publish_checked_test")
    bad = spark.createDataFrame([("a", 1), ("a", 1)], "client string, id long")
    assert publish_checked(bad, f"{database}.t", "id", ["client"]).count() == 1
    assert not spark.catalog.tableExists(f"{database}.t")
    good = spark.createDataFrame([("a", 1), ("b", 1)], "client string, id long")
    assert publish_checked(good, f"{database}.t", "id", ["client"]).count() == 0
    assert spark.table(f"{database}.t").count() == 2
