from civitas.operators.tables import fresh_database
from civitas.plans import publish as PB
from civitas.plans import publish_sql as S


def test_rerun_gives_same_tables(spark, odd):
    database = fresh_database(spark, "publish_test")
    first = {r.name: r.row_count for r in PB.publish_aggregates(spark, odd, database).collect()}
    snapshot = sorted(map(tuple, spark.table(f"{database}.aggregate_by_users_growth").collect()))
    second = {r.name: r.row_count for r in PB.publish_aggregates(spark, odd, database).collect()}
    assert first == second
    assert sorted(map(tuple, spark.table(f"{database}.aggregate_by_users_growth").collect())) == snapshot
    assert spark.table(f"{database}.aggregate_by_referrers").columns[0] == "client"
