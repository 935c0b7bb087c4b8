import json

import pytest

from civitas.operators.evolving import append_evolving, widen
from civitas.operators.tables import fresh_database
from civitas.plans import report_loads as L
from civitas.plans import report_loads_sql as S
from oracle import assert_matches_sql, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(L.run_nightly_report_ingest(spark, folder), folder, S.NIGHTLY_REPORT_INGEST_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_load_matches_column_log(spark, request, which):
    from civitas.plans import reports_sql

    folder = request.getfixturevalue(which)
    assert_matches_sql(L.run_append_evolving(spark, folder), folder, reports_sql.APPEND_EVOLVING_SQL)


def test_history_tables_add_columns_and_widen(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/report_payloads.parquet")
    database = fresh_database(spark, "history_test")
    L.evolve_history(spark, payloads, database)
    table = spark.table(f"{database}.users_country")
    types = dict(table.dtypes)
    assert types["bounce_rate"] == "string" and types["nb_users"] == "bigint"
    first_nb_users = table.where("nb_users IS NOT NULL").agg({"date": "min"}).first()[0]
    assert table.where(f"date < DATE'{first_nb_users}'").count() > 0


def test_tables_hold_the_loaded_day(spark, sf001):
    import datetime as dt

    payloads = spark.read.parquet(f"{sf001}/report_payloads.parquet")
    database = fresh_database(spark, "ingest_test")
    status = {(r.client, r.report): r for r in L.ingest_day(spark, payloads, database, dt.date(2025, 6, 20)).collect()}
    loaded = [k for k, r in status.items() if r.status == "loaded"]
    assert loaded
    for report in {r for _, r in loaded}:
        table = spark.table(f"{database}.{report}")
        assert {"client", "date"} <= set(table.columns)
        assert all(c == c.lower() for c in table.columns)
        per_client = {r.client: r["count"] for r in table.groupBy("client").count().collect()}
        for (client, rep), r in status.items():
            if rep == report and r.status == "loaded":
                assert per_client[client] == r.rows_loaded
    campaigns = [r for _, r in loaded if r.startswith("campaign")]
    if campaigns:
        assert "campaign_name" in spark.table(f"{database}.{campaigns[0]}").columns
    errors = duck(sf001).execute(
        "SELECT count(*) FROM report_payloads WHERE day = DATE '2025-06-20' AND payload LIKE '%\"error\"%'"
    ).fetchone()[0]
    assert spark.table(f"{database}.report_quarantine").count() <= errors


def test_a_made_up_day_lands_in_tables_and_quarantine(spark):
    import datetime as dt

    day = dt.date(2025, 6, 20)
    payloads = spark.createDataFrame(
        [
            ("t", "visits", day, dt.datetime(2025, 6, 21, 1), '{"nb": 1.50, "deep": {"rate": "3%"}}'),
            ("t", "pages", day, dt.datetime(2025, 6, 21, 1), '[{"label": "old"}]'),
            ("t", "pages", day, dt.datetime(2025, 6, 21, 2), '[{"label": "a", "Rate": 1.50, "subtable": [{"label": "b", "rate": "4%"}]}]'),
            ("u", "pages", day, dt.datetime(2025, 6, 21, 1), '{"result": "error", "message": "no such site"}'),
        ],
        "client string, report string, day date, fetched_at timestamp, payload string",
    )
    database = fresh_database(spark, "made_up_day")
    status = {(r.client, r.report): (r.status, r.rows_loaded) for r in L.ingest_day(spark, payloads, database, day).collect()}
    assert status == {("t", "visits"): ("loaded", 1), ("t", "pages"): ("loaded", 2), ("u", "pages"): ("error", 0)}
    assert [r.message for r in spark.table(f"{database}.report_quarantine").collect()] == ["no such site"]
    visits = spark.table(f"{database}.visits").first()
    assert (visits["nb"], visits["deep.rate"], visits["date"]) == (1.5, "3%", day)
    pages = {r.label: (r.sub_type, r.rate) for r in spark.table(f"{database}.pages").collect()}
    assert pages == {"a": (None, "1.50"), "b": ("a", "4%")}


def test_threads_may_replace_partitions_at_the_same_time(spark):
    from concurrent.futures import ThreadPoolExecutor

    from civitas.operators.tables import replace_partitions, write_table

    database = fresh_database(spark, "threads_test")
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "static")
    try:
        names = [f"{database}.t{i}" for i in range(6)]
        for name in names:
            write_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string"), name, partition_by=["p"])
        with ThreadPoolExecutor(6) as pool:
            list(pool.map(lambda name: replace_partitions(spark, spark.createDataFrame([(3, "b")], "x int, p string"), name), names))
        assert spark.conf.get(setting) == "static"
    finally:
        spark.conf.set(setting, before)
    for name in names:
        assert sorted(r.x for r in spark.table(name).collect()) == [1, 3]


def test_evolution_adds_and_widens(spark):
    database = fresh_database(spark, "evolve_test")
    table = f"{database}.r"
    day1 = spark.createDataFrame([("t", "2025-01-01", 5, 1)], "client string, date string, Bounce_Rate long, n long")
    append_evolving(spark, table, day1, ["client", "date"])
    day2 = spark.createDataFrame([("t", "2025-01-02", 5.5, 2, 9)], "client string, date string, bounce_rate double, n long, nb_users long")
    append_evolving(spark, table, day2, ["client", "date"])
    day3 = spark.createDataFrame([("t", "2025-01-03", "45%", 3)], "client string, date string, bounce_rate string, n long")
    append_evolving(spark, table, day3, ["client", "date"])
    stored = spark.table(table)
    types = dict(stored.dtypes)
    assert types["bounce_rate"] == "string" and types["nb_users"] == "bigint"
    rows = {r.date: (r.bounce_rate, r.nb_users) for r in stored.collect()}
    # The first day was widened to double (5.0) before text, so it reads as "5.0".
    assert rows == {"2025-01-01": ("5.0", None), "2025-01-02": ("5.5", 9), "2025-01-03": ("45%", None)}
    again = spark.createDataFrame([("t", "2025-01-03", "46%", 3)], "client string, date string, bounce_rate string, n long")
    append_evolving(spark, table, again, ["client", "date"])
    assert spark.table(table).count() == 3
    assert widen("bigint", "double") == "double" and widen("boolean", "bigint") == "string"
