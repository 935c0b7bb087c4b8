import pytest

from civitas.operators.tables import fresh_database
from civitas.plans import contacts as C
from civitas.plans import contacts_sql as S
from oracle import assert_matches_sql

CASES = [
    (C.run_format_users, S.FORMAT_USERS_SQL, None),
    (C.run_new_prospects, S.NEW_PROSPECTS_SQL, None),
    (C.run_keyed_upsert, S.KEYED_UPSERT_SQL, None),
    (C.run_prospect_sync, S.PROSPECT_SYNC_SQL, None),
    (C.run_proposals_export, S.PROPOSALS_EXPORT_SQL, ["id"]),
    (C.run_proposals_export_sync, S.PROPOSALS_EXPORT_SYNC_SQL, ["id"]),
]

EXPORTS = (
    "export_day date, username string, firstName string, lastName string, email string, emailVerified boolean, "
    "createdTimestamp long, attributes string"
)


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, order):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, ordered_by=order)


def _exports(spark, rows):
    import datetime as dt

    return spark.createDataFrame([(dt.date.fromisoformat(d), *r) for d, *r in rows], EXPORTS)


def test_new_prospects_ignore_case_and_padding(spark):
    # Made-up accounts for the test.
    exports = _exports(
        spark,
        [
            ("2025-06-23", "a", "Ana", "Roy", "ana@x.test", True, 0, None),
            ("2025-06-23", "n", "Nul", None, "nul@x.test", True, 0, None),
            ("2025-06-30", "a", " ana\t", "ROY", "Ana@X.test ", True, 0, None),
            ("2025-06-30", "n", "nul", None, "nul@x.test", True, 0, None),
            ("2025-06-30", "b", "Bea", "Lin", "bea@x.test", None, 0, None),
            ("2025-06-30", "b", "Bea", "Lin", "bea@x.test", None, 0, None),
        ],
    )
    assert sorted(tuple(r) for r in C.new_prospects(exports, "2025-06-30").collect()) == [
        ("bea@x.test", "bea", "lin"), ("bea@x.test", "bea", "lin")
    ]


def test_format_users_fields(spark):
    exports = _exports(
        spark,
        [
            ("2025-06-30", "u1", "Ana", "Roy", "a@x.test", True, 1700000000000, '{"structure": ["Mairie", "B"]}'),
            ("2025-06-30", "u2", "Bea", None, "b@x.test", None, 0, '{"structure": []}'),
            ("2025-06-30", "u3", "Cy", "Z", "c@x.test", False, 0, None),
        ],
    )
    rows = {r.pseudo: r for r in C.format_users(exports).collect()}
    assert (rows["u1"].date_de_creation, rows["u1"].structure) == ("14-11-2023", "Mairie")
    assert rows["u2"].structure is None and rows["u3"].structure is None
    assert rows["u2"].date_de_creation == "01-01-1970"


def test_sync_rerun_changes_nothing(spark, sf001):
    exports = spark.read.parquet(f"{sf001}/identity_exports.parquet")
    database = fresh_database(spark, "prospect_test")
    C.sync_prospects(spark, exports, database, C.DAY)
    first = sorted(map(tuple, spark.table(f"{database}.prospects").collect()))
    C.sync_prospects(spark, exports, database, C.DAY)
    assert sorted(map(tuple, spark.table(f"{database}.prospects").collect())) == first


def test_an_upsert_leaves_the_old_rows_readable_until_it_is_complete(spark):
    from pyspark.sql import functions as F

    from civitas.operators.upsert import upsert_table

    table = f"{fresh_database(spark, 'upsert_test')}.sheet"
    upsert_table(spark, table, spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), ["id"])
    reading = spark.table(table)
    failing = spark.createDataFrame([(2, "c")], "id long, v string").withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        upsert_table(spark, table, failing, ["id"], assume_unique=True)
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a"), (2, "b")]
    upsert_table(spark, table, spark.createDataFrame([(2, "c"), (3, "d")], "id int, v string"), ["id"])
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(map(tuple, reading.collect())) == [(1, "a"), (2, "b")]
