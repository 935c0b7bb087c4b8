import math

import pytest
from pyspark.sql import functions as F

from civitas.operators.tables import fresh_database
from civitas.plans import usage as U
from civitas.plans import usage_sql as S
from oracle import assert_matches_sql

CASES = [
    (U.run_daily_usage, S.DAILY_USAGE_SQL),
    (U.run_daily_usage_backfill, S.DAILY_USAGE_BACKFILL_SQL),
    (U.run_daily_usage_maintenance, S.DAILY_USAGE_SQL),
    (U.run_model_usage_monthly, S.MODEL_USAGE_MONTHLY_SQL),
    (U.run_route_monthly, S.ROUTE_MONTHLY_SQL),
    (U.run_apply_retention, S.APPLY_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


CALLS_SCHEMA = (
    "ts timestamp, host string, content_type string, provider string, model string, input_tokens long, "
    "output_tokens long, cost decimal(18,6), latency_ms int, metadata string"
)


def _calls(spark, rows):
    return spark.createDataFrame(rows, CALLS_SCHEMA)


def test_null_and_empty_keys_share_a_row(spark):
    import datetime as dt

    t = dt.datetime(2025, 3, 30, 0, 0, 0)
    calls = _calls(
        spark,
        [
            (t, None, "", None, "m", 1, None, None, 10, '{"output": "spam"}'),
            (t, "", None, "openai", "m", 2, None, None, None, '{"output": " SPAM"}'),
            (t + dt.timedelta(days=1), "", None, "openai", "m", 2, None, None, None, "{}"),
        ],
    )
    rows = U.daily_usage(calls, "2025-03-30").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.host, r.content_type, r.provider, r.calls) == ("", "", "openai", 2)
    assert (r.sum_input_tokens, r.sum_output_tokens, float(r.sum_cost)) == (3, 0, 0.0)
    assert (r.p95_latency_ms, r.spam_calls, r.not_spam_calls) == (10, 1, 0)


def test_p95_is_discrete_nearest_rank(spark):
    import datetime as dt

    t = dt.datetime(2025, 3, 30, 12)
    for n in [1, 2, 19, 20, 21, 40, 101]:
        values = list(range(n, 0, -1))
        calls = _calls(spark, [(t, "h", "c", "p", "m", None, None, None, v, None) for v in values])
        got = U.daily_usage(calls, "2025-03-30").collect()[0].p95_latency_ms
        assert got == sorted(values)[math.ceil(0.95 * n) - 1]


def test_upsert_is_idempotent_and_keeps_other_days(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/model_calls.parquet")
    database = fresh_database(spark, "usage_test")
    table = f"{database}.daily_usage"
    U.upsert_daily_usage(spark, table, U.daily_usage(calls, "2025-03-29"))
    U.upsert_daily_usage(spark, table, U.daily_usage(calls, "2025-03-30"))
    first = sorted(map(tuple, spark.table(table).select(*U.USAGE_COLUMNS).collect()))
    U.upsert_daily_usage(spark, table, U.daily_usage(calls, "2025-03-30"))
    again = sorted(map(tuple, spark.table(table).select(*U.USAGE_COLUMNS).collect()))
    assert first == again
    assert {r.day.isoformat() for r in spark.table(table).select("day").distinct().collect()} == {
        "2025-03-29", "2025-03-30"
    }


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_p95_rank_within_one_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    calls = spark.read.parquet(f"{folder}/model_calls.parquet")
    approx = U.approx_latency_p95(calls)
    exact = (
        calls.select(F.to_date("ts").alias("day"), F.coalesce("host", F.lit("")).alias("host"), "latency_ms")
        .groupBy("day", "host")
        .agg(F.sort_array(F.collect_list("latency_ms")).alias("values"))
    )
    for r in approx.join(exact, ["day", "host"]).collect():
        values = r["values"]
        assert r.n == len(values)
        if r.n == 0:
            assert r.approx_p95_latency_ms is None
            continue
        target = math.ceil(0.95 * r.n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.approx_p95_latency_ms]
        tolerance = max(1, 0.01 * r.n)
        assert ranks and min(abs(k - target) for k in ranks) <= tolerance


def test_later_runs_move_only_default_rows(spark):
    import datetime as dt

    from civitas.operators import partitions as PT

    rows = [
        (dt.datetime(2025, 1, 10), "h", "c", "p", "m", 1, 1, None, 5, None),
        (dt.datetime(2025, 5, 2), "h", "c", "p", "m", 1, 1, None, 6, None),
        (dt.datetime(2025, 9, 2), "h", "c", "p", "m", 1, 1, None, 7, None),
    ]
    calls = _calls(spark, rows)
    database = fresh_database(spark, "route_test")
    table = f"{database}.model_calls"
    PT.store_by_month(spark, calls, table, "2025-01-31")
    before = {r.partition: r.rows for r in PT.partition_sizes(spark, table).collect()}
    assert before == {"2025_01": 1, "default": 2}
    assert PT.route_default(spark, table, "2025-05-31") == 1
    after = {r.partition: r.rows for r in PT.partition_sizes(spark, table).collect()}
    assert after == {"2025_01": 1, "2025_05": 1, "default": 1}
    assert PT.route_default(spark, table, "2025-05-31") == 0
    assert spark.table(table).count() == 3
    assert PT.route_default(spark, table, "2025-09-30") == 1
    final = {r.partition: r.rows for r in PT.partition_sizes(spark, table).collect()}
    assert final == {"2025_01": 1, "2025_05": 1, "2025_09": 1}


def test_second_day_takes_in_new_and_late_calls(spark):
    import datetime as dt

    def call(day, hour, host):
        return (dt.datetime(2025, 3, day, hour), host, "chat", "p", "m", 1, 1, None, 5, None)

    database = fresh_database(spark, "two_days")
    first = [call(29, 8, "a"), call(29, 9, "a"), call(30, 10, "a"), call(30, 10, "a")]
    later = [call(29, 23, "late"), call(30, 10, "a"), call(31, 7, "b")]
    for run_date, rows in (("2025-03-31", first), ("2025-04-01", first + later)):
        log = _calls(spark, rows)
        day = dt.date.fromisoformat(run_date) - dt.timedelta(days=1)
        got = U.maintain_usage(spark, log, database, run_date)
        assert sorted(map(str, got.collect())) == sorted(map(str, U.daily_usage(log, day).select(*U.USAGE_COLUMNS).collect()))
        assert got.count() == 1
    assert spark.table(f"{database}.model_calls").count() == len(first + later)
