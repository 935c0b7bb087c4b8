import datetime as dt

import pytest

from civitas.plans import engagement as E
from civitas.plans import engagement_sql as ES
from civitas.plans import operations as O
from civitas.plans import operations_sql as OS
from oracle import assert_matches_sql

CASES = [
    (E.run_monthly_scorecard, ES.MONTHLY_SCORECARD_SQL),
    (E.run_member_retention, ES.MEMBER_RETENTION_SQL),
    (E.run_questionnaire_results, ES.QUESTIONNAIRE_RESULTS_SQL),
    (O.run_platform_outages, OS.PLATFORM_OUTAGES_SQL),
    (O.run_report_backfill_plan, OS.REPORT_BACKFILL_PLAN_SQL),
    (O.run_double_logged_calls, OS.DOUBLE_LOGGED_CALLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_outages_skip_unknown_polls_and_may_last(spark):
    def poll(minute, *readiness):
        conditions = [("Ready", status) for status in readiness]
        return (dt.datetime(2025, 11, 1, 10, minute), (None, "p"), (conditions,))

    rows = [poll(0, "False"), poll(15, "Unknown"), poll(30, "True", "False"), poll(45, "True"), poll(50, "False"), poll(50, "True")]
    schema = (
        "observed_at timestamp, metadata struct<namespace: string, name: string>, "
        "status struct<conditions: array<struct<type: string, status: string>>>"
    )
    found = sorted(O.platform_outages(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r.started_at)
    assert [(r.started_at.minute, r.last_seen_at.minute, r.ended_at and r.ended_at.minute, r.polls) for r in found] == [(0, 30, 45, 2), (50, 50, None, 1)]
