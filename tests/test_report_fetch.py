"""Fetching reports: outcomes, retries and shared addresses. All answers are made up for the tests."""

import datetime as dt
import json
import os
import uuid
from collections import Counter

import duckdb
import pytest
from civitas.sources import report_fetch as F

DAY = dt.date(2025, 6, 20)


def requests(spark, urls):
    rows = [("t", f"report{i}", DAY, url) for i, url in enumerate(urls)]
    return spark.createDataFrame(rows, "client string, report string, day date, url string")


def test_outcomes_and_retries(spark, scratch_dir):
    answers = {
        "rows": (200, '[{"label": "a"}]'), "object": (200, ' {"nb_visits": 1}'), "empty": (200, "[]"), "text": (200, '"no data"'),
        "error": (200, '{"result": "error", "message": "no such site"}'), "cut": (200, '[{"label": "a"'), "gone": (404, "<html>"),
        "busy": (503, "<html>"), "silent": (None, None), "no body": (200, None),
    }

    def ask(request):
        url = request["url"]
        open(f"{scratch_dir}/{url}-{uuid.uuid4().hex}", "w").close()
        earlier = sum(name.startswith(f"{url}-") for name in os.listdir(scratch_dir)) - 1
        if url == "broken line":
            raise ConnectionResetError
        if url == "second try":
            return (200, "[1]") if earlier else (502, "")
        return answers[url]

    urls = [*answers, "broken line", "second try", "rows", None]
    fetched = F.fetch_reports(requests(spark, urls), ask, attempts=2, wait=0.0)
    got = [(r.url, r.outcome) for r in fetched.collect()]
    assert Counter(got) == Counter([
        ("rows", "rows"), ("rows", "rows"), ("object", "rows"), ("empty", "empty"), ("text", "other"), ("error", "error"), ("cut", "cut_off"),
        ("gone", "refused"), ("busy", "refused"), ("silent", "unanswered"), ("no body", "other"), ("broken line", "unanswered"),
        ("second try", "rows"), (None, "unanswered"),
    ])
    assert fetched.where("outcome = 'error'").first().message == "no such site"
    asked = Counter(name.rsplit("-", 1)[0] for name in os.listdir(scratch_dir))
    again = {"cut", "busy", "silent", "no body", "broken line", "second try"}
    assert asked == {url: 1 + (url in again) for url in urls if url}
    assert F.loadable_payloads(fetched).count() == 5


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recorded_answers_come_back_for_every_request(spark, request, which):
    folder = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in F.run_fetch_reports(spark, folder).select("client", "report", "day", "url", "status", "payload").collect())
    rows = duckdb.sql(f"SELECT client, report, day, url, status, body FROM '{folder}/recorded_responses.parquet'").fetchall()
    assert got == Counter(rows)
    failed = duckdb.sql(f"SELECT count(*) FROM '{folder}/recorded_responses.parquet' WHERE status = 200 AND body IS NOT NULL AND NOT json_valid(body) OR status IS NULL OR status = 503").fetchall()[0][0]
    assert F.run_fetch_reports(spark, folder).where("outcome in ('cut_off', 'unanswered', 'refused')").count() == failed
