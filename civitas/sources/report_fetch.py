"""Fetching analytics payloads on the executors.

``fetch_reports`` asks the analytics server for every request of a day's grid and says for
each of them what came back, so that a failed request neither ends the run nor goes
unnoticed. Requests that share an address are asked once. How an address is asked is a
function that the caller passes in: ``http_transport`` for the server, ``replay`` for
answers that were recorded before.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.json import KIND_ERROR, KIND_LIST, KIND_OBJECT, json_error_message, json_kind
from civitas.operators.tables import stored_once
from civitas.session import use_utc
from civitas.sources.tables import read_table

ANSWERS = "url string, status int, payload string, attempts int, fetched_at timestamp"
#: Outcomes of a request whose payload can be loaded, be it with no rows.
LOADABLE = ["rows", "empty"]
# Analytics API request options per report; they override the grid's default options.
REPORT_OPTIONS = {
    "hourly_visits": {"method": "VisitTime.getVisitInformationPerLocalTime", "flat": 1},
    "daily_visits": {"method": "VisitTime.getByDayOfWeek", "flat": 1},
    "visits": {"method": "API.get", "format_metrics": 1, "transpose": True},
    "pages": {"method": "Actions.getPageUrls", "flat": 1},
    "page_titles": {"method": "Actions.getPageTitles", "flat": 1},
    "referrers": {"method": "Referrers.getReferrerType", "format_metrics": 1},
    "user_language": {"method": "UserLanguage.getLanguage"},
    "downloads": {"method": "Actions.getDownloads", "flat": 1},
    "entry_pages": {"method": "Actions.getEntryPageUrls", "flat": 1},
    "entry_page_titles": {"method": "Actions.getEntryPageTitles", "flat": 1},
    "exit_pages": {"method": "Actions.getExitPageUrls", "flat": 1},
    "exit_page_titles": {"method": "Actions.getExitPageTitles", "flat": 1},
    "users_country": {"method": "UserCountry.getCountry", "format_metrics": 1},
    "users_city": {"method": "UserCountry.getCity", "format_metrics": 1},
    "visits_duration": {"method": "VisitorInterest.getNumberOfVisitsPerPage", "format_metrics": 1},
    "visits_number_of_page_per_visit": {"method": "VisitorInterest.getNumberOfVisitsPerPage", "format_metrics": 1},
    "visits_per_number_of_visits": {"method": "VisitorInterest.getNumberOfVisitsByVisitCount", "format_metrics": 1},
    "visits_per_returning_time": {"method": "VisitorInterest.getNumberOfVisitsByDaysSinceLast", "format_metrics": 1},
    "device_type": {"method": "DevicesDetection.getType", "format_metrics": 1},
    "campaign_names": {"method": "MarketingCampaignsReporting.getName", "flat": 1, "expanded": 1},
    "campaign_keywords": {"method": "MarketingCampaignsReporting.getKeyword", "flat": 1},
    "campaign_sources": {"method": "MarketingCampaignsReporting.getSource", "flat": 1},
    "campaign_mediums": {"method": "MarketingCampaignsReporting.getMedium", "flat": 1},
    "campaign_source_medium": {"method": "MarketingCampaignsReporting.getSourceMedium", "flat": 1, "expanded": 1},
}

#: Takes a row of requests and returns the HTTP status and the body, both None without an answer.
Transport = Callable[[dict], tuple[int | None, str | None]]


def request_url(base_url: str, request: dict) -> str:
    """The API URL of one grid row: the grid's day and options, then the report's options.

    ``base_url`` already names the tenant's site and credentials.
    """
    query = {
        "date": str(request["day"])[:10], "period": request["period"],
        "expanded": request["expanded"], "filter_limit": request["filter_limit"],
    }
    query.update(REPORT_OPTIONS[request["report"]])
    return base_url + "".join(f"&{key}={urllib.parse.quote(str(value))}" for key, value in query.items())


def with_urls(grid: DataFrame, base_urls: dict[str, str]) -> DataFrame:
    """Add each request's ``url``; tenants without a base URL are left out."""
    option_names = ["client", "report", "day", "period", "expanded", "filter_limit"]

    @F.pandas_udf("string")
    def url(requests: pd.DataFrame) -> pd.Series:
        return pd.Series([request_url(base_urls[r["client"]], r) for r in requests.to_dict("records")], dtype=object)

    return grid.where(F.col("client").isin(list(base_urls))).withColumn("url", url(F.struct(*option_names)))


def http_transport(timeout: float = 30.0) -> Transport:
    """Ask over HTTP. An answer with an error status is an answer."""

    def ask(request: dict) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(request["url"], timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as refusal:
            return refusal.code, refusal.read().decode("utf-8", "replace")

    return ask


def replay(request: dict) -> tuple[int | None, str | None]:
    """The answer recorded in the request's own ``recorded_status`` and ``recorded_body``."""
    status = request["recorded_status"]
    return None if pd.isna(status) else int(status), request["recorded_body"]


def _is_final(status: int | None, body: str | None) -> bool:
    """Whether asking again is pointless: a whole answer, or a refusal that is not temporary."""
    if status is None or status == 429 or status >= 500:
        return False
    if status >= 300:
        return True
    try:
        json.loads(body or "")
    except ValueError:
        return False
    return True


def _ask_until_final(ask: Transport, request: dict, attempts: int, wait: float) -> tuple:
    for attempt in range(1, attempts + 1):
        try:
            status, body = ask(request)
        except OSError:
            status, body = None, None
        if _is_final(status, body) or attempt == attempts:
            break
        time.sleep(wait * 2 ** (attempt - 1))
    return request["url"], status, body, attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def outcome(status: Column, payload: Column) -> Column:
    """What became of a request.

    ``unanswered``; ``refused`` (an HTTP status outside 200 to 299); ``cut_off`` (the start of
    a JSON list or object); ``error`` (the server's own error message); ``rows``; ``empty``
    (a list without entries); or ``other`` (anything else, such as a bare text).
    """
    kind = json_kind(payload)
    return (
        F.when(status.isNull(), "unanswered")
        .when(~status.between(200, 299), "refused")
        .when(kind == KIND_ERROR, "error")
        .when((kind == KIND_LIST) & (F.json_array_length(payload) == 0), "empty")
        .when(kind.isin(KIND_LIST, KIND_OBJECT), "rows")
        .when(F.ltrim(payload).rlike(r"^[\[{]"), "cut_off")
        .otherwise("other")
    )


def fetch_reports(
    requests: DataFrame, ask: Transport, tasks: int | None = None, at_once: int = 4, attempts: int = 3, wait: float = 1.0
) -> DataFrame:
    """Ask for every request and return one row for each, with its outcome.

    ``requests`` has ``client, report, day, url`` and whatever else ``ask`` reads. Every
    address is asked once, and again up to ``attempts`` times while it gives no whole
    answer, after ``wait`` seconds that double each time. At most ``tasks`` x ``at_once``
    requests are under way together, which bounds the load on the server.

    Answers are stored before they are used, so later steps never ask again. Only a task
    that is lost with its executor repeats its own requests.

    Returns ``client, report, day, url, outcome, message, status, attempts, fetched_at,
    payload``. Requests without an address come back as ``unanswered``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                answers = list(pool.map(lambda request: _ask_until_final(ask, request, attempts, wait), batch.to_dict("records")))
                frame = pd.DataFrame(answers, columns=["url", "status", "payload", "attempts", "fetched_at"])
                yield frame.astype({"status": "Int32"})

    addresses = requests.where("url is not null").dropDuplicates(["url"]).drop("client", "report", "day")
    spread = addresses.repartition(tasks, "url") if tasks else addresses.repartition("url")
    answers = stored_once(spread.mapInPandas(run, ANSWERS), "report_answers")
    state = outcome(F.col("status"), F.col("payload"))
    answers = answers.withColumn("outcome", state).withColumn("message", F.when(F.col("outcome") == "error", json_error_message(F.col("payload"))))
    return requests.select("client", "report", "day", "url").join(answers, "url", "left").select(
        "client", "report", "day", "url", F.coalesce("outcome", F.lit("unanswered")).alias("outcome"),
        "message", "status", "attempts", "fetched_at", "payload",
    )


def loadable_payloads(fetched: DataFrame) -> DataFrame:
    """Fetched payloads in the columns that the report jobs read, failed requests left out."""
    return fetched.where(F.col("outcome").isin(LOADABLE)).select("client", "report", "day", "fetched_at", "payload")


def run_fetch_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every recorded request again from its recorded answer."""
    use_utc(spark)
    recorded = read_table(spark, folder, "recorded_responses")
    requests = recorded.select("client", "report", "day", "url", F.col("status").alias("recorded_status"), F.col("body").alias("recorded_body"))
    return fetch_reports(requests, replay, wait=0.0)
