"""Expected results of the operations reviews as DuckDB SQL."""

from civitas.plans.reports import REPORTS

PLATFORM_OUTAGES_SQL = """
WITH polls AS (
  SELECT coalesce(metadata.namespace, '') AS namespace, coalesce(metadata.name, '') AS name, observed_at,
         list_filter(status.conditions, lambda c: c.type = 'Ready')[-1].status AS ready
  FROM platform_observations
), seen AS (
  SELECT namespace, name, observed_at, bool_or(ready = 'False') AS down
  FROM polls WHERE ready IN ('True', 'False') GROUP BY ALL
), placed AS (
  SELECT *, count(*) FILTER (NOT down) OVER (PARTITION BY namespace, name ORDER BY observed_at) AS run FROM seen
), outages AS (
  SELECT namespace, name, run, min(observed_at) AS started_at, max(observed_at) AS last_seen_at, count(*) AS polls
  FROM placed WHERE down GROUP BY ALL
)
SELECT o.namespace, o.name, started_at, last_seen_at, r.observed_at AS ended_at, polls
FROM outages o LEFT JOIN placed r ON r.namespace = o.namespace AND r.name = o.name AND r.run = o.run + 1 AND NOT r.down
"""

REPORT_BACKFILL_PLAN_SQL = f"""
WITH fetched AS (
  SELECT client, report, day,
         bool_or(CASE WHEN NOT json_valid(payload) THEN false
                      WHEN json_type(payload) = 'ARRAY' THEN true
                      WHEN json_type(payload) = 'OBJECT' THEN coalesce(json_extract_string(payload, '$.result'), '') <> 'error'
                      ELSE false END) AS answered
  FROM report_payloads GROUP BY ALL
), grid AS (
  SELECT client, report, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT client FROM components), unnest({REPORTS!r}) AS r(report),
       generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS s(d)
), missing AS (
  SELECT client, report, day, answered IS NOT NULL AS failed,
         day - CAST(row_number() OVER (PARTITION BY client, report ORDER BY day) AS INTEGER) AS run
  FROM grid LEFT JOIN fetched USING (client, report, day) WHERE NOT coalesce(answered, false)
)
SELECT client, report, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (failed) AS INTEGER) AS failed_days
FROM missing GROUP BY client, report, run
"""

DOUBLE_LOGGED_CALLS_SQL = """
WITH logged AS (
  SELECT ts, coalesce(host, '') AS host, coalesce(cost, 0) AS cost,
         CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.request_id') END AS request_id
  FROM model_calls
), calls AS (
  SELECT host, request_id, CAST(date_trunc('month', min(ts)) AS DATE) AS month, count(*) - 1 AS extra, sum(cost) - max(cost) AS wrong
  FROM logged WHERE request_id IS NOT NULL GROUP BY ALL
)
SELECT month, host, count(*) AS calls, CAST(sum(extra) AS BIGINT) AS extra_rows, CAST(sum(wrong) AS DECIMAL(28, 6)) AS extra_cost
FROM calls GROUP BY month, host HAVING sum(extra) > 0
"""
