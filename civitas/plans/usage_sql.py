"""Expected-result SQL (DuckDB dialect) stating what the model-usage rollups return.

The exact p95 is written out from its definition: the smallest latency whose count of
values at or below it reaches 95% of the group's non-null latencies.
"""


def _rollup_sql(day_expr: str, where: str) -> str:
    keys = "day, host, content_type, provider, model"
    return f"""
WITH base AS (
  SELECT {day_expr} AS day, coalesce(host, '') AS host, coalesce(content_type, '') AS content_type,
         coalesce(provider, 'openai') AS provider, coalesce(model, '') AS model,
         input_tokens, output_tokens, cost, latency_ms,
         upper(CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.output') END) AS verdict
  FROM model_calls {where}
), ranked AS (
  SELECT {keys}, latency_ms,
         count(*) OVER (PARTITION BY {keys} ORDER BY latency_ms
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM base WHERE latency_ms IS NOT NULL
), p95 AS (
  SELECT {keys}, min(latency_ms) AS p95 FROM ranked WHERE 100 * at_or_below >= 95 * n GROUP BY ALL
)
SELECT b.day, b.host, b.content_type, b.provider, b.model,
       count(*) AS calls,
       CAST(coalesce(sum(b.input_tokens), 0) AS BIGINT) AS sum_input_tokens,
       CAST(coalesce(sum(b.output_tokens), 0) AS BIGINT) AS sum_output_tokens,
       CAST(coalesce(sum(b.cost), 0) AS DECIMAL(28, 6)) AS sum_cost,
       CAST(any_value(p.p95) AS INTEGER) AS p95_latency_ms,
       count(*) FILTER (WHERE b.verdict = 'SPAM') AS spam_calls,
       count(*) FILTER (WHERE b.verdict = 'NOT_SPAM') AS not_spam_calls
FROM base b LEFT JOIN p95 p USING ({keys})
GROUP BY b.day, b.host, b.content_type, b.provider, b.model
"""


DAILY_USAGE_SQL = _rollup_sql(
    "DATE '2025-03-30'",
    "WHERE ts >= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND ts < TIMESTAMPTZ '2025-03-31 00:00:00+00'",
)

DAILY_USAGE_BACKFILL_SQL = _rollup_sql("CAST(ts AT TIME ZONE 'UTC' AS DATE)", "")

MODEL_USAGE_MONTHLY_SQL = """
SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month, coalesce(host, '') AS host, coalesce(model, '') AS model,
       count(*) AS calls,
       CAST(coalesce(sum(input_tokens), 0) AS BIGINT) AS sum_input_tokens,
       CAST(coalesce(sum(output_tokens), 0) AS BIGINT) AS sum_output_tokens,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(28, 6)) AS sum_cost
FROM model_calls GROUP BY 1, 2, 3
"""

ROUTE_MONTHLY_SQL = """
SELECT CASE WHEN date_trunc('month', ts AT TIME ZONE 'UTC') < TIMESTAMP '2025-07-01'
            THEN strftime(ts AT TIME ZONE 'UTC', '%Y_%m') ELSE 'default' END AS partition,
       count(*) AS rows
FROM model_calls GROUP BY 1
"""

APPLY_RETENTION_SQL = """
WITH labelled AS (
  SELECT CASE WHEN date_trunc('month', ts AT TIME ZONE 'UTC') < TIMESTAMP '2026-01-01'
              THEN strftime(ts AT TIME ZONE 'UTC', '%Y_%m') ELSE 'default' END AS partition
  FROM model_calls
)
SELECT partition, count(*) AS rows,
       partition <> 'default' AND strptime(partition || '_01', '%Y_%m_%d') < TIMESTAMP '2025-03-01' AS dropped
FROM labelled GROUP BY 1
"""
