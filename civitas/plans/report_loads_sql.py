"""Expected-result SQL (DuckDB dialect) for the nightly report load of 2025-06-20 (run date 2025-06-21)."""

NIGHTLY_REPORT_INGEST_SQL = """
WITH fetches AS (
  SELECT client, report, day, fetched_at, payload,
         CASE WHEN NOT coalesce(json_valid(payload), false) THEN 'other'
              WHEN json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.result') = 'error' THEN 'error'
              WHEN json_type(payload) = 'OBJECT' THEN 'object'
              WHEN json_type(payload) = 'ARRAY' THEN 'list'
              ELSE 'other' END AS kind
  FROM report_payloads WHERE day = DATE '2025-06-20'
  QUALIFY row_number() OVER (PARTITION BY client, report ORDER BY fetched_at DESC) = 1
),
status AS (
  SELECT *, CASE WHEN kind = 'error' THEN 'error'
                 WHEN kind = 'object' OR (kind = 'list' AND json_array_length(payload) > 0) THEN 'loaded'
                 ELSE 'empty' END AS status
  FROM fetches
),
tree AS (
  WITH RECURSIVE t(client, report, elem) AS (
    SELECT client, report,
           unnest(CASE WHEN kind = 'list' THEN json_extract(payload, '$[*]') ELSE [CAST(payload AS JSON)] END)
    FROM status WHERE status = 'loaded'
    UNION ALL
    SELECT client, report, unnest(json_extract(elem, '$.subtable[*]')) FROM t
    WHERE json_type(elem, '$.subtable') = 'ARRAY'
  )
  SELECT client, report, count(*) AS n FROM t GROUP BY 1, 2
)
SELECT s.client, s.report, s.day, s.status,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(t.n, 0) ELSE 0 END AS BIGINT) AS rows_loaded
FROM status s LEFT JOIN tree t ON t.client = s.client AND t.report = s.report
"""
