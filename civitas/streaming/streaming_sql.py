"""Expected-result SQL (DuckDB dialect) for the final results of the streaming jobs."""

from civitas.plans.usage_sql import DAILY_USAGE_BACKFILL_SQL

STREAM_DAILY_USAGE_SQL = DAILY_USAGE_BACKFILL_SQL

STREAM_NEW_PROSPECTS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
       lower(regexp_replace(firstName, '^\s+|\s+$', '', 'g')) AS prenom,
       lower(regexp_replace(lastName, '^\s+|\s+$', '', 'g')) AS nom,
       min(export_day) AS first_seen
FROM identity_exports GROUP BY 1, 2, 3
"""

STREAM_VERSION_CHANGES_SQL = r"""
WITH flat AS (
  SELECT DISTINCT
         regexp_replace(coalesce(metadata.namespace, ''), '^\s+|\s+$', '', 'g') AS ns,
         regexp_replace(coalesce(metadata.name, ''), '^\s+|\s+$', '', 'g') AS nm,
         observed_at,
         regexp_replace(
           CASE WHEN coalesce(status.version, '') <> '' THEN status.version
                WHEN contains(coalesce(spec.image, ''), ':') THEN string_split(spec.image, ':')[-1]
                ELSE '' END, '^\s+|\s+$', '', 'g') AS v
  FROM platform_observations
),
one AS (
  SELECT ns, nm, observed_at, min(v) AS v FROM flat GROUP BY 1, 2, 3
),
seq AS (
  SELECT *, lag(v) OVER (PARTITION BY ns, nm ORDER BY observed_at) AS prev,
         row_number() OVER (PARTITION BY ns, nm ORDER BY observed_at) AS rn
  FROM one
)
SELECT ns AS "Namespace", nm AS "Name", coalesce(prev, '') AS "Old_Version", v AS "New_Version",
       CASE WHEN rn = 1 OR prev = '' THEN 'new' ELSE 'updated' END AS "Change_Type",
       date_trunc('minute', observed_at) AS "Changed_At"
FROM seq WHERE rn = 1 OR v <> prev
"""
