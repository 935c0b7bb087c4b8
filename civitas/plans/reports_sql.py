"""Expected-result SQL (DuckDB dialect) for the analytics report jobs."""

_CLASSIFIED = """
classified AS (
  SELECT client, report, day, fetched_at, payload,
         CASE WHEN NOT coalesce(json_valid(payload), false) THEN 'other'
              WHEN json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.result') = 'error' THEN 'error'
              WHEN json_type(payload) = 'OBJECT' THEN 'object'
              WHEN json_type(payload) = 'ARRAY' THEN 'list'
              ELSE 'other' END AS kind
  FROM report_payloads
)"""


def _latest(where: str, kinds: str = "kind = 'list' AND json_array_length(payload) > 0") -> str:
    return _CLASSIFIED + f""",
latest AS (
  SELECT client, report, day, fetched_at, payload, kind FROM classified
  WHERE ({kinds}) AND {where}
  QUALIFY row_number() OVER (PARTITION BY client, report, day ORDER BY fetched_at DESC) = 1
),
tree AS (
  WITH RECURSIVE t(client, report, day, fetched_at, kind, depth, sub_type, elem) AS (
    SELECT client, report, day, fetched_at, kind, 0, CAST(NULL AS VARCHAR),
           unnest(CASE WHEN kind = 'list' THEN json_extract(payload, '$[*]') ELSE [CAST(payload AS JSON)] END)
    FROM latest
    UNION ALL
    SELECT client, report, day, fetched_at, kind, depth + 1, json_extract_string(elem, '$.label'),
           unnest(json_extract(elem, '$.subtable[*]'))
    FROM t WHERE json_type(elem, '$.subtable') = 'ARRAY'
  )
  SELECT *,
         CASE WHEN kind = 'list' THEN json_extract_string(elem, '$.label') END AS label,
         CASE WHEN json_type(elem, '$.nb_visits') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(elem, '$.nb_visits') AS BIGINT) END AS nb_visits
  FROM t
)"""


def _metrics(elem: str) -> str:
    """The entry's keys except label, subtable and goals, as a text map."""
    value = (
        f"CASE WHEN json_type({elem}, '$.\"' || k || '\"') = 'VARCHAR' "
        f"THEN json_extract_string({elem}, '$.\"' || k || '\"') "
        f"ELSE CAST(json_extract({elem}, '$.\"' || k || '\"') AS VARCHAR) END"
    )
    keys = f"list_filter(json_keys({elem}), lambda k: k NOT IN ('label', 'subtable', 'goals'))"
    return f"map_from_entries(list_transform({keys}, lambda k: {{'k': k, 'v': {value}}}))"


CLASSIFY_REPORT_PAYLOADS_SQL = "WITH" + _CLASSIFIED + """
SELECT client, report, day, fetched_at, kind,
       CASE WHEN kind = 'error' THEN json_extract_string(payload, '$.message') END AS message,
       CASE WHEN kind = 'list' THEN CAST(json_array_length(payload) AS INTEGER) END AS entries
FROM classified
"""

FLATTEN_REPORT_TREE_SQL = "WITH" + _latest("true") + f"""
SELECT client, report, day, CAST(depth AS INTEGER) AS depth, label, sub_type, nb_visits, {_metrics('elem')} AS metrics
FROM tree
"""

REFERRERS_SQL = "WITH" + _latest("report = 'referrers'") + """
SELECT client, day AS date, sub_type, sum(nb_visits) AS nb_visits FROM tree GROUP BY 1, 2, 3
"""

COUNTRY_OF_VISIT_SQL = "WITH" + _latest("report = 'users_country'") + """
SELECT client, day AS date, json_extract_string(elem, '$.code') AS code, nb_visits FROM tree WHERE depth = 0
"""

NORMALIZE_CAMPAIGNS_SQL = "WITH" + _latest("starts_with(report, 'campaign')") + """,
named AS (
  SELECT *,
         json_extract_string(elem, '$.MarketingCampaignsReporting_CampaignSourceMedium') AS combined
  FROM tree
)
SELECT client, report, day, label,
       json_extract_string(elem, '$.MarketingCampaignsReporting_CampaignName') AS campaign_name,
       json_extract_string(elem, '$.MarketingCampaignsReporting_CombinedKeywordContent') AS campaign_content,
       CASE WHEN combined IS NOT NULL THEN string_split(combined, ' - ')[1]
            ELSE json_extract_string(elem, '$.MarketingCampaignsReporting_CampaignSource') END AS campaign_source,
       CASE WHEN combined IS NOT NULL THEN string_split(combined, ' - ')[2]
            ELSE json_extract_string(elem, '$.MarketingCampaignsReporting_CampaignMedium') END AS campaign_medium,
       nb_visits
FROM named
"""

UNION_REPORT_DAYS_SQL = "WITH" + _latest("report = 'users_country'") + """
SELECT client, day AS date,
       json_extract_string(elem, '$.label') AS label,
       json_extract_string(elem, '$.code') AS code,
       CAST(json_extract(elem, '$.nb_visits') AS BIGINT) AS nb_visits,
       CAST(json_extract(elem, '$.nb_uniq_visitors') AS BIGINT) AS nb_uniq_visitors,
       CAST(json_extract(elem, '$.nb_actions') AS BIGINT) AS nb_actions,
       CAST(json_extract(elem, '$.sum_visit_length') AS BIGINT) AS sum_visit_length,
       CAST(json_extract(elem, '$.bounce_count') AS BIGINT) AS bounce_count,
       json_extract_string(elem, '$.bounce_rate') AS bounce_rate,
       CAST(json_extract(elem, '$.nb_users') AS BIGINT) AS nb_users
FROM tree WHERE depth = 0
"""

REPLACE_DATE_RANGE_SQL = "WITH" + _latest(
    "true", "(kind = 'list' AND json_array_length(payload) > 0) OR kind = 'object'"
) + """
SELECT client, report, day, fetched_at AS loaded_at, CAST(depth AS INTEGER) AS depth, label, sub_type, nb_visits
FROM tree
"""

APPEND_EVOLVING_SQL = "WITH" + _CLASSIFIED + """,
loadable AS (
  SELECT * FROM classified WHERE (kind = 'list' AND json_array_length(payload) > 0) OR kind = 'object'
),
tree AS (
  WITH RECURSIVE t(report, day, kind, depth, sub_type, elem) AS (
    SELECT report, day, kind, 0, CAST(NULL AS VARCHAR),
           unnest(CASE WHEN kind = 'list' THEN json_extract(payload, '$[*]') ELSE [CAST(payload AS JSON)] END)
    FROM loadable
    UNION ALL
    SELECT report, day, kind, depth + 1, json_extract_string(elem, '$.label'), unnest(json_extract(elem, '$.subtable[*]'))
    FROM t WHERE json_type(elem, '$.subtable') = 'ARRAY'
  )
  SELECT * FROM t
),
fields AS (
  WITH RECURSIVE f(report, day, kind, key, val) AS (
    SELECT report, day, kind, k, json_extract(elem, '$."' || k || '"')
    FROM (SELECT *, unnest(json_keys(elem)) AS k FROM tree WHERE json_type(elem) = 'OBJECT')
    WHERE k NOT IN ('subtable', 'goals')
    UNION ALL
    SELECT report, day, kind, key || '.' || k2, json_extract(val, '$."' || k2 || '"')
    FROM (SELECT *, unnest(json_keys(val)) AS k2 FROM f WHERE kind = 'object' AND json_type(val) = 'OBJECT')
  )
  SELECT report, day, lower(key) AS key,
         CASE json_type(val) WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN NULL ELSE 'text' END AS value_kind
  FROM f WHERE NOT (kind = 'object' AND json_type(val) = 'OBJECT')
)
SELECT report, key AS column_name,
       CASE WHEN bool_and(value_kind = 'integer') THEN 'bigint'
            WHEN bool_and(value_kind IN ('integer', 'number')) THEN 'double'
            WHEN bool_and(value_kind = 'boolean') THEN 'boolean'
            ELSE 'string' END AS spark_type,
       min(day) AS first_day
FROM fields WHERE value_kind IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT report, 'date', 'date', min(day) FROM tree GROUP BY 1
UNION ALL
SELECT report, 'sub_type', 'string', min(day) FROM tree WHERE kind = 'list' AND sub_type IS NOT NULL GROUP BY 1
"""

REPORT_REQUEST_GRID_SQL = """
WITH reports(report) AS (
  SELECT unnest(['hourly_visits', 'daily_visits', 'visits', 'pages', 'page_titles', 'referrers', 'user_language',
                 'downloads', 'entry_pages', 'entry_page_titles', 'exit_pages', 'exit_page_titles', 'users_country',
                 'users_city', 'visits_duration', 'visits_number_of_page_per_visit', 'visits_per_number_of_visits',
                 'visits_per_returning_time', 'device_type', 'campaign_names', 'campaign_keywords',
                 'campaign_sources', 'campaign_mediums', 'campaign_source_medium'])
)
SELECT c.client, r.report, DATE '2025-06-20' AS day, 'day' AS period, 1 AS expanded, -1 AS filter_limit
FROM (SELECT DISTINCT client FROM components) c, reports r
"""

VISITS_BY_DAY_SQL = "WITH" + _latest("report = 'visits'", "kind = 'object'") + """
SELECT client, day AS date,
       CAST(json_extract(elem, '$.bounce_count') AS BIGINT) AS bounce_count,
       json_extract_string(elem, '$.bounce_rate') AS bounce_rate,
       CAST(json_extract(elem, '$.nb_actions') AS BIGINT) AS nb_actions,
       CAST(json_extract(elem, '$.nb_uniq_visitors') AS BIGINT) AS nb_uniq_visitors,
       CAST(json_extract(elem, '$.nb_users') AS BIGINT) AS nb_users,
       CAST(json_extract(elem, '$.nb_visits') AS BIGINT) AS nb_visits,
       json_extract_string(elem, '$.nb_visits_converted.rate') AS "nb_visits_converted.rate",
       CAST(json_extract(elem, '$.nb_visits_converted.value') AS BIGINT) AS "nb_visits_converted.value",
       CAST(json_extract(elem, '$.sum_visit_length') AS BIGINT) AS sum_visit_length
FROM tree
"""
