"""Expected results of the engagement jobs as DuckDB SQL."""

MONTHLY_SCORECARD_SQL = """
WITH fetched AS (
  SELECT client, day, fetched_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.nb_visits') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(payload, '$.nb_visits') AS BIGINT) END AS nb_visits
  FROM report_payloads WHERE report = 'visits'
), days AS (
  SELECT client, day, nb_visits FROM fetched WHERE nb_visits IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client, day ORDER BY fetched_at DESC, nb_visits DESC) = 1
), v AS (
  SELECT client, CAST(date_trunc('month', day) AS DATE) AS month, sum(nb_visits) AS visits FROM days GROUP BY ALL
), s AS (
  SELECT client, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS signups
  FROM members WHERE created_at IS NOT NULL GROUP BY ALL
), a AS (
  SELECT client, CAST(date_trunc('month', participation_date) AS DATE) AS month,
         count(DISTINCT user_id) AS participants, count(participation_id) AS participations
  FROM participations WHERE participation_date IS NOT NULL GROUP BY ALL
), p AS (
  SELECT client, CAST(date_trunc('month', published_at) AS DATE) AS month, count(*) AS proposals
  FROM proposals WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT client, month, CAST(visits AS BIGINT) AS visits, coalesce(signups, 0) AS signups,
       coalesce(participants, 0) AS participants, coalesce(participations, 0) AS participations,
       coalesce(proposals, 0) AS proposals
FROM v FULL JOIN s USING (client, month) FULL JOIN a USING (client, month) FULL JOIN p USING (client, month)
"""

MEMBER_RETENTION_SQL = """
WITH m AS (
  SELECT client, id, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM members WHERE created_at IS NOT NULL
), sizes AS (
  SELECT client, cohort, count(*) AS cohort_size FROM m GROUP BY ALL
), active AS (
  SELECT m.client, cohort, CAST(date_diff('month', cohort, CAST(participation_date AS DATE)) AS INTEGER) AS months_since,
         count(DISTINCT m.id) AS active_members
  FROM participations p JOIN m ON m.client = p.client AND m.id = p.user_id
  WHERE date_trunc('month', participation_date) >= cohort GROUP BY ALL
)
SELECT client, cohort, months_since, cohort_size, active_members, active_members / cohort_size AS retention
FROM active JOIN sizes USING (client, cohort)
"""

QUESTIONNAIRE_RESULTS_SQL = r"""
WITH chosen AS (
  SELECT client, decidim_questionnaire_id, position, question_title, session_token,
         lower(regexp_replace(answer, '^\s+|\s+$', '', 'g')) AS option
  FROM form_answers WHERE question_type IN ('single_option', 'multiple_option')
), answered AS (
  SELECT client, decidim_questionnaire_id, position, question_title, count(DISTINCT session_token) AS answered
  FROM chosen WHERE option <> '' GROUP BY ALL
)
SELECT client, decidim_questionnaire_id, position, question_title, option,
       count(DISTINCT session_token) AS respondents, any_value(answered) AS answered,
       count(DISTINCT session_token) / any_value(answered) AS share
FROM chosen JOIN answered USING (client, decidim_questionnaire_id, position, question_title)
WHERE option <> '' GROUP BY client, decidim_questionnaire_id, position, question_title, option
"""
