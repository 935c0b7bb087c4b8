"""Expected-result SQL (DuckDB dialect) stating what each cross-tenant metric returns.

Tables are referenced by their plain names; calendar logic is pinned to UTC with
``AT TIME ZONE 'UTC'`` so the statements do not depend on the session zone.
"""

ALL_USERS_SQL = """
SELECT client, id AS decidim_user_id, email, date_of_birth, gender, created_at, sign_in_count,
       current_sign_in_at, confirmed, managed, admin, deleted_at, blocked, spam, spam_reported_at,
       spam_probability
FROM members
"""

USERS_SQL = """
SELECT client, id AS decidim_user_id, email, date_of_birth, gender, created_at, sign_in_count,
       current_sign_in_at, confirmed, managed, admin, deleted_at, blocked
FROM members
"""

USERS_GROWTH_SQL = """
WITH monthly AS (
  SELECT client, date_trunc('month', created_at AT TIME ZONE 'UTC') AS m, count(*) AS n
  FROM members WHERE created_at IS NOT NULL GROUP BY 1, 2
), running AS (
  SELECT client, m,
         sum(n) OVER (PARTITION BY client ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_count
  FROM monthly
), lagged AS (
  SELECT client, m, user_count,
         lag(user_count, 12) OVER (PARTITION BY client ORDER BY m) AS user_count_12_months_ago
  FROM running
)
SELECT client, m AT TIME ZONE 'UTC' AS created_at, CAST(user_count AS BIGINT) AS user_count,
       CAST(user_count_12_months_ago AS BIGINT) AS user_count_12_months_ago
FROM lagged WHERE m >= TIMESTAMP '2025-06-01 00:00:00'
"""

PROCESSES_SQL = """
SELECT client, id AS ps_id, title, subtitle, published_at
FROM spaces WHERE space_kind = 'participatory_process'
"""

COMPONENTS_SQL = """
SELECT client, id AS component_id, manifest_name, component_name, published_at, ps_title, ps_subtitle, ps_type
FROM components
"""

INITIATIVES_SQL = """
SELECT client, id, created_at, parsed_state FROM spaces WHERE space_kind = 'initiative'
"""

PARTICIPATORY_SPACES_SQL = """
SELECT client, type, id, title, slug, published_at FROM spaces WHERE space_kind = 'participatory_process'
UNION ALL
SELECT client, 'assembly', id, title, slug, published_at FROM spaces WHERE space_kind = 'assembly'
UNION ALL
SELECT DISTINCT client, 'initiatives', 0, 'N/A', 'N/A', CAST(NULL AS TIMESTAMPTZ)
FROM spaces WHERE space_kind = 'initiative'
"""

PARTICIPATIONS_SQL = """
SELECT p.client, p.participation_type, c.component_name, c.ps_title,
       count(p.participation_id) AS participation_count,
       count(DISTINCT p.user_id) AS participating_user_count
FROM participations p JOIN components c ON c.client = p.client AND c.id = p.decidim_component_id
GROUP BY 1, 2, 3, 4
"""

PARTICIPATION_DATE_SQL = """
SELECT client, CAST(participation_date AT TIME ZONE 'UTC' AS DATE) AS participation_date,
       count(participation_id) AS participation_count
FROM participations GROUP BY 1, 2
"""

PARTICIPATING_USERS_SQL = """
SELECT u.client, u.id AS decidim_user_id, count(p.participation_id) AS participations_count
FROM members u JOIN participations p ON p.client = u.client AND p.user_id = u.id
GROUP BY 1, 2
"""

AUTHORING_USERS_SQL = """
SELECT u.client, u.id AS decidim_user_id, count(p.participation_id) AS participations_count
FROM members u JOIN participations p ON p.client = u.client AND p.user_id = u.id
WHERE p.participation_type IN ('Decidim::Proposals::Proposal', 'Decidim::Comments::Comment')
GROUP BY 1, 2
"""

PROPOSAL_AUTHORING_USERS_SQL = """
SELECT p.client, p.first_author_id, u.name, u.email, u.extended_data, count(*) AS proposals_count
FROM proposals p JOIN members u ON u.client = p.client AND u.id = p.first_author_id
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 6 DESC
"""

COMMENT_AUTHORING_USERS_SQL = """
SELECT p.client, p.user_id AS decidim_author_id, u.name, u.email, u.extended_data, count(*) AS comments_count
FROM participations p JOIN members u ON u.client = p.client AND u.id = p.user_id
WHERE p.participation_type = 'Decidim::Comments::Comment'
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 6 DESC
"""

FORM_ANSWERERS_STATUS_SQL = """
WITH answers AS (
  SELECT DISTINCT f.client, f.decidim_questionnaire_id, f.questionnaire_title, c.component_name, c.ps_title,
         c.published_at AS component_published_at, f.session_token, f.decidim_user_id,
         f.decidim_user_id IS NOT NULL AS registered_answerer
  FROM form_answers f JOIN components c ON c.client = f.client AND c.id = f.decidim_component_id
)
SELECT client, decidim_questionnaire_id, registered_answerer, count(*) AS count, questionnaire_title,
       component_name, ps_title, component_published_at
FROM answers
GROUP BY client, decidim_questionnaire_id, registered_answerer, questionnaire_title, component_name,
         ps_title, component_published_at
ORDER BY client, decidim_questionnaire_id
"""

DAILY_ACTIVE_PARTICIPANTS_SQL = """
WITH user_days AS (
  SELECT DISTINCT client, CAST(participation_date AT TIME ZONE 'UTC' AS DATE) AS d, user_id
  FROM participations WHERE user_id IS NOT NULL
), days AS (
  SELECT DISTINCT client, CAST(participation_date AT TIME ZONE 'UTC' AS DATE) AS d FROM participations
)
SELECT days.client, days.d AS day,
       (SELECT count(*) FROM user_days u WHERE u.client = days.client AND u.d = days.d) AS active_users,
       (SELECT count(DISTINCT u.user_id) FROM user_days u
         WHERE u.client = days.client AND u.d BETWEEN days.d - 6 AND days.d) AS active_users_7d
FROM days
"""
