"""Expected-result SQL (DuckDB dialect) for prospects and proposal exports."""

_FORMATTED = """
formatted AS (
  SELECT export_day, username AS pseudo, firstName AS prenom, lastName AS nom, email,
         emailVerified AS email_verifie, strftime(epoch_ms(createdTimestamp), '%d-%m-%Y') AS date_de_creation,
         attributes,
         CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.structure[0]') END AS structure
  FROM identity_exports
)"""

FORMAT_USERS_SQL = "WITH" + _FORMATTED + """
SELECT pseudo, prenom, nom, email, email_verifie, date_de_creation, attributes, structure
FROM formatted WHERE export_day = DATE '2025-06-30'
"""

NEW_PROSPECTS_SQL = r"""
WITH normalised AS (
  SELECT export_day,
         lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
         lower(regexp_replace(firstName, '^\s+|\s+$', '', 'g')) AS prenom,
         lower(regexp_replace(lastName, '^\s+|\s+$', '', 'g')) AS nom
  FROM identity_exports
)
SELECT t.email, t.prenom, t.nom FROM normalised t
WHERE t.export_day = DATE '2025-06-30'
  AND NOT EXISTS (
    SELECT 1 FROM normalised e
    WHERE e.export_day < DATE '2025-06-30' AND e.email IS NOT DISTINCT FROM t.email
      AND e.prenom IS NOT DISTINCT FROM t.prenom AND e.nom IS NOT DISTINCT FROM t.nom
  )
"""

PROSPECT_SYNC_SQL = NEW_PROSPECTS_SQL

KEYED_UPSERT_SQL = "WITH" + _FORMATTED + """
SELECT email, prenom, nom, pseudo, email_verifie, date_de_creation, structure
FROM formatted
QUALIFY row_number() OVER (
  PARTITION BY email, prenom, nom
  ORDER BY export_day DESC, pseudo DESC NULLS LAST, email_verifie DESC NULLS LAST,
           date_de_creation DESC NULLS LAST, structure DESC NULLS LAST
) = 1
"""

PROPOSALS_EXPORT_SQL = """
SELECT id, decidim_participatory_space_slug, title, body, url, translated_state, first_category,
       comments_count, endorsements_count,
       date_trunc('millisecond', TIMESTAMPTZ '2026-01-01 00:00:00.123456+00') AS imported_at
FROM proposals WHERE client = 'valbrune' ORDER BY id
"""

PROPOSALS_EXPORT_SYNC_SQL = PROPOSALS_EXPORT_SQL
