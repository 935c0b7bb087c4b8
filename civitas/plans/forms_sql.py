"""Expected-result SQL (DuckDB dialect) for the questionnaire jobs, for valbrune's listed questionnaires."""

_SELECTED = """
selected AS (
  SELECT client, answer_id, session_token, decidim_questionnaire_id, question_type, question_title, position, answer
  FROM form_answers
  WHERE question_type = 'single_option' AND client = 'valbrune' AND decidim_questionnaire_id IN (100, 101, 102)
)"""

_CONCAT = _SELECTED + """,
concatenated AS (
  SELECT client, decidim_questionnaire_id, session_token, position,
         arg_min(question_title, answer_id) AS question_title,
         string_agg(answer, ' ' ORDER BY answer_id) AS answer
  FROM selected GROUP BY 1, 2, 3, 4
)"""

SELECT_ANSWERS_SQL = "WITH" + _SELECTED + "\nSELECT * FROM selected"

CONCAT_ANSWERS_SQL = "WITH" + _CONCAT + "\nSELECT * FROM concatenated"

QUESTIONNAIRE_FILTER_CELLS_SQL = "WITH" + _CONCAT + """,
labelled AS (
  SELECT client, decidim_questionnaire_id, session_token,
         left(CAST(position AS VARCHAR) || '. ' || question_title, 40) AS raw_label, answer
  FROM concatenated
)
SELECT client, decidim_questionnaire_id, session_token,
       replace(replace(lower(raw_label), ' ', '_'), '''', '_') AS label,
       arg_min(answer, raw_label) AS value
FROM labelled GROUP BY 1, 2, 3, 4
"""
