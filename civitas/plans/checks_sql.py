"""Expected-result SQL (DuckDB dialect) for the key checks."""

CHECK_PRIMARY_KEY_SQL = """
SELECT client, participation_id, 'null' AS kind, count(*) AS rows
FROM participations WHERE participation_id IS NULL GROUP BY 1, 2
UNION ALL
SELECT client, participation_id, 'duplicate' AS kind, count(*) AS rows
FROM participations WHERE participation_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""


def _orphans(table: str, column: str, target: str) -> str:
    return f"""
SELECT '{table}.{column}' AS relation, r.client, CAST(r.{column} AS BIGINT) AS missing_id, count(*) AS rows
FROM {table} r
WHERE r.{column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.client = r.client AND t.id = r.{column})
GROUP BY 1, 2, 3"""


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL".join(
    [
        _orphans("participations", "user_id", "members"),
        _orphans("participations", "decidim_component_id", "components"),
        _orphans("proposals", "first_author_id", "members"),
        _orphans("form_answers", "decidim_user_id", "members"),
        _orphans("form_answers", "decidim_component_id", "components"),
    ]
)
