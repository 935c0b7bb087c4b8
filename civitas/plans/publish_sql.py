"""Expected-result SQL (DuckDB dialect): row counts of every published aggregate."""

from civitas.plans import tenants_sql

_METRIC_SQL = {
    "all_users": tenants_sql.ALL_USERS_SQL,
    "users": tenants_sql.USERS_SQL,
    "users_growth": tenants_sql.USERS_GROWTH_SQL,
    "participations": tenants_sql.PARTICIPATIONS_SQL,
    "participation_date": tenants_sql.PARTICIPATION_DATE_SQL,
    "participating_users": tenants_sql.PARTICIPATING_USERS_SQL,
    "authoring_users": tenants_sql.AUTHORING_USERS_SQL,
    "proposal_authoring_users": tenants_sql.PROPOSAL_AUTHORING_USERS_SQL,
    "comment_authoring_users": tenants_sql.COMMENT_AUTHORING_USERS_SQL,
    "processes": tenants_sql.PROCESSES_SQL,
    "components": tenants_sql.COMPONENTS_SQL,
    "participatory_spaces": tenants_sql.PARTICIPATORY_SPACES_SQL,
    "form_answerers_status": tenants_sql.FORM_ANSWERERS_STATUS_SQL,
    "initiatives": tenants_sql.INITIATIVES_SQL,
}

CROSS_TENANT_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, 'aggregate_by_{name}' AS table_name, "
    f"CAST((SELECT count(*) FROM ({sql}) AS q) AS BIGINT) AS row_count"
    for name, sql in _METRIC_SQL.items()
)

WRITE_TABLE_SQL = """
SELECT client, id AS decidim_user_id, email, date_of_birth, gender, created_at, CAST(sign_in_count AS INTEGER) AS sign_in_count,
       current_sign_in_at, confirmed, managed, admin, deleted_at, blocked
FROM members
"""
