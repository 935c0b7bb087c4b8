import pytest

from civitas.plans import tenants as T
from civitas.plans import tenants_sql as S
from oracle import assert_matches_sql

CASES = [
    (T.run_all_users, S.ALL_USERS_SQL, None),
    (T.run_users, S.USERS_SQL, None),
    (T.run_users_growth, S.USERS_GROWTH_SQL, None),
    (T.run_processes, S.PROCESSES_SQL, None),
    (T.run_components, S.COMPONENTS_SQL, None),
    (T.run_initiatives, S.INITIATIVES_SQL, None),
    (T.run_participatory_spaces, S.PARTICIPATORY_SPACES_SQL, None),
    (T.run_participations, S.PARTICIPATIONS_SQL, None),
    (T.run_participation_date, S.PARTICIPATION_DATE_SQL, None),
    (T.run_participating_users, S.PARTICIPATING_USERS_SQL, None),
    (T.run_authoring_users, S.AUTHORING_USERS_SQL, None),
    (T.run_proposal_authoring_users, S.PROPOSAL_AUTHORING_USERS_SQL, ["client", "proposals_count"]),
    (T.run_comment_authoring_users, S.COMMENT_AUTHORING_USERS_SQL, ["client", "comments_count"]),
    (T.run_form_answerers_status, S.FORM_ANSWERERS_STATUS_SQL, ["client", "decidim_questionnaire_id"]),
    (T.run_daily_active_participants, S.DAILY_ACTIVE_PARTICIPANTS_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, order):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, ordered_by=order)


def test_users_growth_lag_counts_signup_months(spark):
    rows = [("t", i, f"2024-{m:02d}-03 10:00:00") for i, m in enumerate([1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12], 1)]
    rows += [("t", 20 + i, f"2025-{m:02d}-01 00:00:00") for i, m in enumerate([1, 2, 6, 6], 1)]
    rows += [("u", 1, None), ("u", 2, "2025-07-01 00:00:00")]
    members = spark.createDataFrame(rows, "client string, id long, created_at string").withColumn(
        "created_at", T.F.col("created_at").cast("timestamp")
    )
    got = {
        (r.client, r.created_at.strftime("%Y-%m")): (r.user_count, r.user_count_12_months_ago)
        for r in T.users_growth(members, "2025-06-15 00:00:00").collect()
    }
    # Tenant t has no April 2024 signups, so twelve signup months before June 2025 is February 2024.
    assert got == {("t", "2025-06"): (15, 2), ("u", "2025-07"): (1, None)}


def test_participatory_spaces_one_placeholder_per_tenant(spark):
    spaces = spark.createDataFrame(
        [
            ("a", 1, "initiative", None, "i1", None, "s", None, None, "open"),
            ("a", 2, "initiative", None, "i2", None, "s", None, None, "closed"),
            ("a", 3, "assembly", None, "as", None, "s", None, None, None),
            ("b", 1, "participatory_process", "x", "p", None, "s", None, None, None),
        ],
        "client string, id long, space_kind string, type string, title string, subtitle string, slug string, "
        "published_at timestamp, created_at timestamp, parsed_state string",
    )
    got = sorted((r.client, r.type, r.id) for r in T.participatory_spaces(spaces).collect())
    assert got == [("a", "assembly", 3), ("a", "initiatives", 0), ("b", "x", 1)]


def test_budgets_and_projects_take_the_title_of_their_space(spark):
    # Made-up budgets: one padded, one of an unknown component, one without a component.
    components = spark.createDataFrame(
        [("t", 1, "Parks"), ("u", 1, "Roads")], "client string, id long, ps_title string"
    )
    budgets = spark.createDataFrame(
        [("t", 5, " Trees ", 1, 900), ("u", 5, "Lamps", 1, None), ("t", 6, "Lost", 99, 10), ("t", 7, "Free", None, 20)],
        "client string, id long, title string, decidim_component_id long, total_budget long",
    )
    assert sorted(map(tuple, T.budgets(budgets, components).collect()), key=str) == [
        ("t", "Parks", 5, "Trees", 900), ("t", None, 6, "Lost", 10), ("t", None, 7, "Free", 20), ("u", "Roads", 5, "Lamps", None),
    ]
    projects = spark.createDataFrame(
        [("t", 1, "Oak", 300, True, 5, " Trees ", "green, shade", "http://x.example.test/1", 1), ("u", 1, "LED", None, None, None, "Lamps", None, "http://x.example.test/2", 1)],
        "client string, id long, title string, project_amount long, is_selected boolean, budget_id long, budget_title string, "
        "categories string, project_url string, decidim_component_id long",
    )
    assert sorted(map(tuple, T.budget_projects(projects, components).collect()), key=str) == [
        ("t", "Parks", 1, "Oak", 300, True, 5, "Trees", "green, shade", "http://x.example.test/1"),
        ("u", "Roads", 1, "LED", None, None, None, "Lamps", None, "http://x.example.test/2"),
    ]
