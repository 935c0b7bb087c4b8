import pytest

from civitas.plans import forms as Q
from civitas.plans import forms_sql as S
from oracle import assert_matches_sql, duck

CASES = [
    (Q.run_select_answers, S.SELECT_ANSWERS_SQL),
    (Q.run_concat_answers, S.CONCAT_ANSWERS_SQL),
    (Q.run_questionnaire_filter_cells, S.QUESTIONNAIRE_FILTER_CELLS_SQL),
]

ANSWERS = (
    "client string, answer_id long, session_token string, decidim_user_id long, decidim_questionnaire_id long, "
    "questionnaire_title string, decidim_component_id long, question_type string, question_title string, "
    "position long, answer string"
)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def _answers(spark, rows):
    full = [("t", i, s, None, 7, "Q", 1, "single_option", title, pos, ans) for i, (s, title, pos, ans) in enumerate(rows)]
    return spark.createDataFrame(full, ANSWERS)


def test_pivot_labels_and_concatenation(spark):
    long_title = "Qu'avez-vous contre les caractères spéciaux ?"
    answers = _answers(
        spark,
        [
            ("s1", long_title, 1, "Oui"),
            ("s1", long_title, 1, "Salarié"),
            ("s1", "Pourquoi ?", 2, "NaN"),
            ("s2", "Pourquoi ?", 3, "Parce que"),
            ("s2", "Pourquoi ?", 2, None),
        ],
    )
    listed = Q.listed_table(spark, {"t": [7]})
    cells = Q.filter_cells(Q.concat_answers(Q.select_answers(answers, listed)))
    wide = Q.pivot_answers(cells, "t", 7)
    assert wide.columns == ["session_token", "1._qu_avez-vous_contre_les_caractères_sp", "2._pourquoi_?", "3._pourquoi_?"]
    rows = {r.session_token: tuple(r)[1:] for r in wide.collect()}
    assert rows == {"s1": ("Oui Salarié", "NaN", None), "s2": (None, None, "Parce que")}


def test_missing_listed_questionnaire_fails(spark):
    answers = _answers(spark, [("s1", "Q", 1, "a")])
    listed = Q.listed_table(spark, {"t": [7, 8], "u": [9]})
    with pytest.raises(Q.MissingQuestionnaireError, match="t/8"):
        Q.check_listed(Q.select_answers(answers, listed), listed)


def test_refresh_writes_one_table_per_questionnaire(spark, sf001):
    report = Q.run_questionnaire_filters_refresh(spark, sf001).collect()
    assert sorted(r.decidim_questionnaire_id for r in report) == [100, 101, 102]
    con = duck(sf001)
    for r in report:
        sessions = con.execute(
            "SELECT count(DISTINCT session_token) FROM form_answers WHERE client = 'valbrune' "
            f"AND question_type = 'single_option' AND decidim_questionnaire_id = {r.decidim_questionnaire_id}"
        ).fetchone()[0]
        assert r.rows == sessions
        assert spark.table(r.table_name).columns[0] == "session_token"


def test_every_listed_questionnaire_is_pivoted(spark, sf001):
    wide = Q.run_pivot_answers(spark, sf001)
    sessions = Q.run_concat_answers(spark, sf001).select("client", "decidim_questionnaire_id", "session_token").distinct()
    assert {r[0] for r in wide.select("decidim_questionnaire_id").distinct().collect()} == set(Q.DEFAULT_LISTED["valbrune"])
    assert wide.count() == sessions.count()
