"""Questionnaire answers to per-questionnaire filter tables.

Long-form answers (one row per answer) become, per tenant and listed questionnaire, a
wide table with one row per session and one column per question, used as dashboard
filters. Steps:

1. ``select_answers``: single-option answers of the listed questionnaires (the list is
   configuration, broadcast as a small table and applied as a semi-join).
2. ``concat_answers``: several answers to one question in one session are joined by a
   space in arrival (``answer_id``) order; nulls are skipped.
3. ``filter_cells``: each answer gets its cleaned column label.
4. ``pivot_answers``: one questionnaire's cells pivoted to columns. Only the label list
   (the questionnaire's questions) reaches the driver, to fix the column set.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.tables import fresh_database, write_table
from civitas.session import checkpoint_root
from civitas.sources.tables import read_table

DEFAULT_LISTED = {"valbrune": [100, 101, 102]}
LABEL_LENGTH = 40
ANSWER_COLUMNS = [
    "client", "answer_id", "session_token", "decidim_questionnaire_id", "question_type", "question_title",
    "position", "answer",
]
GROUP = ["client", "decidim_questionnaire_id", "session_token", "position"]


class MissingQuestionnaireError(LookupError):
    """A listed questionnaire has no single-option answer."""


def listed_table(spark: SparkSession, listed: dict[str, list[int]]) -> DataFrame:
    rows = [(client, int(q)) for client, ids in listed.items() for q in ids]
    return spark.createDataFrame(rows, "client string, decidim_questionnaire_id bigint")


def select_answers(form_answers: DataFrame, listed: DataFrame) -> DataFrame:
    """Single-option answers whose (tenant, questionnaire) is listed; unlisted tenants give none."""
    return (
        form_answers.where(F.col("question_type") == "single_option")
        .join(F.broadcast(listed), ["client", "decidim_questionnaire_id"], "left_semi")
        .select(*ANSWER_COLUMNS)
    )


def check_listed(selected: DataFrame, listed: DataFrame) -> None:
    """Fail naming every listed (tenant, questionnaire) without a selected answer."""
    present = selected.select("client", "decidim_questionnaire_id").distinct()
    missing = listed.join(present, ["client", "decidim_questionnaire_id"], "left_anti").collect()
    if missing:
        names = ", ".join(f"{r.client}/{r.decidim_questionnaire_id}" for r in missing)
        raise MissingQuestionnaireError(f"no single-option answer for listed questionnaires: {names}")


def concat_answers(selected: DataFrame) -> DataFrame:
    """One row per session and question position with the space-joined answers."""
    return selected.groupBy(*GROUP).agg(
        F.min_by("question_title", "answer_id").alias("question_title"),
        F.expr("listagg(answer, ' ') WITHIN GROUP (ORDER BY answer_id)").alias("answer"),
    )


def raw_label(position: Column, title: Column) -> Column:
    """``<position>. <title>`` cut to its first 40 characters."""
    return F.substring(F.concat(position.cast("string"), F.lit(". "), title), 1, LABEL_LENGTH)


def clean_label(raw: Column) -> Column:
    """Lower-cased, with spaces and apostrophes turned into underscores."""
    return F.translate(F.lower(raw), " '", "__")


def filter_cells(concatenated: DataFrame) -> DataFrame:
    """One cell per (tenant, questionnaire, session, label) with the concatenated answer.

    ``raw_label`` (the label before cleaning) is kept to order the wide table's columns;
    should two questions clean to the same label, the one first in that order wins.
    """
    raw = raw_label(F.col("position"), F.col("question_title"))
    labelled = concatenated.select(
        "client", "decidim_questionnaire_id", "session_token", "position",
        raw.alias("raw_label"), clean_label(raw).alias("label"), F.col("answer").alias("value"),
    )
    first = F.struct("raw_label", "position")
    return labelled.groupBy("client", "decidim_questionnaire_id", "session_token", "label").agg(
        F.min("raw_label").alias("raw_label"), F.min_by("value", first).alias("value")
    ).select("client", "decidim_questionnaire_id", "session_token", "label", "raw_label", "value")


def column_labels(cells: DataFrame, client: str, questionnaire_id: int) -> list[str]:
    """Cleaned labels of one questionnaire, ordered by their label before cleaning."""
    return all_column_labels(
        cells.where((F.col("client") == client) & (F.col("decidim_questionnaire_id") == questionnaire_id))
    ).get((client, int(questionnaire_id)), [])


def all_column_labels(cells: DataFrame) -> dict[tuple[str, int], list[str]]:
    """Cleaned labels of every questionnaire in ``cells`` in one job (metadata only)."""
    pairs = cells.select("client", "decidim_questionnaire_id", "raw_label", "label").distinct().collect()
    labels: dict[tuple[str, int], list[str]] = {}
    for r in sorted(pairs, key=lambda r: (r.client, r.decidim_questionnaire_id, r.raw_label, r.label)):
        ordered = labels.setdefault((r.client, int(r.decidim_questionnaire_id)), [])
        if r.label not in ordered:
            ordered.append(r.label)
    return labels


def pivot_answers(
    cells: DataFrame, client: str, questionnaire_id: int, labels: list[str] | None = None
) -> DataFrame:
    """Wide filter table of one questionnaire: ``session_token`` then one column per label.

    Cells are unique per (session, label), so the pivot's ``first`` picks the one value.
    """
    if labels is None:
        labels = column_labels(cells, client, questionnaire_id)
    one = cells.where((F.col("client") == client) & (F.col("decidim_questionnaire_id") == questionnaire_id))
    return one.groupBy("session_token").pivot("label", labels).agg(F.first("value"))


def refresh_filter_tables(
    spark: SparkSession, form_answers: DataFrame, listed: dict[str, list[int]], database: str, parallelism: int = 4
) -> DataFrame:
    """Replace ``questionnaire_<id>_filters`` for every listed questionnaire.

    Returns one row per table: tenant, questionnaire, table name, rows and columns.
    """
    listed_df = listed_table(spark, listed)
    selected = select_answers(form_answers, listed_df)
    check_listed(selected, listed_df)
    checkpoint_root(spark)
    cells = filter_cells(concat_answers(selected)).checkpoint(eager=True)
    labels = all_column_labels(cells)

    def refresh(item: tuple[str, int]) -> tuple[str, int, str, int, int]:
        client, questionnaire_id = item
        table = f"{database}.{_slug(client)}_questionnaire_{int(questionnaire_id)}_filters"
        wide = pivot_answers(cells, client, questionnaire_id, labels.get((client, int(questionnaire_id)), []))
        write_table(wide, table, mode="replace")
        stored = spark.table(table)
        return client, int(questionnaire_id), table, stored.count(), len(stored.columns)

    # Each questionnaire's table is its own small job; a few run at once.
    items = [(client, int(q)) for client, ids in listed.items() for q in ids]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        report = list(pool.map(refresh, items))
    return spark.createDataFrame(
        report, "client string, decidim_questionnaire_id bigint, table_name string, rows bigint, columns int"
    )


def _slug(text: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in text.lower())


# --- jobs over a folder of tables ------------------------------------------------------


def _selected(spark: SparkSession, folder: str, listed: dict[str, list[int]]) -> DataFrame:
    listed_df = listed_table(spark, listed)
    selected = select_answers(read_table(spark, folder, "form_answers"), listed_df)
    check_listed(selected, listed_df)
    return selected


def run_select_answers(spark: SparkSession, folder: str, listed: dict[str, list[int]] | None = None) -> DataFrame:
    return _selected(spark, folder, listed or DEFAULT_LISTED)


def run_concat_answers(spark: SparkSession, folder: str, listed: dict[str, list[int]] | None = None) -> DataFrame:
    return concat_answers(_selected(spark, folder, listed or DEFAULT_LISTED)).select(
        "client", "decidim_questionnaire_id", "session_token", "position", "question_title", "answer"
    )


def run_questionnaire_filter_cells(
    spark: SparkSession, folder: str, listed: dict[str, list[int]] | None = None
) -> DataFrame:
    cells = filter_cells(concat_answers(_selected(spark, folder, listed or DEFAULT_LISTED)))
    return cells.select("client", "decidim_questionnaire_id", "session_token", "label", "value")


def run_pivot_answers(spark: SparkSession, folder: str, listed: dict[str, list[int]] | None = None) -> DataFrame:
    """Replace the filter table of every listed questionnaire and return their rows together.

    Each row has its tenant and questionnaire; columns of other questionnaires are null.
    """
    tables = run_questionnaire_filters_refresh(spark, folder, listed).collect()
    wide = [
        spark.table(t.table_name).select(
            F.lit(t.client).alias("client"), F.lit(t.decidim_questionnaire_id).cast("bigint").alias("decidim_questionnaire_id"), "*"
        )
        for t in tables
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), wide)


def run_questionnaire_filters_refresh(
    spark: SparkSession, folder: str, listed: dict[str, list[int]] | None = None
) -> DataFrame:
    database = fresh_database(spark, "questionnaire_filters")
    return refresh_filter_tables(spark, read_table(spark, folder, "form_answers"), listed or DEFAULT_LISTED, database)
