import csv
import io

import pytest
from pyspark.sql import functions as F

from civitas.operators.bridge import explode_bridge
from civitas.operators.files import list_files
from civitas.plans import accounting as A
from civitas.plans import accounting_sql as S
from oracle import assert_matches_sql

CASES = [
    (A.run_pending_invoices, S.PENDING_INVOICES_SQL),
    (A.run_invoice_lines, S.INVOICE_LINES_SQL),
    (A.run_journal_rejects, S.JOURNAL_REJECTS_SQL),
    (A.run_export_monthly_csv, S.EXPORT_MONTHLY_CSV_SQL),
    (A.run_mark_exported, S.MARK_EXPORTED_SQL),
    (A.run_explode_line_ids, S.EXPLODE_LINE_IDS_SQL),
]

INVOICE = (
    "id long, name string, move_type string, partner_id struct<id:long,label:string>, invoice_date string, "
    "invoice_date_due string, create_date string, line_ids array<long>, status_in_payment string, "
    "is_csv_generated boolean"
)
LINE = "id long, move_id long, name string, debit double, credit double, account_id struct<id:long,label:string>"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def _invoices(spark, rows):
    return spark.createDataFrame(rows, INVOICE)


def test_filter_keeps_posted_not_exported(spark):
    rows = [
        (1, "INV001", "out_invoice", (7, "Client A"), "2023-01-01", None, None, [10], "not_paid", False),
        (2, "INV002", "out_invoice", (7, "Client A"), "2023-01-01", None, None, [11], "draft", False),
        (3, "INV003", "out_invoice", (7, "Client A"), "2023-01-01", None, None, [12], "paid", True),
        (4, "INV004", "out_refund", (7, "Client A"), "2023-01-01", None, None, [13], None, None),
        (5, "BILL1", "in_invoice", (7, "Client A"), "2023-01-01", None, None, [14], None, None),
    ]
    assert sorted(r.id for r in A.pending_invoices(_invoices(spark, rows)).collect()) == [1, 4]


def test_journal_row_and_account_names(spark):
    invoices = _invoices(
        spark,
        [
            (1, "INV001", "out_invoice", (7, "Client A"), "2023-01-01", None, None, [10, 11, 12, 10], None, None),
            (2, "AV001", "out_refund", (8, "Client B"), "2023-02-30", None, None, [13], None, None),
            (3, "INV003", "out_invoice", None, "2023-03-01", None, None, [14], None, None),
        ],
    )
    lines = spark.createDataFrame(
        [
            (10, 1, "l", 100.0, 0.0, (1, "411 Client A")),
            (11, 1, "l", 0.0, 83.33, (2, "706000 Prestations (copie) (copie)")),
            (12, 1, "l", 0.0, 16.67, (3, "708")),
            (13, 2, "l", 5.0, 0.0, (2, "706000 Prestations")),
            (14, 3, "l", 5.0, 0.0, (2, "706000 Prestations")),
        ],
        LINE,
    )
    pending = A.pending_invoices(invoices)
    rows = {r["N piece"] + str(r.Code): r for r in A.journal_entries(pending, lines).collect()}
    first = rows["INV001411"]
    assert (first.Journal, first.Date, first["Libelle Compte"], first.Libelle, first.Debit, first.Credit) == (
        "VTE", "01/01/2023", "Client A", "Facture - Client A", 100.0, 0.0
    )
    assert rows["INV001706000"]["Libelle Compte"] == "Prestations"
    assert rows["INV001708"]["Libelle Compte"] == "708"
    assert rows["AV001706000"].Date is None and rows["AV001706000"].Libelle == "Avoir - Client B"
    assert "INV003706000" not in rows
    rejects = sorted(tuple(r) for r in A.journal_rejects(pending, lines).collect())
    assert rejects == [(2, 13, "invalid_date"), (3, 14, "no_partner")]
    positions = sorted((r.line_id, r.position) for r in A.invoice_lines(pending, lines).where("invoice_id = 1").collect())
    assert positions == [(10, 0), (11, 1), (12, 2)]


def test_only_dates_written_in_full_count(spark):
    # Made-up dates in other forms, or of days that do not exist.
    written = ["2025-03-01", "2025", "2025-3-1", "2025-03", "2025-03-01T10:00:00", " 2025-03-01", "2025-03-01\n", "2025-02-30", "", None, "20250301"]
    invoices = _invoices(spark, [(i, f"I{i}", "out_invoice", (1, "P"), text, None, None, [i], None, None) for i, text in enumerate(written)])
    lines = spark.createDataFrame([(i, i, "l", 1.0, 0.0, (1, "411 C")) for i in range(len(written))], LINE)
    pending = A.pending_invoices(invoices)
    assert [r.Date for r in A.journal_entries(pending, lines).where("Date is not null").collect()] == ["01/03/2025"]
    assert sorted(r.line_id for r in A.journal_rejects(pending, lines).collect()) == list(range(1, len(written)))


def test_monthly_files(spark, scratch_dir):
    invoices = _invoices(
        spark,
        [
            (1, "INV001", "out_invoice", (7, "Client, \"A\""), "2023-01-05", None, None, [10], None, None),
            (2, "INV002", "out_invoice", (7, "Client B"), "2023-01-20", None, None, [11], None, None),
            (3, "INV003", "out_invoice", (7, "Client C"), "2023-02-01", None, None, [12], None, None),
        ],
    )
    lines = spark.createDataFrame(
        [(10, 1, "l", 12345678.9, 0.0, (1, "411 C")), (11, 2, "l", 1.5, 0.0, (1, "411 C")),
         (12, 3, "l", 2.0, 0.0, (1, "411 C"))],
        LINE,
    )
    manifest = A.export_monthly_csv(spark, A.pending_invoices(invoices), lines, scratch_dir, "2023-03-01")
    got = sorted((r.file_name, r.month, r.rows) for r in manifest.collect())
    assert got == [
        ("2023-03-01_for_2023-01_output_invoices.csv", "2023-01", 2),
        ("2023-03-01_for_2023-02_output_invoices.csv", "2023-02", 1),
    ]
    assert list_files(spark, scratch_dir) == [g[0] for g in got]
    with open(f"{scratch_dir}/{got[0][0]}", newline="") as fh:
        table = list(csv.reader(io.StringIO(fh.read())))
    assert table[0] == A.JOURNAL_COLUMNS
    assert table[1] == ["VTE", "05/01/2023", "INV001", "411", 'Client, "A"', 'Facture - Client, "A"', "12345678.9", "0.0"]
    assert len(table) == 3


def test_empty_export_writes_nothing(spark, scratch_dir):
    invoices = _invoices(spark, [])
    lines = spark.createDataFrame([], LINE)
    manifest = A.export_monthly_csv(spark, A.pending_invoices(invoices), lines, scratch_dir, "2023-03-01")
    assert manifest.count() == 0
    assert list_files(spark, scratch_dir) == []


def test_bridge_rules(spark):
    df = spark.createDataFrame([(1, [5, 0, None, 5]), (2, []), (3, None)], "id long, refs array<long>")
    assert sorted(tuple(r) for r in explode_bridge(df, "refs").collect()) == [(1, 5), (1, 5)]
    assert explode_bridge(df, "missing").columns == ["id", "target_missing"]
    with pytest.raises(TypeError):
        explode_bridge(df.withColumn("s", F.lit("x")), "s")
