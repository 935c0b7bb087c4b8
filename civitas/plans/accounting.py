"""Customer invoices to a monthly sales journal.

Pending invoices are exploded into their line ids and joined to the lines table, one
equi-join instead of one lookup per invoice. Journal rows are built with column
expressions only. Lines that cannot be journalled (no partner, unreadable date) are
returned as rejects rather than failing the run or vanishing from the export, and an
invoice is flagged as exported only after its files are written and only when none
of its lines was rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.files import write_csv_per_group
from civitas.operators.tables import fresh_database, write_table
from civitas.session import new_run_folder, use_utc
from civitas.sources.tables import read_table

CUSTOMER_MOVES = ["out_invoice", "out_refund"]
HELD_STATUSES = ["draft", "blocked", "cancel"]
JOURNAL_CODE = "VTE"
JOURNAL_COLUMNS = ["Journal", "Date", "N piece", "Code", "Libelle Compte", "Libelle", "Debit", "Credit"]
# Account labels may end in one or more " (copie)" markers, removed before use.
COPY_MARKERS = r"(?U)(\s*\(copie\))+"


def pending_invoices(invoices: DataFrame) -> DataFrame:
    """Customer invoices and refunds not held and not yet exported (null passes both)."""
    held = F.coalesce(F.col("status_in_payment").isin(HELD_STATUSES), F.lit(False))
    exported = F.coalesce(F.col("is_csv_generated"), F.lit(False))
    return invoices.where(F.col("move_type").isin(CUSTOMER_MOVES) & ~held & ~exported)


def invoice_lines(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of pending invoices that exist and carry an account, with their list position.

    Each distinct line id of an invoice gives one row; ``position`` is its first index in
    ``line_ids``, found in the array itself so no regrouping shuffle is needed.
    """
    exploded = pending.select(
        F.col("id").alias("invoice_id"),
        F.explode(F.array_distinct("line_ids")).alias("line_id"),
        "line_ids",
    ).select(
        "invoice_id", "line_id", (F.array_position("line_ids", F.col("line_id")) - 1).cast("int").alias("position")
    )
    accounted = lines.where(F.col("account_id").isNotNull()).select(
        F.col("id").alias("line_id"), "debit", "credit", F.col("account_id.label").alias("account_label")
    )
    return exploded.join(accounted, "line_id").select(
        "invoice_id", "line_id", "position", "debit", "credit", "account_label"
    )


def _plain_amount(c: Column) -> Column:
    """Amount as plain decimal text (``100.0``, ``77.44``), never scientific notation."""
    text = c.cast("decimal(38,9)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", ".0")


def _written_date(text: Column) -> Column:
    """The date that a text holds in the form ``yyyy-MM-dd``, null for any other form or no real date."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.to_date(F.try_to_timestamp(text)))


def journal_lines(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """Journal rows with their invoice id, line id, parsed date and reject reason."""
    accounted = invoice_lines(pending, lines)
    invoices = pending.select(
        F.col("id").alias("invoice_id"), "name", "move_type", "invoice_date", F.col("partner_id.label").alias("partner"),
        F.col("partner_id").isNull().alias("no_partner"),
    )
    rows = accounted.join(invoices, "invoice_id")
    account = F.regexp_replace(F.col("account_label"), COPY_MARKERS, "")
    parts = F.split(account, " ", 2)
    date = _written_date(F.col("invoice_date"))
    move = F.col("move_type")
    label = (
        F.when(move.contains("invoice"), F.concat(F.lit("Facture - "), F.col("partner")))
        .when(move.contains("refund"), F.concat(F.lit("Avoir - "), F.col("partner")))
        .otherwise(F.lit("Inconnu"))
    )
    return rows.select(
        "invoice_id", "line_id", "position",
        date.alias("invoice_day"),
        F.when(F.col("no_partner"), F.lit("no_partner")).when(date.isNull(), F.lit("invalid_date")).alias("reason"),
        F.lit(JOURNAL_CODE).alias("Journal"),
        F.date_format(date, "dd/MM/yyyy").alias("Date"),
        F.col("name").alias("N piece"),
        F.get(parts, 0).alias("Code"),
        F.when(account.startswith("411"), F.col("partner"))
        .when(account.contains(" "), F.get(parts, 1))
        .otherwise(account)
        .alias("Libelle Compte"),
        label.alias("Libelle"),
        F.col("debit").alias("Debit"),
        F.col("credit").alias("Credit"),
    )


def journal_entries(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """The eight journal columns for every line whose invoice has a partner."""
    return journal_lines(pending, lines).where(~F.col("reason").eqNullSafe("no_partner")).select(*JOURNAL_COLUMNS)


def journal_rejects(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines kept out of the export, with the reason (``no_partner`` before ``invalid_date``)."""
    return journal_lines(pending, lines).where(F.col("reason").isNotNull()).select("invoice_id", "line_id", "reason")


def export_monthly_csv(
    spark: SparkSession, pending: DataFrame, lines: DataFrame, folder: str, run_date: dt.date | str
) -> DataFrame:
    """Write one CSV with header per invoice month; return ``file_name, month, rows``.

    Only the month labels and their counts reach the driver (to name the files).
    """
    run = str(run_date)[:10]
    exported = journal_lines(pending, lines).where(F.col("reason").isNull())
    exported = exported.withColumn("month", F.date_format("invoice_day", "yyyy-MM"))
    manifest = exported.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).select(
        F.concat(F.lit(f"{run}_for_"), F.col("month"), F.lit("_output_invoices.csv")).alias("file_name"),
        "month", "rows",
    ).collect()
    names = {r.month: r.file_name for r in manifest}
    csv_rows = exported.select(
        "month", "invoice_id", "position",
        *[F.col(c) for c in JOURNAL_COLUMNS if c not in ("Debit", "Credit")],
        _plain_amount(F.col("Debit")).alias("Debit"), _plain_amount(F.col("Credit")).alias("Credit"),
    )
    if names:
        write_csv_per_group(
            spark, csv_rows, "month", folder, names,
            columns=JOURNAL_COLUMNS, order_by=["N piece", "invoice_id", "position"],
        )
    schema = "file_name string, month string, rows bigint"
    return spark.createDataFrame([(r.file_name, r.month, r.rows) for r in manifest], schema)


def exported_flags(invoices: DataFrame, pending: DataFrame, lines: DataFrame) -> DataFrame:
    """``id, is_csv_generated`` after an export: set for fully exported pending invoices."""
    rows = journal_lines(pending, lines)
    done = rows.groupBy("invoice_id").agg(
        F.count_if(F.col("reason").isNull()).alias("written"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    ).where((F.col("written") > 0) & (F.col("rejected") == 0)).select(F.col("invoice_id").alias("id"), F.lit(True).alias("done"))
    return invoices.join(done, "id", "left").select(
        "id", F.when(F.col("done"), F.lit(True)).otherwise(F.col("is_csv_generated")).alias("is_csv_generated")
    )


# --- jobs over a folder of tables ------------------------------------------------------


def _inputs(spark: SparkSession, folder: str):
    invoices = read_table(spark, folder, "invoices")
    return invoices, pending_invoices(invoices), read_table(spark, folder, "invoice_lines")


def run_pending_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return pending_invoices(read_table(spark, folder, "invoices"))


def run_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    _, pending, lines = _inputs(spark, folder)
    return invoice_lines(pending, lines)


def run_journal_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Journal rows of all pending invoices; column names take ``_`` where the file has a space."""
    use_utc(spark)
    _, pending, lines = _inputs(spark, folder)
    entries = journal_entries(pending, lines)
    return entries.toDF(*[name.replace(" ", "_") for name in entries.columns])


def run_journal_rejects(spark: SparkSession, folder: str) -> DataFrame:
    _, pending, lines = _inputs(spark, folder)
    return journal_rejects(pending, lines)


def run_export_monthly_csv(spark: SparkSession, folder: str, run_date: str = "2026-01-05") -> DataFrame:
    use_utc(spark)
    _, pending, lines = _inputs(spark, folder)
    return export_monthly_csv(spark, pending, lines, new_run_folder(spark, "export_monthly_csv"), run_date)


def run_mark_exported(spark: SparkSession, folder: str, run_date: str = "2026-01-05") -> DataFrame:
    """Export the journal files, then store the exported flags; return the flags."""
    use_utc(spark)
    invoices, pending, lines = _inputs(spark, folder)
    export_monthly_csv(spark, pending, lines, new_run_folder(spark, "mark_exported"), run_date)
    database = fresh_database(spark, "mark_exported")
    write_table(exported_flags(invoices, pending, lines), f"{database}.invoice_flags", mode="fail")
    return spark.table(f"{database}.invoice_flags")


def run_explode_line_ids(spark: SparkSession, folder: str) -> DataFrame:
    from civitas.operators.bridge import explode_bridge

    return explode_bridge(read_table(spark, folder, "invoices"), "line_ids")
