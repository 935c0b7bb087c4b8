"""Expected-result SQL (DuckDB dialect) stating what the invoice journal jobs return."""

_PENDING = """
pending AS (
  SELECT * FROM invoices
  WHERE move_type IN ('out_invoice', 'out_refund')
    AND NOT coalesce(status_in_payment IN ('draft', 'blocked', 'cancel'), false)
    AND NOT coalesce(is_csv_generated, false)
)"""

_LINES = _PENDING + """,
exploded AS (
  SELECT id AS invoice_id, unnest(line_ids) AS line_id, generate_subscripts(line_ids, 1) - 1 AS position
  FROM pending
),
accounted AS (
  SELECT e.invoice_id, e.line_id, CAST(min(e.position) AS INTEGER) AS position, l.debit, l.credit,
         l.account_id.label AS account_label
  FROM exploded e JOIN invoice_lines l ON l.id = e.line_id
  WHERE l.account_id IS NOT NULL
  GROUP BY e.invoice_id, e.line_id, l.debit, l.credit, l.account_id.label
),
journal AS (
  SELECT a.invoice_id, a.line_id,
         CASE WHEN regexp_full_match(p.invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p.invoice_date AS DATE) END AS d,
         CASE WHEN p.partner_id IS NULL THEN 'no_partner'
              WHEN d IS NULL THEN 'invalid_date' END AS reason
  FROM accounted a JOIN pending p ON p.id = a.invoice_id
)"""

PENDING_INVOICES_SQL = "WITH" + _PENDING + "\nSELECT * FROM pending"

INVOICE_LINES_SQL = "WITH" + _LINES + "\nSELECT * FROM accounted"

JOURNAL_REJECTS_SQL = "WITH" + _LINES + "\nSELECT invoice_id, line_id, reason FROM journal WHERE reason IS NOT NULL"

EXPORT_MONTHLY_CSV_SQL = "WITH" + _LINES + """
SELECT '2026-01-05_for_' || strftime(d, '%Y-%m') || '_output_invoices.csv' AS file_name,
       strftime(d, '%Y-%m') AS month, count(*) AS rows
FROM journal WHERE reason IS NULL GROUP BY 1, 2
"""

MARK_EXPORTED_SQL = "WITH" + _LINES + """,
done AS (
  SELECT invoice_id AS id FROM journal GROUP BY 1
  HAVING count(*) FILTER (WHERE reason IS NULL) > 0 AND count(*) FILTER (WHERE reason IS NOT NULL) = 0
)
SELECT i.id, CASE WHEN done.id IS NOT NULL THEN true ELSE i.is_csv_generated END AS is_csv_generated
FROM invoices i LEFT JOIN done ON done.id = i.id
"""

EXPLODE_LINE_IDS_SQL = """
SELECT id, target_line_ids FROM (SELECT id, unnest(line_ids) AS target_line_ids FROM invoices)
WHERE target_line_ids IS NOT NULL AND target_line_ids <> 0
"""
