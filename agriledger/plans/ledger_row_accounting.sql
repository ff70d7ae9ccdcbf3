-- Per module: source rows, distinct rows, latest lines, and how many went clean, anomaly or rejected.
WITH sources AS (
    SELECT 'Sale' AS transaction_category, (SELECT count(*) FROM sale_txn) AS source_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_txn)) AS distinct_rows,
           (SELECT count(*) FROM ledger_sale) AS latest_rows
    UNION ALL SELECT 'Machinery Rental', (SELECT count(*) FROM machine_rent_txn),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_rent_txn)), (SELECT count(*) FROM ledger_machine_rent)
    UNION ALL SELECT 'Advisory', (SELECT count(*) FROM advisory_txn),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM advisory_txn)), (SELECT count(*) FROM ledger_advisory)
    UNION ALL SELECT 'Purchase', (SELECT count(*) FROM purchase_txn),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_txn)), (SELECT count(*) FROM ledger_purchase)
    UNION ALL SELECT 'Processing', (SELECT count(*) FROM processing_txn),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM processing_txn)), (SELECT count(*) FROM ledger_processing)
    UNION ALL SELECT 'Machinery Purchase', (SELECT count(*) FROM machine_purchase_txn),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_purchase_txn)), (SELECT count(*) FROM ledger_machine_purchase)
    UNION ALL SELECT 'Expense', (SELECT count(*) FROM expense_txn),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_txn)), (SELECT count(*) FROM ledger_expense)
), clean AS (
    SELECT transaction_category, count(*) AS n FROM ledger_master GROUP BY ALL
), anomaly AS (
    SELECT CASE WHEN transaction_category IN ('Direct Cost', 'Indirect Cost') THEN 'Expense'
                ELSE transaction_category END AS transaction_category, count(*) AS n
    FROM ledger_anomalies GROUP BY ALL
), rejected AS (
    SELECT transaction_category, count(*) AS n FROM ledger_rejected GROUP BY ALL
)
SELECT s.transaction_category, s.source_rows, s.distinct_rows, s.latest_rows,
       coalesce(c.n, 0) AS clean_rows, coalesce(a.n, 0) AS anomaly_rows, coalesce(r.n, 0) AS rejected_rows
FROM sources s
LEFT JOIN clean c USING (transaction_category)
LEFT JOIN anomaly a USING (transaction_category)
LEFT JOIN rejected r USING (transaction_category)
