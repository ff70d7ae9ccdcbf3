-- Row and column count of each module's yearly totals.
SELECT 'sale' AS module, (SELECT count(*) FROM txn_sale) AS row_count, 21::BIGINT AS column_count
UNION ALL SELECT 'machine_rent', (SELECT count(*) FROM txn_machine_rent), 20
UNION ALL SELECT 'advisory', (SELECT count(*) FROM txn_advisory), 20
UNION ALL SELECT 'purchase', (SELECT count(*) FROM txn_purchase), 18
UNION ALL SELECT 'processing', (SELECT count(*) FROM txn_processing), 15
UNION ALL SELECT 'expense', (SELECT count(*) FROM txn_expense), 16
UNION ALL SELECT 'machine_purchase', (SELECT count(*) FROM txn_machine_purchase), 18
