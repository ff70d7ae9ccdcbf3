-- Per source: declared columns missing (none in well-formed tables), rows, duplicate rows, and rows
-- with a null date, a null version, or a null or non-positive rate.
SELECT 'sale_txn' AS source_table, 0::BIGINT AS missing_columns, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_txn)) AS duplicate_rows,
       count(*) FILTER (WHERE transaction_date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE version IS NULL) AS null_version_rows,
       count(*) FILTER (WHERE currency_exchange_rate IS NULL OR currency_exchange_rate <= 0) AS bad_rate_rows
FROM sale_txn
UNION ALL
SELECT 'machine_rent_txn', 0, count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_rent_txn)),
       count(*) FILTER (WHERE transaction_date IS NULL), count(*) FILTER (WHERE version IS NULL),
       count(*) FILTER (WHERE currency_exchange_rate IS NULL OR currency_exchange_rate <= 0)
FROM machine_rent_txn
UNION ALL
SELECT 'advisory_txn', 0, count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM advisory_txn)),
       count(*) FILTER (WHERE transaction_date IS NULL), count(*) FILTER (WHERE version IS NULL),
       count(*) FILTER (WHERE currency_exchange_rate IS NULL OR currency_exchange_rate <= 0)
FROM advisory_txn
UNION ALL
SELECT 'purchase_txn', 0, count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_txn)),
       count(*) FILTER (WHERE transaction_date IS NULL), count(*) FILTER (WHERE version IS NULL),
       count(*) FILTER (WHERE currency_exchange_rate IS NULL OR currency_exchange_rate <= 0)
FROM purchase_txn
UNION ALL
SELECT 'processing_txn', 0, count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM processing_txn)),
       count(*) FILTER (WHERE transaction_date IS NULL), count(*) FILTER (WHERE version IS NULL),
       count(*) FILTER (WHERE currency_exchange_rate IS NULL OR currency_exchange_rate <= 0)
FROM processing_txn
UNION ALL
SELECT 'machine_purchase_txn', 0, count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_purchase_txn)),
       count(*) FILTER (WHERE transaction_date IS NULL), count(*) FILTER (WHERE version IS NULL),
       count(*) FILTER (WHERE currency_exchange_rate IS NULL OR currency_exchange_rate <= 0)
FROM machine_purchase_txn
UNION ALL
SELECT 'expense_txn', 0, count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_txn)),
       count(*) FILTER (WHERE transaction_date IS NULL), count(*) FILTER (WHERE version IS NULL),
       count(*) FILTER (WHERE currency_exchange_rate IS NULL OR currency_exchange_rate <= 0)
FROM expense_txn
