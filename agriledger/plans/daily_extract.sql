-- Rows of all seven sources dated yesterday (relative to the run date), common columns.
SELECT 'sale_txn' AS source_table, user_id, user_name, user_type, user_region, user_join_date, parent_name,
       country_name, transaction_id, transaction_date, version, currency_exchange_rate
FROM sale_txn
WHERE transaction_date >= current_date - 1 AND transaction_date < current_date
UNION ALL
SELECT 'machine_rent_txn' AS source_table, user_id, user_name, user_type, user_region, user_join_date, parent_name,
       country_name, transaction_id, transaction_date, version, currency_exchange_rate
FROM machine_rent_txn
WHERE transaction_date >= current_date - 1 AND transaction_date < current_date
UNION ALL
SELECT 'advisory_txn' AS source_table, user_id, user_name, user_type, user_region, user_join_date, parent_name,
       country_name, transaction_id, transaction_date, version, currency_exchange_rate
FROM advisory_txn
WHERE transaction_date >= current_date - 1 AND transaction_date < current_date
UNION ALL
SELECT 'purchase_txn' AS source_table, user_id, user_name, user_type, user_region, user_join_date, parent_name,
       country_name, transaction_id, transaction_date, version, currency_exchange_rate
FROM purchase_txn
WHERE transaction_date >= current_date - 1 AND transaction_date < current_date
UNION ALL
SELECT 'processing_txn' AS source_table, user_id, user_name, user_type, user_region, user_join_date, parent_name,
       country_name, transaction_id, transaction_date, version, currency_exchange_rate
FROM processing_txn
WHERE transaction_date >= current_date - 1 AND transaction_date < current_date
UNION ALL
SELECT 'machine_purchase_txn' AS source_table, user_id, user_name, user_type, user_region, user_join_date, parent_name,
       country_name, transaction_id, transaction_date, version, currency_exchange_rate
FROM machine_purchase_txn
WHERE transaction_date >= current_date - 1 AND transaction_date < current_date
UNION ALL
SELECT 'expense_txn' AS source_table, user_id, user_name, user_type, user_region, user_join_date, parent_name,
       country_name, transaction_id, transaction_date, version, currency_exchange_rate
FROM expense_txn
WHERE transaction_date >= current_date - 1 AND transaction_date < current_date
