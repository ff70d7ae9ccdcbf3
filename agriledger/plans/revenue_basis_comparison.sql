-- Revenue and distinct transactions of 2022 per module, hub and month, by the ledger, yearly, cash and classified masters.
WITH lines AS (
    SELECT 'ledger' AS basis, transaction_category AS module, user_id, transaction_date AS d, CAST(transaction_id AS VARCHAR) AS t, revenue_usd FROM ledger_master
    UNION ALL SELECT 'txn', transaction_category, user_id, transaction_date, CAST(transaction_id AS VARCHAR), revenue_usd FROM txn_sale
    UNION ALL SELECT 'txn', transaction_category, user_id, transaction_date, CAST(transaction_id AS VARCHAR), revenue_usd FROM txn_machine_rent
    UNION ALL SELECT 'txn', transaction_category, user_id, transaction_date, CAST(transaction_id AS VARCHAR), revenue_usd FROM txn_advisory
    UNION ALL SELECT 'cash', transaction_type_level_2, user_id, date_of_transaction, CAST(transaction_id AS VARCHAR), revenue_usd FROM cash_sale
    UNION ALL SELECT 'cash', transaction_type_level_2, user_id, date_of_transaction, CAST(transaction_id AS VARCHAR), revenue_usd FROM cash_machine_rent
    UNION ALL SELECT 'classified', transaction_type_level_2, user_id, date_of_transaction, CAST(transaction_id AS VARCHAR), revenue_usd FROM classified_version_prune
)
SELECT module, user_id, CAST(date_trunc('month', d) AS DATE) AS month,
       coalesce(sum(revenue_usd) FILTER (basis = 'ledger'), 0) AS ledger_revenue_usd, count(DISTINCT t) FILTER (basis = 'ledger') AS ledger_transactions,
       coalesce(sum(revenue_usd) FILTER (basis = 'txn'), 0) AS txn_revenue_usd, count(DISTINCT t) FILTER (basis = 'txn') AS txn_transactions,
       coalesce(sum(revenue_usd) FILTER (basis = 'cash'), 0) AS cash_revenue_usd, count(DISTINCT t) FILTER (basis = 'cash') AS cash_transactions,
       coalesce(sum(revenue_usd) FILTER (basis = 'classified'), 0) AS classified_revenue_usd, count(DISTINCT t) FILTER (basis = 'classified') AS classified_transactions
FROM lines
WHERE year(d) = 2022 AND module IN ('Sale', 'Machinery Rental', 'Advisory')
GROUP BY 1, 2, 3
