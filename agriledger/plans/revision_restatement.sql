-- Monthly USD amounts per module and hub at each transaction's lowest and highest version (null counts as highest).
WITH amounts AS (
    SELECT 'Sale' AS c, user_id, transaction_date, transaction_id, version, net_amount / nullif(currency_exchange_rate, 0) AS usd FROM (SELECT DISTINCT * FROM sale_txn)
    UNION ALL SELECT 'Machinery Rental', user_id, transaction_date, transaction_id, version, net_amount / nullif(currency_exchange_rate, 0) FROM (SELECT DISTINCT * FROM machine_rent_txn)
    UNION ALL SELECT 'Advisory', user_id, transaction_date, transaction_id, version, amount / nullif(currency_exchange_rate, 0) FROM (SELECT DISTINCT * FROM advisory_txn)
    UNION ALL SELECT 'Purchase', user_id, transaction_date, transaction_id, version, net_amount / nullif(currency_exchange_rate, 0) FROM (SELECT DISTINCT * FROM purchase_txn)
    UNION ALL SELECT 'Processing', user_id, transaction_date, transaction_id, version, production_cost / nullif(currency_exchange_rate, 0) FROM (SELECT DISTINCT * FROM processing_txn)
    UNION ALL SELECT 'Machinery Purchase', user_id, transaction_date, transaction_id, version, total_amount / nullif(currency_exchange_rate, 0) FROM (SELECT DISTINCT * FROM machine_purchase_txn)
    UNION ALL SELECT 'Expense', user_id, transaction_date, transaction_id, version, total_amount / nullif(currency_exchange_rate, 0) FROM (SELECT DISTINCT * FROM expense_txn)
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY c, transaction_id ORDER BY version ASC NULLS LAST) AS up,
           dense_rank() OVER (PARTITION BY c, transaction_id ORDER BY version DESC NULLS FIRST) AS down
    FROM amounts
)
SELECT c AS transaction_category, user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       coalesce(sum(usd) FILTER (up = 1), 0) AS first_usd, coalesce(sum(usd) FILTER (down = 1), 0) AS latest_usd,
       count(DISTINCT transaction_id) FILTER (up + down > 2) AS revised_transactions
FROM ranked WHERE up = 1 OR down = 1
GROUP BY 1, 2, 3
