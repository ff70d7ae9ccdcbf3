-- Rows without a usable rate, each with its country's median rate of the nearest earlier day, else of the nearest later one.
WITH source_rows AS (
    SELECT 'sale_txn' AS source_table, user_id, country_name, transaction_id, transaction_date, version, net_amount AS amount, currency_exchange_rate
    FROM (SELECT DISTINCT * FROM sale_txn)
    UNION ALL
    SELECT 'machine_rent_txn' AS source_table, user_id, country_name, transaction_id, transaction_date, version, net_amount AS amount, currency_exchange_rate
    FROM (SELECT DISTINCT * FROM machine_rent_txn)
    UNION ALL
    SELECT 'advisory_txn' AS source_table, user_id, country_name, transaction_id, transaction_date, version, amount AS amount, currency_exchange_rate
    FROM (SELECT DISTINCT * FROM advisory_txn)
    UNION ALL
    SELECT 'purchase_txn' AS source_table, user_id, country_name, transaction_id, transaction_date, version, net_amount AS amount, currency_exchange_rate
    FROM (SELECT DISTINCT * FROM purchase_txn)
    UNION ALL
    SELECT 'processing_txn' AS source_table, user_id, country_name, transaction_id, transaction_date, version, production_cost AS amount, currency_exchange_rate
    FROM (SELECT DISTINCT * FROM processing_txn)
    UNION ALL
    SELECT 'machine_purchase_txn' AS source_table, user_id, country_name, transaction_id, transaction_date, version, total_amount AS amount, currency_exchange_rate
    FROM (SELECT DISTINCT * FROM machine_purchase_txn)
    UNION ALL
    SELECT 'expense_txn' AS source_table, user_id, country_name, transaction_id, transaction_date, version, total_amount AS amount, currency_exchange_rate
    FROM (SELECT DISTINCT * FROM expense_txn)
), day_rates AS (
    SELECT country_name, CAST(transaction_date AS DATE) AS day, median(currency_exchange_rate) AS rate
    FROM source_rows WHERE currency_exchange_rate > 0 AND country_name IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2
), lacking AS (
    SELECT *, CAST(transaction_date AS DATE) AS day FROM source_rows WHERE coalesce(currency_exchange_rate <= 0, true)
), matched AS (
    SELECT l.country_name, l.day,
           coalesce(max(r.day) FILTER (r.day <= l.day), min(r.day)) AS rate_date
    FROM (SELECT DISTINCT country_name, day FROM lacking) l JOIN day_rates r ON r.country_name = l.country_name AND l.day IS NOT NULL
    GROUP BY 1, 2
)
SELECT l.source_table, l.user_id, l.country_name, l.transaction_id, l.transaction_date, l.version, l.amount,
       m.rate_date, r.rate AS recovered_rate, l.amount / r.rate AS amount_usd
FROM lacking l
LEFT JOIN matched m ON m.country_name = l.country_name AND m.day = l.day
LEFT JOIN day_rates r ON r.country_name = m.country_name AND r.day = m.rate_date
