-- Expense rows mapped to the classified layout, one output row per source row.
SELECT transaction_id,
       country_name AS country,
       'Expense' AS transaction_type_level_2,
       transaction_date AS date_of_transaction,
       CASE WHEN expense_category = 'Crop' THEN 'Crop Buying and Selling' WHEN expense_category = 'Machinery' THEN 'Machinery Buying Selling' ELSE 'Agri Inputs Selling' END AS transaction_type,
       expense_type AS product,
       expense_category AS product_category,
       'Farmers'' Hub' AS market_type,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       user_name AS user,
       user_type,
       user_region AS region,
       parent_name AS franchisee,
       total_amount AS paid_amount,
       total_amount AS product_amount,
       currency_exchange_rate AS currency_rate,
       CASE WHEN currency_exchange_rate <> 0 THEN total_amount / currency_exchange_rate END AS paid_amount_usd,
       CASE WHEN currency_exchange_rate <> 0 THEN total_amount / currency_exchange_rate END AS expenses_usd,
       total_amount AS expenses,
       version
FROM expense_txn
