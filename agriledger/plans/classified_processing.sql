-- Processing rows mapped to the classified layout, one output row per source row.
SELECT transaction_id,
       country_name AS country,
       'Processing' AS transaction_type_level_2,
       transaction_date AS date_of_transaction,
       'Agri Inputs Selling' AS transaction_type,
       product,
       category AS product_category,
       product_id,
       'Farmers'' Hub' AS market_type,
       CAST(trunc(quantity) AS BIGINT) AS quantity,
       unit_type,
       unit_price,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       user_name AS user,
       user_type,
       user_region AS region,
       parent_name AS franchisee,
       amount AS paid_amount,
       amount AS product_amount,
       currency_exchange_rate AS currency_rate,
       CASE WHEN currency_exchange_rate <> 0 THEN amount / currency_exchange_rate END AS paid_amount_usd,
       CASE WHEN currency_exchange_rate <> 0 THEN amount / currency_exchange_rate END AS processing_usd,
       version,
       amount AS processing
FROM processing_txn
