-- Purchase rows mapped to the classified layout, one output row per source row.
SELECT transaction_id,
       country_name AS country,
       'Purchase' AS transaction_type_level_2,
       transaction_date AS date_of_transaction,
       CASE WHEN category = 'Crop' THEN 'Crop Buying and Selling' WHEN category = 'Machinery' THEN 'Machinery Buying Selling' ELSE 'Agri Inputs Selling' END AS transaction_type,
       product,
       category AS product_category,
       product_id,
       supplier_id AS customer_id,
       supplier_name AS customer_name,
       supplier_mobile AS phone_number,
       market_type,
       CAST(trunc(quantity) AS BIGINT) AS quantity,
       unit_type,
       unit_price,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       user_name AS user,
       user_type,
       user_region AS region,
       parent_name AS franchisee,
       currency_exchange_rate AS currency_rate,
       paid_amount,
       product_amount,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS paid_amount_usd,
       paid_amount AS purchase,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS purchase_usd,
       version
FROM purchase_txn
