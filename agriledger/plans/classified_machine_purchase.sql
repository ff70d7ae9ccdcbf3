-- Machine purchase rows mapped to the classified layout, one output row per source row.
SELECT transaction_id,
       country_name AS country,
       'Machinery' AS transaction_type_level_2,
       transaction_date AS date_of_transaction,
       'Machinery Buying Selling' AS transaction_type,
       product,
       category AS product_category,
       product_id,
       supplier_id AS customer_id,
       supplier_name AS customer_name,
       supplier_mobile AS phone_number,
       'Farmer' AS market_type,
       CAST(trunc(quantity) AS BIGINT) AS quantity,
       unit_price,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       user_name AS user,
       user_type,
       user_region AS region,
       parent_name AS franchisee,
       paid_amount,
       total_amount AS product_amount,
       currency_exchange_rate AS currency_rate,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS paid_amount_usd,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS machine_purchase_usd,
       version,
       paid_amount AS machine_purchase
FROM machine_purchase_txn
