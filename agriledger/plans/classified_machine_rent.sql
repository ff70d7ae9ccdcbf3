-- Machine rent rows mapped to the classified layout, one output row per source row.
SELECT transaction_id,
       country_name AS country,
       'Machinery Rental' AS transaction_type_level_2,
       transaction_date AS date_of_transaction,
       'Farm Machinery Rental' AS transaction_type,
       product,
       category AS product_category,
       product_id,
       customer_id,
       customer_name,
       customer_mobile AS phone_number,
       'Farmer' AS market_type,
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
       amount AS product_amount,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS paid_amount_usd,
       paid_amount AS revenue,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS revenue_usd,
       paid_amount AS profit,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS profit_usd,
       version
FROM machine_rent_txn
