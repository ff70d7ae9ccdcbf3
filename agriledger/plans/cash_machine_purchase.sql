-- Cash-basis machine purchase lines: latest row per (transaction_id, product_id) sorting last by country,
-- franchisee, user id as text and version (nulls last, winning); full ties keep the greatest values.
SELECT *
FROM (
SELECT country_name AS country,
       parent_name AS franchisee,
       user_region AS region,
       user_type,
       user_name AS user,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       supplier_name AS customer_name,
       supplier_mobile AS phone_number,
       supplier_id AS customer_id,
       business_category AS transaction_type,
       product,
       category AS product_category,
       product_id,
       transaction_date AS date_of_transaction,
       transaction_id,
       CAST(trunc(quantity) AS BIGINT) AS quantity,
       unit_price,
       total_amount AS product_amount,
       paid_amount,
       currency_exchange_rate AS currency_rate,
       version,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS paid_amount_usd,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS machine_purchase_usd,
       paid_amount AS machine_purchase,
       'Farmer' AS market_type,
       'Machinery' AS transaction_type_level_2
FROM machine_purchase_txn
) AS lines
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, product_id
    ORDER BY country DESC NULLS FIRST,
        franchisee DESC NULLS FIRST,
        user_id DESC NULLS FIRST,
        version DESC NULLS FIRST,
        region DESC NULLS FIRST,
        user_type DESC NULLS FIRST,
        user DESC NULLS FIRST,
        customer_name DESC NULLS FIRST,
        phone_number DESC NULLS FIRST,
        customer_id DESC NULLS FIRST,
        transaction_type DESC NULLS FIRST,
        product DESC NULLS FIRST,
        product_category DESC NULLS FIRST,
        date_of_transaction DESC NULLS FIRST,
        quantity DESC NULLS FIRST,
        unit_price DESC NULLS FIRST,
        product_amount DESC NULLS FIRST,
        paid_amount DESC NULLS FIRST,
        currency_rate DESC NULLS FIRST,
        paid_amount_usd DESC NULLS FIRST,
        machine_purchase_usd DESC NULLS FIRST,
        machine_purchase DESC NULLS FIRST,
        market_type DESC NULLS FIRST,
        transaction_type_level_2 DESC NULLS FIRST) = 1
