-- Cash-basis sale lines: latest row per (transaction_id, product_id) sorting last by country,
-- franchisee, user id as text and version (nulls last, winning); full ties keep the greatest values.
SELECT *
FROM (
SELECT country_name AS country,
       parent_name AS franchisee,
       user_region AS region,
       user_type,
       user_name AS user,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       customer_name,
       customer_id,
       customer_mobile AS phone_number,
       market_type,
       business_category AS transaction_type,
       product,
       category AS product_category,
       product_id,
       transaction_date AS date_of_transaction,
       transaction_id,
       CAST(trunc(quantity) AS BIGINT) AS quantity,
       unit_type,
       unit_price,
       currency_exchange_rate AS currency_rate,
       paid_amount,
       product_amount,
       cogs_amount AS cogs,
       version,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS paid_amount_usd,
       paid_amount AS revenue,
       CASE WHEN currency_exchange_rate <> 0 THEN paid_amount / currency_exchange_rate END AS revenue_usd,
       paid_amount - cogs_amount AS profit,
       CASE WHEN currency_exchange_rate <> 0 THEN (paid_amount - cogs_amount) / currency_exchange_rate END AS profit_usd,
       'Sale' AS transaction_type_level_2
FROM sale_txn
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
        customer_id DESC NULLS FIRST,
        phone_number DESC NULLS FIRST,
        market_type DESC NULLS FIRST,
        transaction_type DESC NULLS FIRST,
        product DESC NULLS FIRST,
        product_category DESC NULLS FIRST,
        date_of_transaction DESC NULLS FIRST,
        quantity DESC NULLS FIRST,
        unit_type DESC NULLS FIRST,
        unit_price DESC NULLS FIRST,
        currency_rate DESC NULLS FIRST,
        paid_amount DESC NULLS FIRST,
        product_amount DESC NULLS FIRST,
        cogs DESC NULLS FIRST,
        paid_amount_usd DESC NULLS FIRST,
        revenue DESC NULLS FIRST,
        revenue_usd DESC NULLS FIRST,
        profit DESC NULLS FIRST,
        profit_usd DESC NULLS FIRST,
        transaction_type_level_2 DESC NULLS FIRST) = 1
