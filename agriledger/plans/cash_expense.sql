-- Cash-basis expense lines: latest row per (transaction_id) sorting last by country,
-- franchisee, user id as text and version (nulls last, winning); full ties keep the greatest values.
SELECT *
FROM (
SELECT country_name AS country,
       parent_name AS franchisee,
       user_region AS region,
       user_type,
       user_name AS user,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       business_category AS transaction_type,
       expense_type AS product,
       expense_category AS transaction_type_level_2,
       product_category,
       transaction_date AS date_of_transaction,
       transaction_id,
       currency_exchange_rate AS currency_rate,
       total_amount AS paid_amount,
       version,
       total_amount AS product_amount,
       CASE WHEN currency_exchange_rate <> 0 THEN total_amount / currency_exchange_rate END AS paid_amount_usd,
       total_amount AS expenses,
       CASE WHEN currency_exchange_rate <> 0 THEN total_amount / currency_exchange_rate END AS expenses_usd,
       'Farmers'' Hub' AS market_type
FROM expense_txn
) AS lines
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY country DESC NULLS FIRST,
        franchisee DESC NULLS FIRST,
        user_id DESC NULLS FIRST,
        version DESC NULLS FIRST,
        region DESC NULLS FIRST,
        user_type DESC NULLS FIRST,
        user DESC NULLS FIRST,
        transaction_type DESC NULLS FIRST,
        product DESC NULLS FIRST,
        transaction_type_level_2 DESC NULLS FIRST,
        product_category DESC NULLS FIRST,
        date_of_transaction DESC NULLS FIRST,
        currency_rate DESC NULLS FIRST,
        paid_amount DESC NULLS FIRST,
        product_amount DESC NULLS FIRST,
        paid_amount_usd DESC NULLS FIRST,
        expenses DESC NULLS FIRST,
        expenses_usd DESC NULLS FIRST,
        market_type DESC NULLS FIRST) = 1
