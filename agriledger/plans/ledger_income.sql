-- Income lines (sale, machine rent, advisory) in USD rounded half-to-even to 4 dp, routed by the
-- 10,000 USD limit on revenue and cost of goods together.
WITH stacked AS (
    SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
           business_category, category, product, transaction_date, transaction_id, customer_id,
           customer_name, customer_mobile, customer_gender, product_amount, revenue, due_amount,
           cogs_amount, version, currency_exchange_rate, transaction_category,
           NULL::VARCHAR AS business_categories, NULL::VARCHAR AS categories
    FROM ledger_sale
    UNION ALL
    SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
           business_category, category, product, transaction_date, transaction_id, customer_id,
           customer_name, customer_mobile, customer_gender, product_amount, revenue, due_amount,
           NULL::DOUBLE, version, currency_exchange_rate, transaction_category, NULL, NULL
    FROM ledger_machine_rent
    UNION ALL
    SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
           business_category, category, NULL, transaction_date, transaction_id, customer_id,
           customer_name, customer_mobile, customer_gender, NULL::DOUBLE, revenue, NULL::DOUBLE,
           NULL::DOUBLE, version, currency_exchange_rate, transaction_category,
           business_categories, categories
    FROM ledger_advisory
), usd AS (
    SELECT *,
           round_even(CASE WHEN currency_exchange_rate <> 0 THEN product_amount / currency_exchange_rate END * 10000, 0) / 10000 AS product_amount_usd,
           round_even(CASE WHEN currency_exchange_rate <> 0 THEN revenue / currency_exchange_rate END * 10000, 0) / 10000 AS revenue_usd,
           round_even(CASE WHEN currency_exchange_rate <> 0 THEN cogs_amount / currency_exchange_rate END * 10000, 0) / 10000 AS cogs_amount_usd
    FROM stacked
)
SELECT *,
       CASE WHEN revenue_usd <= 10000 AND cogs_amount_usd <= 10000 THEN 'clean'
            WHEN revenue_usd > 10000 AND cogs_amount_usd > 10000 THEN 'anomaly'
            ELSE 'rejected' END AS route
FROM usd
