-- Expenditure lines (purchase, machine purchase, processing) in USD, 4 dp half-to-even, routed by
-- the 10,000 USD limit on expenditure.
WITH stacked AS (
    SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
           business_category, category, product, transaction_date, transaction_id, supplier_id,
           supplier_name, supplier_mobile, supplier_gender, product_expenditure, expenditure,
           due_amount, version, currency_exchange_rate, transaction_category
    FROM ledger_purchase
    UNION ALL
    SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
           business_category, category, product, transaction_date, transaction_id, supplier_id,
           supplier_name, supplier_mobile, supplier_gender, NULL::DOUBLE, expenditure,
           due_amount, version, currency_exchange_rate, transaction_category
    FROM ledger_machine_purchase
    UNION ALL
    SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
           business_category, category, product, transaction_date, transaction_id, NULL, NULL,
           NULL, NULL, product_expenditure, expenditure, NULL::DOUBLE, version,
           currency_exchange_rate, transaction_category
    FROM ledger_processing
), usd AS (
    SELECT *,
           round_even(CASE WHEN currency_exchange_rate <> 0 THEN product_expenditure / currency_exchange_rate END * 10000, 0) / 10000 AS product_expenditure_usd,
           round_even(CASE WHEN currency_exchange_rate <> 0 THEN expenditure / currency_exchange_rate END * 10000, 0) / 10000 AS expenditure_usd
    FROM stacked
)
SELECT *,
       CASE WHEN expenditure_usd <= 10000 THEN 'clean'
            WHEN expenditure_usd > 10000 THEN 'anomaly'
            ELSE 'rejected' END AS route
FROM usd
