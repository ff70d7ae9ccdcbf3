-- Clean lines of income, expenditure, direct and indirect cost in the 37-column master layout.
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
       business_category, category, product, transaction_date, transaction_id, customer_id,
       customer_name, customer_mobile, customer_gender, product_amount, revenue, due_amount,
       cogs_amount, version, currency_exchange_rate, transaction_category, product_amount_usd,
       revenue_usd, cogs_amount_usd, NULL::VARCHAR AS supplier_id, NULL::VARCHAR AS supplier_name,
       NULL::VARCHAR AS supplier_mobile, NULL::VARCHAR AS supplier_gender,
       NULL::DOUBLE AS product_expenditure, NULL::DOUBLE AS expenditure,
       NULL::DOUBLE AS product_expenditure_usd, NULL::DOUBLE AS expenditure_usd,
       NULL::VARCHAR AS expense_category, NULL::DOUBLE AS direct_cost_usd,
       NULL::DOUBLE AS indirect_cost_usd
FROM ledger_income WHERE route = 'clean'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
       business_category, category, product, transaction_date, transaction_id, NULL, NULL, NULL,
       NULL, NULL, NULL, due_amount, NULL, version, currency_exchange_rate, transaction_category,
       NULL, NULL, NULL, supplier_id, supplier_name, supplier_mobile, supplier_gender,
       product_expenditure, expenditure, product_expenditure_usd, expenditure_usd, NULL, NULL, NULL
FROM ledger_expenditure WHERE route = 'clean'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
       business_category, category, NULL, transaction_date, transaction_id, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, version, currency_exchange_rate, transaction_category,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, expenditure, NULL, NULL, expense_category,
       direct_cost_usd, NULL
FROM ledger_direct_cost WHERE route = 'clean'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, market_type,
       business_category, category, NULL, transaction_date, transaction_id, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, version, currency_exchange_rate, transaction_category,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, expenditure, NULL, NULL, expense_category,
       NULL, indirect_cost_usd
FROM ledger_indirect_cost WHERE route = 'clean'
