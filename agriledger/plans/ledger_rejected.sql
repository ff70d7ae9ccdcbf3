-- Lines in neither the master nor the anomaly table, with the reason they were left out.
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       transaction_id, transaction_category, category, product, NULL::VARCHAR AS expense_category,
       CASE WHEN revenue_usd IS NULL OR cogs_amount_usd IS NULL THEN 'null_usd' ELSE 'split' END AS reason
FROM ledger_income WHERE route = 'rejected'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       transaction_id, transaction_category, category, product, NULL, 'null_usd'
FROM ledger_expenditure WHERE route = 'rejected'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       transaction_id, transaction_category, category, NULL, expense_category, 'null_usd'
FROM ledger_direct_cost WHERE route = 'rejected'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       transaction_id, transaction_category, category, NULL, expense_category, 'null_usd'
FROM ledger_indirect_cost WHERE route = 'rejected'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       transaction_id, transaction_category, category, NULL, expense_category, 'expense_category'
FROM ledger_expense
WHERE expense_category IS NULL OR expense_category NOT IN ('Direct Cost', 'Indirect Cost')
