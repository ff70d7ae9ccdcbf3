-- Lines over the USD limit with the amount that tripped it; expense lines report their expense category.
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       transaction_id, transaction_category, revenue_usd AS transaction_amount_usd
FROM ledger_income WHERE route = 'anomaly'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       transaction_id, transaction_category, expenditure_usd
FROM ledger_expenditure WHERE route = 'anomaly'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       transaction_id, expense_category, direct_cost_usd
FROM ledger_direct_cost WHERE route = 'anomaly'
UNION ALL
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       transaction_id, expense_category, indirect_cost_usd
FROM ledger_indirect_cost WHERE route = 'anomaly'
