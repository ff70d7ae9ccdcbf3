-- The 27-column yearly master: the seven modules' yearly totals stacked by column name.
SELECT country_name, parent_name, user_region, user_type, user_name, user_id, customer_id, customer_name,
       customer_mobile, market_type, business_category, transaction_date, transaction_id, version,
       cogs_amount, revenue, currency_exchange_rate, revenue_usd, profit, profit_usd, transaction_category,
       NULL::VARCHAR AS supplier_id, NULL::VARCHAR AS supplier_name, NULL::VARCHAR AS supplier_mobile,
       NULL::DOUBLE AS net_amount, NULL::DOUBLE AS net_amount_usd, NULL::VARCHAR AS expense_category
FROM txn_sale
UNION ALL BY NAME SELECT * FROM txn_machine_rent
UNION ALL BY NAME SELECT * FROM txn_advisory
UNION ALL BY NAME SELECT * FROM txn_purchase
UNION ALL BY NAME SELECT * FROM txn_processing
UNION ALL BY NAME SELECT * FROM txn_expense
UNION ALL BY NAME SELECT * FROM txn_machine_purchase
