-- All six classified mappings stacked by name on the 38-column layout, unpruned.
SELECT transaction_id, user_id, "user", user_type, franchisee, transaction_type, transaction_type_level_2,
       date_of_transaction, customer_name, phone_number, customer_id, market_type, product_id, product,
       product_category, quantity, unit_type, unit_price, product_amount, paid_amount, currency_rate,
       paid_amount_usd, country, region, revenue, revenue_usd, cogs, profit, profit_usd, expenses_usd,
       machine_purchase_usd, processing_usd, version, purchase, purchase_usd, machine_purchase, processing,
       expenses
FROM (
    SELECT * FROM classified_sale
    UNION ALL BY NAME SELECT * FROM classified_purchase
    UNION ALL BY NAME SELECT * FROM classified_machine_purchase
    UNION ALL BY NAME SELECT * FROM classified_machine_rent
    UNION ALL BY NAME SELECT * FROM classified_processing
    UNION ALL BY NAME SELECT * FROM classified_expense
) AS stacked
