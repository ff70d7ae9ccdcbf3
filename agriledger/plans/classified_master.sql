-- Pruned classified rows with floored profit, season, hub branch and access email.
SELECT p.transaction_id, p.user_id, p."user", p.user_type, p.franchisee, p.transaction_type,
       p.transaction_type_level_2, p.date_of_transaction, p.customer_name, p.phone_number, p.customer_id,
       p.market_type, p.product_id, p.product, p.product_category, p.quantity, p.unit_type, p.unit_price,
       p.product_amount, p.paid_amount, p.currency_rate, p.paid_amount_usd, p.country,
       p.region,
       p.revenue, p.revenue_usd, p.cogs, p.profit, p.profit_usd, p.expenses_usd, p.machine_purchase_usd,
       p.processing_usd, p.version, p.purchase, p.purchase_usd, p.machine_purchase, p.processing, p.expenses,
       CASE WHEN p.revenue_usd = 0 OR p.profit_usd < 0 THEN 0.0 ELSE p.profit END AS profit_v2,
       CASE WHEN p.revenue_usd = 0 OR p.profit_usd < 0 THEN 0.0 ELSE p.profit_usd END AS profit_usd_v2,
       CASE WHEN month(p.date_of_transaction) <= 3 OR month(p.date_of_transaction) >= 10 THEN 'Robi'
            WHEN month(p.date_of_transaction) <= 6 THEN 'Kharif I'
            WHEN month(p.date_of_transaction) <= 9 THEN 'Kharif II' END AS season,
       CASE WHEN b.user_id IS NULL THEN 'Unknown' ELSE b.branch END AS branch,
       e.email
FROM classified_version_prune AS p
LEFT JOIN hub_branch AS b ON p.user_id = CAST(b.user_id AS VARCHAR)
LEFT JOIN franchise_access_email AS e ON p.franchisee = e.franchisee
