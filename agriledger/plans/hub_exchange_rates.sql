-- Plain mean exchange rate of each hub's master lines.
SELECT country_name, parent_name, user_type, user_region, user_name, user_id,
       avg(currency_exchange_rate) AS currency_exchange_rate
FROM ledger_master
WHERE country_name IS NOT NULL AND parent_name IS NOT NULL AND user_type IS NOT NULL
  AND user_region IS NOT NULL AND user_name IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
