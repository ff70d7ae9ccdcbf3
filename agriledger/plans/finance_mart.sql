-- Daily USD finance per hub, module, business category and category over the master.
SELECT country_name, user_type, parent_name, user_region, user_name, user_id, transaction_category,
       business_category, category, transaction_date,
       coalesce(sum(round_even(revenue_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS revenue_usd,
       coalesce(sum(round_even(cogs_amount_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS cogs_amount_usd,
       coalesce(sum(round_even(expenditure_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS expenditure_usd,
       coalesce(sum(round_even(direct_cost_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS direct_cost_usd,
       coalesce(sum(round_even(indirect_cost_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS indirect_cost_usd,
       count(DISTINCT transaction_id) AS transaction_count
FROM ledger_master
WHERE country_name IS NOT NULL AND user_type IS NOT NULL AND parent_name IS NOT NULL
  AND user_region IS NOT NULL AND user_name IS NOT NULL AND user_id IS NOT NULL
  AND transaction_category IS NOT NULL AND business_category IS NOT NULL AND category IS NOT NULL
  AND transaction_date IS NOT NULL
GROUP BY ALL
