-- Monthly margins per hub: exact USD sums of income lines and expenses, gross and net margin, gross margin ratio.
WITH stacked AS (
    SELECT country_name, parent_name, user_id, transaction_date, revenue_usd, cogs_amount_usd,
           NULL::DOUBLE AS direct_cost_usd, NULL::DOUBLE AS indirect_cost_usd
    FROM ledger_income WHERE coalesce(revenue_usd <= 10000, true) AND coalesce(cogs_amount_usd <= 10000, true)
    UNION ALL
    SELECT country_name, parent_name, user_id, transaction_date, NULL, NULL, direct_cost_usd, NULL
    FROM ledger_direct_cost WHERE coalesce(direct_cost_usd <= 10000, true)
    UNION ALL
    SELECT country_name, parent_name, user_id, transaction_date, NULL, NULL, NULL, indirect_cost_usd
    FROM ledger_indirect_cost WHERE coalesce(indirect_cost_usd <= 10000, true)
), sums AS (
    SELECT country_name, parent_name, user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
           coalesce(sum(round_even(revenue_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS revenue_usd,
           coalesce(sum(round_even(cogs_amount_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS cogs_amount_usd,
           coalesce(sum(round_even(direct_cost_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS direct_cost_usd,
           coalesce(sum(round_even(indirect_cost_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS indirect_cost_usd
    FROM stacked
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, round(revenue_usd - cogs_amount_usd, 4) AS gross_margin_usd,
       round(revenue_usd - cogs_amount_usd - direct_cost_usd - indirect_cost_usd, 4) AS net_margin_usd,
       CASE WHEN revenue_usd <> 0 THEN (revenue_usd - cogs_amount_usd) / revenue_usd END AS gross_margin_ratio
FROM sums
