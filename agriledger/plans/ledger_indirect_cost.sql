-- Expense lines of category 'Indirect Cost' exactly, in USD (4 dp half-to-even), routed by the
-- 10,000 USD limit.
WITH usd AS (
    SELECT *,
           round_even(CASE WHEN currency_exchange_rate <> 0 THEN expenditure / currency_exchange_rate END * 10000, 0) / 10000 AS indirect_cost_usd
    FROM ledger_expense
    WHERE expense_category = 'Indirect Cost'
)
SELECT *,
       CASE WHEN indirect_cost_usd <= 10000 THEN 'clean'
            WHEN indirect_cost_usd > 10000 THEN 'anomaly'
            ELSE 'rejected' END AS route
FROM usd
