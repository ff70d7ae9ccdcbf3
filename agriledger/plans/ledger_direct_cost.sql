-- Expense lines of category 'Direct Cost' exactly, in USD (4 dp half-to-even), routed by the
-- 10,000 USD limit.
WITH usd AS (
    SELECT *,
           round_even(CASE WHEN currency_exchange_rate <> 0 THEN expenditure / currency_exchange_rate END * 10000, 0) / 10000 AS direct_cost_usd
    FROM ledger_expense
    WHERE expense_category = 'Direct Cost'
)
SELECT *,
       CASE WHEN direct_cost_usd <= 10000 THEN 'clean'
            WHEN direct_cost_usd > 10000 THEN 'anomaly'
            ELSE 'rejected' END AS route
FROM usd
