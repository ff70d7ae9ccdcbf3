-- Per hub and month: USD paid in and out over the cash-basis lines, and open amounts carried forward over
-- the months; undated lines form a row of their own.
WITH flows AS (
    SELECT user_id, date_of_transaction AS d, paid_amount_usd AS paid_in, NULL AS paid_out, NULL AS owed, NULL AS owes FROM cash_sale
    UNION ALL SELECT user_id, date_of_transaction, paid_amount_usd, NULL, NULL, NULL FROM cash_machine_rent
    UNION ALL SELECT user_id, date_of_transaction, NULL, paid_amount_usd, NULL, NULL FROM cash_purchase
    UNION ALL SELECT user_id, date_of_transaction, NULL, paid_amount_usd, NULL, NULL FROM cash_processing
    UNION ALL SELECT user_id, date_of_transaction, NULL, paid_amount_usd, NULL, NULL FROM cash_expense
    UNION ALL SELECT user_id, date_of_transaction, NULL, paid_amount_usd, NULL, NULL FROM cash_machine_purchase
    UNION ALL SELECT user_id, transaction_date, NULL, NULL, due_amount / nullif(currency_exchange_rate, 0), NULL FROM ledger_sale WHERE due_amount > 0
    UNION ALL SELECT user_id, transaction_date, NULL, NULL, due_amount / nullif(currency_exchange_rate, 0), NULL FROM ledger_machine_rent WHERE due_amount > 0
    UNION ALL SELECT user_id, transaction_date, NULL, NULL, NULL, due_amount / nullif(currency_exchange_rate, 0) FROM ledger_purchase WHERE due_amount > 0
    UNION ALL SELECT user_id, transaction_date, NULL, NULL, NULL, due_amount / nullif(currency_exchange_rate, 0) FROM ledger_machine_purchase WHERE due_amount > 0
), monthly AS (
    SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month, coalesce(sum(paid_in), 0) AS paid_in,
           coalesce(sum(paid_out), 0) AS paid_out, coalesce(sum(owed), 0) AS owed, coalesce(sum(owes), 0) AS owes
    FROM flows GROUP BY 1, 2
)
SELECT m.user_id, m.month, m.paid_in AS paid_income_usd, m.paid_out AS paid_expenditure_usd,
       m.paid_in - m.paid_out AS net_cash_usd,
       (SELECT sum(e.owed) FROM monthly e WHERE e.user_id = m.user_id AND (e.month <= m.month OR (e.month IS NULL AND m.month IS NULL))) AS receivables_usd,
       (SELECT sum(e.owes) FROM monthly e WHERE e.user_id = m.user_id AND (e.month <= m.month OR (e.month IS NULL AND m.month IS NULL))) AS payables_usd
FROM monthly m
