-- Yearly expense totals per transaction for 2022: identical projected rows once,
-- sums and mean rate per group, USD to 4 dp half-to-even, then the latest version's group per transaction.
WITH projected AS (
    SELECT DISTINCT country_name, parent_name, user_region, user_type, user_name, coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id, business_category, expense_category, transaction_date, coalesce(CAST(transaction_id AS VARCHAR), 'None') AS transaction_id, version, total_amount AS __sum_net_amount, currency_exchange_rate
    FROM expense_txn
    WHERE transaction_date >= TIMESTAMP '2022-01-01' AND transaction_date < TIMESTAMP '2023-01-01'
), grouped AS (
    SELECT country_name, parent_name, user_region, user_type, user_name, user_id, business_category, expense_category, transaction_date, transaction_id, version, coalesce(sum(__sum_net_amount), 0) AS net_amount, avg(currency_exchange_rate) AS currency_exchange_rate
    FROM projected
    WHERE country_name IS NOT NULL AND parent_name IS NOT NULL AND user_region IS NOT NULL AND user_type IS NOT NULL AND user_name IS NOT NULL AND user_id IS NOT NULL AND business_category IS NOT NULL AND expense_category IS NOT NULL AND transaction_date IS NOT NULL AND transaction_id IS NOT NULL AND version IS NOT NULL
    GROUP BY ALL
), derived AS (
    SELECT *, round_even(CASE WHEN currency_exchange_rate <> 0 THEN net_amount / currency_exchange_rate END * 10000, 0) / 10000 AS net_amount_usd, 'Expense' AS transaction_category, 'Farmer''s Hub' AS market_type
    FROM grouped
)
SELECT country_name, parent_name, user_region, user_type, user_name, user_id, business_category, expense_category, transaction_date, transaction_id, version, net_amount, currency_exchange_rate, net_amount_usd, market_type, transaction_category
FROM derived
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY country_name DESC NULLS FIRST,
        parent_name DESC NULLS FIRST,
        user_id DESC NULLS FIRST,
        version DESC NULLS FIRST,
        user_region DESC NULLS FIRST,
        user_type DESC NULLS FIRST,
        user_name DESC NULLS FIRST,
        business_category DESC NULLS FIRST,
        expense_category DESC NULLS FIRST,
        transaction_date DESC NULLS FIRST) = 1
