-- One row per known customer over all income lines: latest known contact, activity, USD revenue and USD still owed.
WITH lines AS (
    SELECT * FROM ledger_income WHERE customer_id <> 'None'
), names AS (
    SELECT customer_id, customer_name FROM lines WHERE customer_name <> 'None'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC NULLS LAST, customer_name DESC) = 1
), mobiles AS (
    SELECT customer_id, customer_mobile FROM lines WHERE customer_mobile <> 'None'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC NULLS LAST, customer_mobile DESC) = 1
), sums AS (
    SELECT customer_id, count(DISTINCT user_id) AS hub_count,
           count(DISTINCT (transaction_category, transaction_id)) AS transaction_count,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           coalesce(sum(revenue_usd), 0) AS revenue_usd,
           coalesce(sum(due_amount / nullif(currency_exchange_rate, 0)) FILTER (due_amount > 0), 0) AS open_due_usd
    FROM lines GROUP BY 1
)
SELECT customer_id, customer_name, customer_mobile, hub_count, transaction_count, first_date, last_date, revenue_usd, open_due_usd
FROM sums LEFT JOIN names USING (customer_id) LEFT JOIN mobiles USING (customer_id)
