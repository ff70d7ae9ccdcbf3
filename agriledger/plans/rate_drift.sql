-- Per hub and month over all seven sources: rows, rows with a missing or non-positive rate, the
-- mean positive rate, the hub's mean over all months, the relative drift and whether it exceeds 10%.
WITH rows_ AS (
    SELECT user_id, transaction_date, currency_exchange_rate FROM sale_txn
    UNION ALL SELECT user_id, transaction_date, currency_exchange_rate FROM machine_rent_txn
    UNION ALL SELECT user_id, transaction_date, currency_exchange_rate FROM advisory_txn
    UNION ALL SELECT user_id, transaction_date, currency_exchange_rate FROM purchase_txn
    UNION ALL SELECT user_id, transaction_date, currency_exchange_rate FROM processing_txn
    UNION ALL SELECT user_id, transaction_date, currency_exchange_rate FROM machine_purchase_txn
    UNION ALL SELECT user_id, transaction_date, currency_exchange_rate FROM expense_txn
), dated AS (
    SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
           CASE WHEN currency_exchange_rate > 0 THEN currency_exchange_rate END AS good
    FROM rows_ WHERE transaction_date IS NOT NULL
), monthly AS (
    SELECT user_id, month, count(*) AS rows, count(*) FILTER (WHERE good IS NULL) AS bad_rate_rows,
           avg(good) AS mean_rate
    FROM dated GROUP BY ALL
), overall AS (
    SELECT user_id, avg(good) AS hub_mean_rate FROM dated GROUP BY user_id
)
SELECT m.user_id, m.month, m.rows, m.bad_rate_rows, m.mean_rate, o.hub_mean_rate,
       CASE WHEN o.hub_mean_rate <> 0 THEN m.mean_rate / o.hub_mean_rate - 1 END AS drift,
       coalesce(abs(CASE WHEN o.hub_mean_rate <> 0 THEN m.mean_rate / o.hub_mean_rate - 1 END) > 0.1, false) AS flagged
FROM monthly m LEFT JOIN overall o USING (user_id)
