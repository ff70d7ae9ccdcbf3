-- The ten customers with the most clean USD revenue per hub, ties by customer id.
WITH revenue AS (
    SELECT user_id, customer_id,
           coalesce(sum(round_even(revenue_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS revenue_usd
    FROM ledger_master
    WHERE customer_id IS NOT NULL AND customer_id <> 'None'
    GROUP BY ALL
)
SELECT user_id, customer_id, revenue_usd,
       row_number() OVER (PARTITION BY user_id ORDER BY revenue_usd DESC, customer_id ASC) AS rank
FROM revenue
QUALIFY rank <= 10
