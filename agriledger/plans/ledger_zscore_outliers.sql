-- Transactions whose clean USD revenue is over three sample deviations from their hub's mean.
WITH totals AS (
    SELECT user_id, transaction_category, transaction_id,
           coalesce(sum(round_even(revenue_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS revenue_usd
    FROM ledger_master
    WHERE revenue_usd IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *, CASE WHEN stddev_samp(revenue_usd) OVER (PARTITION BY user_id) <> 0
                   THEN (revenue_usd - avg(revenue_usd) OVER (PARTITION BY user_id))
                        / stddev_samp(revenue_usd) OVER (PARTITION BY user_id) END AS z_score
    FROM totals
)
SELECT * FROM scored WHERE abs(z_score) > 3
