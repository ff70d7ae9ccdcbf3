-- Totals more than three sample standard deviations from their user's mean.
WITH scored AS (
    SELECT *, CASE WHEN stddev_samp(sum) OVER (PARTITION BY user_name) <> 0
                   THEN (sum - avg(sum) OVER (PARTITION BY user_name))
                        / stddev_samp(sum) OVER (PARTITION BY user_name) END AS z_score
    FROM zscore_transaction_totals
)
SELECT * FROM scored WHERE abs(z_score) > 3
