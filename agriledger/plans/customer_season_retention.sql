-- Customers of each hub's seasonal cohort with a line in each later season, and their share of the cohort.
WITH lines AS (
    SELECT DISTINCT user_id, customer_id,
           CAST(CASE WHEN month(transaction_date) >= 10 THEN make_date(year(transaction_date), 10, 1)
                     WHEN month(transaction_date) >= 7 THEN make_date(year(transaction_date), 7, 1)
                     WHEN month(transaction_date) >= 4 THEN make_date(year(transaction_date), 4, 1)
                     ELSE make_date(year(transaction_date) - 1, 10, 1) END AS DATE) AS season
    FROM ledger_income WHERE customer_id <> 'None' AND transaction_date IS NOT NULL
), cohorts AS (
    SELECT user_id, customer_id, min(season) AS cohort_season FROM lines GROUP BY 1, 2
), sizes AS (
    SELECT user_id, cohort_season, count(*) AS cohort_size FROM cohorts GROUP BY 1, 2
)
SELECT user_id, cohort_season, season, count(*) AS customers, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM lines JOIN cohorts USING (user_id, customer_id) JOIN sizes USING (user_id, cohort_season)
GROUP BY 1, 2, 3
