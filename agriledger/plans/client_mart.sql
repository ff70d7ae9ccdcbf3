-- Daily client counts per hub over master lines with a customer id ('None' counts as one customer).
SELECT country_name, parent_name, user_type, user_region, user_name, user_id, transaction_date,
       count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT customer_mobile) AS mobile_count,
       count(customer_gender) AS gender_count,
       count(DISTINCT customer_id) AS customer_count
FROM ledger_master
WHERE customer_id IS NOT NULL
  AND country_name IS NOT NULL AND parent_name IS NOT NULL AND user_type IS NOT NULL
  AND user_region IS NOT NULL AND user_name IS NOT NULL AND user_id IS NOT NULL
  AND transaction_date IS NOT NULL
GROUP BY ALL
