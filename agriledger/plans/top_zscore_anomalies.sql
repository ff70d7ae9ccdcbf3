-- The first five anomalies by user, day and transaction id.
SELECT * FROM zscore_anomalies ORDER BY user_name, date_of_transaction, transaction_id LIMIT 5
