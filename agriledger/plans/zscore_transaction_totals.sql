-- Line count (non-null amounts) and USD total per user, day and transaction id of the workbook rows.
SELECT user_name, date_of_transaction, transaction_id, count(usd_net_amount) AS count,
       coalesce(sum(usd_net_amount), 0) AS sum
FROM usd_workbook_rows
WHERE user_name IS NOT NULL AND date_of_transaction IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY ALL
