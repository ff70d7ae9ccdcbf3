-- Sale lines joined with every advice session of the same customer in the 30 days before, each line once per hub and topic.
WITH advice AS (
    SELECT user_id, customer_id, CAST(transaction_date AS DATE) AS day, categories
    FROM (SELECT * FROM (SELECT DISTINCT * FROM advisory_txn)
          QUALIFY coalesce(version, 9223372036854775807) = max(coalesce(version, 9223372036854775807)) OVER (PARTITION BY transaction_id))
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), topics AS (
    SELECT user_id, customer_id, day, trim(topic, ' ') AS topic
    FROM (SELECT *, unnest(regexp_split_to_array(categories, '[,;]')) AS topic FROM advice)
    WHERE trim(topic, ' ') <> ''
), lines AS (
    SELECT row_number() OVER () AS line, customer_id, CAST(transaction_date AS DATE) AS day, net_amount / nullif(currency_exchange_rate, 0) AS usd
    FROM (SELECT * FROM (SELECT DISTINCT * FROM sale_txn)
          QUALIFY coalesce(version, 9223372036854775807) = max(coalesce(version, 9223372036854775807)) OVER (PARTITION BY transaction_id))
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), followed AS (
    SELECT DISTINCT t.user_id, t.topic, l.customer_id, l.line, l.usd
    FROM topics t JOIN lines l ON l.customer_id = t.customer_id AND l.day BETWEEN t.day AND t.day + 30
), bought AS (
    SELECT user_id, topic, count(DISTINCT customer_id) AS buyers, sum(usd) AS revenue_usd FROM followed GROUP BY 1, 2
)
SELECT t.user_id, t.topic, count(DISTINCT t.customer_id) AS advised_customers,
       coalesce(any_value(b.buyers), 0) AS buyers, coalesce(any_value(b.revenue_usd), 0) AS revenue_usd
FROM topics t LEFT JOIN bought b USING (user_id, topic)
GROUP BY t.user_id, t.topic
