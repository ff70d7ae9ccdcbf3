-- Rentals, most machines out at one moment and machine hours per hub, machine category and month.
WITH rented AS (
    SELECT row_number() OVER () AS id, user_id, category_id, start_date_time AS a,
           coalesce(end_date_time, start_date_time + to_microseconds(CAST(round(rent_hour * 3600000000) AS BIGINT))) AS b
    FROM (SELECT DISTINCT * FROM machine_rent_txn)
    QUALIFY rank() OVER (PARTITION BY transaction_id ORDER BY version DESC NULLS FIRST) = 1
), cut AS (
    SELECT id, user_id, category_id, CAST(m AS DATE) AS month, greatest(a, m) AS a, least(b, m + INTERVAL 1 MONTH) AS b
    FROM (SELECT *, unnest(generate_series(date_trunc('month', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS m
          FROM rented WHERE b > a)
), busy AS (
    SELECT s.id, s.month, count(*) AS out_now
    FROM cut s JOIN cut o ON o.user_id = s.user_id AND o.category_id IS NOT DISTINCT FROM s.category_id
        AND o.month = s.month AND o.a <= s.a AND o.b > s.a
    GROUP BY 1, 2
)
SELECT user_id, category_id, month, count(*) AS rentals, max(out_now) AS peak_machines,
       sum(date_diff('microsecond', a, b)) / 3600000000 AS machine_hours
FROM cut JOIN busy USING (id, month)
GROUP BY 1, 2, 3
