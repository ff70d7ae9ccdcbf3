-- Every pair of different products in one sale, counted over sales.
WITH lines AS (
    SELECT DISTINCT transaction_id, product_id
    FROM (SELECT * FROM (SELECT DISTINCT * FROM sale_txn)
          QUALIFY coalesce(version, 9223372036854775807) = max(coalesce(version, 9223372036854775807)) OVER (PARTITION BY transaction_id))
    WHERE product_id IS NOT NULL
), held AS (
    SELECT product_id, count(*) AS n FROM lines GROUP BY 1
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM lines a JOIN lines b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, baskets, baskets / a.n AS share_a, baskets / b.n AS share_b,
       baskets * (SELECT count(DISTINCT transaction_id) FROM lines)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
