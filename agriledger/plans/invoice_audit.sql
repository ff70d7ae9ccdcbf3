-- Every line of every sale and purchase version checked against its own figures and its version's sum.
WITH lines AS (
    SELECT 'sale_txn' AS source_table, transaction_id, version, quantity, unit_price, product_amount, sub_total_amount, net_amount, paid_amount, due_amount
    FROM (SELECT DISTINCT * FROM sale_txn)
    UNION ALL
    SELECT 'purchase_txn', transaction_id, version, quantity, unit_price, product_amount, sub_total_amount, net_amount, paid_amount, due_amount
    FROM (SELECT DISTINCT * FROM purchase_txn)
), summed AS (
    SELECT *, sum(product_amount) OVER (PARTITION BY source_table, transaction_id, version) AS whole FROM lines
)
SELECT source_table, transaction_id, version, count(*) AS line_count,
       count(*) FILTER (abs(product_amount - quantity * unit_price) > 0.015) AS wrong_amounts,
       count(*) FILTER (abs(sub_total_amount - whole) > 0.015) AS wrong_sub_totals,
       count(*) FILTER (abs(due_amount - (net_amount - paid_amount)) > 0.015) AS wrong_dues
FROM summed
GROUP BY source_table, transaction_id, version
HAVING wrong_amounts + wrong_sub_totals + wrong_dues > 0
