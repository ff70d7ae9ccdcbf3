-- Units sold laid over units supplied, per hub and product: a month's cost is its overlap with each day's supply.
WITH latest AS (
    SELECT 'sale' AS kind, user_id, product_id, transaction_date, quantity, cogs_amount AS amount
    FROM (SELECT DISTINCT * FROM sale_txn)
    QUALIFY coalesce(version, 9223372036854775807) = max(coalesce(version, 9223372036854775807)) OVER (PARTITION BY transaction_id)
    UNION ALL
    SELECT 'supply', user_id, product_id, transaction_date, quantity, net_amount FROM (SELECT DISTINCT * FROM purchase_txn)
    QUALIFY coalesce(version, 9223372036854775807) = max(coalesce(version, 9223372036854775807)) OVER (PARTITION BY transaction_id)
    UNION ALL
    SELECT 'supply', user_id, product_id, transaction_date, quantity, total_amount FROM (SELECT DISTINCT * FROM machine_purchase_txn)
    QUALIFY coalesce(version, 9223372036854775807) = max(coalesce(version, 9223372036854775807)) OVER (PARTITION BY transaction_id)
    UNION ALL
    SELECT 'supply', user_id, product_id, transaction_date, quantity, production_cost FROM (SELECT DISTINCT * FROM processing_txn)
    QUALIFY coalesce(version, 9223372036854775807) = max(coalesce(version, 9223372036854775807)) OVER (PARTITION BY transaction_id)
), moved AS (
    SELECT kind, user_id, product_id, CAST(transaction_date AS DATE) AS day, round(quantity, 6)::DECIMAL(28, 6) AS quantity, amount
    FROM latest
    WHERE transaction_date IS NOT NULL AND product_id IS NOT NULL AND round(quantity, 6) > 0 AND (kind = 'sale' OR amount IS NOT NULL)
), lots AS (
    SELECT user_id, product_id, day, sum(quantity) AS quantity, sum(amount) / sum(quantity) AS unit_cost,
           sum(sum(quantity)) OVER (PARTITION BY user_id, product_id ORDER BY day) AS until
    FROM moved WHERE kind = 'supply' GROUP BY 1, 2, 3
), months AS (
    SELECT user_id, product_id, date_trunc('month', day)::DATE AS month, sum(quantity) AS quantity, coalesce(sum(amount), 0) AS booked_cost,
           sum(sum(quantity)) OVER (PARTITION BY user_id, product_id ORDER BY date_trunc('month', day)::DATE) AS until
    FROM moved WHERE kind = 'sale' GROUP BY 1, 2, 3
), shared AS (
    SELECT m.user_id, m.product_id, m.month, unit_cost,
           least(m.until, l.until) - greatest(m.until - m.quantity, l.until - l.quantity) AS units
    FROM months m JOIN lots l ON l.user_id = m.user_id AND l.product_id = m.product_id
         AND l.until > m.until - m.quantity AND l.until - l.quantity < m.until
), costs AS (
    SELECT user_id, product_id, month, sum(units) AS units, sum(units::DOUBLE * unit_cost) AS cost FROM shared GROUP BY 1, 2, 3
)
SELECT m.user_id, m.product_id, m.month, m.quantity::DOUBLE AS sold_quantity, coalesce(c.units, 0)::DOUBLE AS costed_quantity,
       coalesce(c.cost, 0) AS fifo_cost, m.booked_cost
FROM months m LEFT JOIN costs c USING (user_id, product_id, month)
