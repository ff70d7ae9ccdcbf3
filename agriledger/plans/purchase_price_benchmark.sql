-- Unit cost per hub, product and quarter beside the median of all hubs of the country.
WITH lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM purchase_txn)
    QUALIFY coalesce(version, 9223372036854775807) = max(coalesce(version, 9223372036854775807)) OVER (PARTITION BY transaction_id)
), hubs AS (
    SELECT country_name, product_id, unit_type, date_trunc('quarter', transaction_date)::DATE AS quarter, user_id,
           sum(quantity) AS quantity, sum(net_amount / currency_exchange_rate) / sum(quantity) AS unit_cost_usd
    FROM lines
    WHERE transaction_date IS NOT NULL AND product_id IS NOT NULL AND net_amount IS NOT NULL AND quantity > 0 AND currency_exchange_rate > 0
    GROUP BY ALL
), typical AS (
    SELECT country_name, product_id, unit_type, quarter, count(*) AS hub_count, median(unit_cost_usd) AS typical_cost_usd FROM hubs GROUP BY ALL
)
SELECT h.country_name, h.product_id, h.unit_type, h.quarter, h.user_id, h.quantity, h.unit_cost_usd, t.hub_count, t.typical_cost_usd,
       (h.unit_cost_usd - t.typical_cost_usd) * h.quantity AS overspend_usd
FROM hubs h JOIN typical t ON t.country_name IS NOT DISTINCT FROM h.country_name AND t.product_id = h.product_id
     AND t.unit_type IS NOT DISTINCT FROM h.unit_type AND t.quarter = h.quarter
