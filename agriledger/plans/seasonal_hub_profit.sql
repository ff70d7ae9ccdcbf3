-- Seasonal revenue and floored profit per franchisee and hub.
SELECT franchisee, user_id, season, coalesce(sum(revenue_usd), 0) AS revenue_usd,
       coalesce(sum(profit_usd_v2), 0) AS profit_usd_v2, count(*) AS row_count
FROM classified_master
WHERE season IS NOT NULL
GROUP BY ALL
