-- One branch per hub: the smallest non-null branch among its rows.
SELECT user_id, min(branch) AS branch FROM hub_users GROUP BY user_id
