-- Drop the rows at the smallest version of every transaction id (across modules) that has a version
-- above 1; rows with a null id or version are kept and do not count toward the minimum.
WITH bounds AS (
    SELECT transaction_id, min(version) AS lo, max(version) AS hi
    FROM classified_union
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT u.*
FROM classified_union AS u
LEFT JOIN bounds AS b ON u.transaction_id = b.transaction_id
WHERE u.transaction_id IS NULL OR u.version IS NULL OR b.hi IS NULL OR b.hi <= 1 OR u.version > b.lo
