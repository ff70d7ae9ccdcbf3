-- Per source, how many transactions carry each set of distinct versions ('null' listed last).
SELECT 'sale_txn' AS source_table, version_set, count(*) AS transaction_count
FROM (
    SELECT transaction_id,
           CASE WHEN count(version) = 0 THEN 'null'
                WHEN bool_or(version IS NULL) THEN array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') || ',null'
                ELSE array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') END AS version_set
    FROM sale_txn GROUP BY transaction_id
) GROUP BY version_set
UNION ALL
SELECT 'machine_rent_txn' AS source_table, version_set, count(*) AS transaction_count
FROM (
    SELECT transaction_id,
           CASE WHEN count(version) = 0 THEN 'null'
                WHEN bool_or(version IS NULL) THEN array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') || ',null'
                ELSE array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') END AS version_set
    FROM machine_rent_txn GROUP BY transaction_id
) GROUP BY version_set
UNION ALL
SELECT 'advisory_txn' AS source_table, version_set, count(*) AS transaction_count
FROM (
    SELECT transaction_id,
           CASE WHEN count(version) = 0 THEN 'null'
                WHEN bool_or(version IS NULL) THEN array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') || ',null'
                ELSE array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') END AS version_set
    FROM advisory_txn GROUP BY transaction_id
) GROUP BY version_set
UNION ALL
SELECT 'purchase_txn' AS source_table, version_set, count(*) AS transaction_count
FROM (
    SELECT transaction_id,
           CASE WHEN count(version) = 0 THEN 'null'
                WHEN bool_or(version IS NULL) THEN array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') || ',null'
                ELSE array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') END AS version_set
    FROM purchase_txn GROUP BY transaction_id
) GROUP BY version_set
UNION ALL
SELECT 'processing_txn' AS source_table, version_set, count(*) AS transaction_count
FROM (
    SELECT transaction_id,
           CASE WHEN count(version) = 0 THEN 'null'
                WHEN bool_or(version IS NULL) THEN array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') || ',null'
                ELSE array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') END AS version_set
    FROM processing_txn GROUP BY transaction_id
) GROUP BY version_set
UNION ALL
SELECT 'machine_purchase_txn' AS source_table, version_set, count(*) AS transaction_count
FROM (
    SELECT transaction_id,
           CASE WHEN count(version) = 0 THEN 'null'
                WHEN bool_or(version IS NULL) THEN array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') || ',null'
                ELSE array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') END AS version_set
    FROM machine_purchase_txn GROUP BY transaction_id
) GROUP BY version_set
UNION ALL
SELECT 'expense_txn' AS source_table, version_set, count(*) AS transaction_count
FROM (
    SELECT transaction_id,
           CASE WHEN count(version) = 0 THEN 'null'
                WHEN bool_or(version IS NULL) THEN array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') || ',null'
                ELSE array_to_string(list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)), ',') END AS version_set
    FROM expense_txn GROUP BY transaction_id
) GROUP BY version_set
