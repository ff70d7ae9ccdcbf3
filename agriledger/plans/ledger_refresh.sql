-- Load report of the full refresh: rows of each written table.
SELECT 'master_data_global' AS target_table, (SELECT count(*) FROM ledger_master) AS row_count
UNION ALL SELECT 'anomaly_global', (SELECT count(*) FROM ledger_anomalies)
UNION ALL SELECT 'finance_global', (SELECT count(*) FROM finance_mart)
UNION ALL SELECT 'client_global', (SELECT count(*) FROM client_mart)
