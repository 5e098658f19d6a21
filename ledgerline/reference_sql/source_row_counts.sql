-- Row count of each source.
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bank_accounts
UNION ALL SELECT 'clients', CAST(count(*) AS BIGINT) FROM bank_clients
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT) FROM bank_transactions
