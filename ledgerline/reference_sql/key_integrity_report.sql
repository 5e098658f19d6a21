-- Key nulls, repeats and duplicate rows per source table.
SELECT 'bank_accounts' AS table_name, 'account_id' AS key_column,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT account_id) AS BIGINT) AS distinct_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT account_id FROM bank_accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_accounts)) AS BIGINT) AS duplicate_rows
FROM bank_accounts
UNION ALL
SELECT 'bank_clients', 'client_id', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE client_id IS NULL) AS BIGINT), CAST(count(DISTINCT client_id) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_clients)) AS BIGINT)
FROM bank_clients
UNION ALL
SELECT 'bank_clients_prior', 'client_id', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE client_id IS NULL) AS BIGINT), CAST(count(DISTINCT client_id) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT client_id FROM bank_clients_prior WHERE client_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_clients_prior)) AS BIGINT)
FROM bank_clients_prior
UNION ALL
SELECT 'bank_transactions', 'trans_id', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE trans_id IS NULL) AS BIGINT), CAST(count(DISTINCT trans_id) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT trans_id FROM bank_transactions WHERE trans_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions)) AS BIGINT)
FROM bank_transactions
