-- Accounts with no transaction rows, their row count and holders.
SELECT a.account_id, CAST(count(*) AS BIGINT) AS account_rows,
       (SELECT CAST(count(DISTINCT c.client_id) AS BIGINT) FROM bank_clients c WHERE c.acc_id = a.account_id) AS holders
FROM bank_accounts a
WHERE a.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_transactions t WHERE t.account_id = a.account_id)
GROUP BY a.account_id
