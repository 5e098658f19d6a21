-- Accounts no client holds, with their transaction rows.
SELECT a.account_id,
       (SELECT CAST(count(*) AS BIGINT) FROM bank_transactions t WHERE t.account_id = a.account_id) AS transaction_rows
FROM (SELECT DISTINCT account_id FROM bank_accounts WHERE account_id IS NOT NULL) a
WHERE NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.acc_id = a.account_id)
