-- Client rows whose account is null or absent.
SELECT client_id, acc_id, CASE WHEN acc_id IS NULL THEN 'null_account' ELSE 'unknown_account' END AS reason
FROM bank_clients c
WHERE acc_id IS NULL OR NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = c.acc_id)
