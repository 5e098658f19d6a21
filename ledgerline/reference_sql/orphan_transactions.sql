-- Transaction rows that reach no event, with the reason.
SELECT trans_id, account_id,
       CASE WHEN account_id IS NULL THEN 'null_account'
            WHEN NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = t.account_id) THEN 'unknown_account'
            ELSE 'unheld_account' END AS reason
FROM bank_transactions t
WHERE account_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = t.account_id)
   OR NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.acc_id = t.account_id)
