-- Client-account rows left-joined to transactions on the account table's key.
SELECT ca.*, t.trans_id, t.accountInformation, t.transactionDetails, t.transactionTime,
       t.accountInformation IS NOT NULL AS has_transaction
FROM ({join_clients_accounts}) ca
LEFT JOIN ({transaction_sections}) t ON ca.account_id = t.accountInformation.account_id
