-- Joined rows per client: client rows times matching account rows times
-- matching transaction rows, at least one per client row.
SELECT c.client_id, count(*) AS n
FROM bank_clients c
LEFT JOIN bank_accounts a ON c.acc_id = a.account_id
LEFT JOIN bank_transactions t ON a.account_id = t.account_id
GROUP BY c.client_id
