-- Accounts with two or more distinct holders.
SELECT acc_id AS account_id, CAST(count(DISTINCT client_id) AS BIGINT) AS holders,
       list_sort(list_distinct(list(client_id))) AS client_ids
FROM bank_clients
WHERE acc_id IS NOT NULL AND client_id IS NOT NULL
GROUP BY acc_id
HAVING count(DISTINCT client_id) >= 2
