-- The twenty accounts with the most transaction rows.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, account_id) AS INTEGER) AS rank,
       account_id, CAST(count(*) AS BIGINT) AS transaction_rows
FROM bank_transactions
WHERE account_id IS NOT NULL
GROUP BY account_id
ORDER BY rank
LIMIT 20
