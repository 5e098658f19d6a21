-- Join coverage of the event job, one row.
SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM ({joined_row_counts})) AS events,
    (SELECT CAST(sum(n) AS BIGINT) FROM ({joined_row_counts})) AS elements,
    (SELECT CAST(max(n) AS INTEGER) FROM ({joined_row_counts})) AS longest,
    (SELECT CAST(count(*) AS BIGINT) FROM ({clients_without_account})) AS clients_without_account,
    (SELECT CAST(count(*) AS BIGINT) FROM bank_clients c
      WHERE EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = c.acc_id)
        AND NOT EXISTS (SELECT 1 FROM bank_transactions t WHERE t.account_id = c.acc_id)) AS clients_without_transactions,
    (SELECT CAST(count(*) AS BIGINT) FROM ({orphan_transactions})) AS transactions_without_event
