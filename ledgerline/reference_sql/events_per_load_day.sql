-- Events that each load day's batch republishes, sized by all rows loaded up to that day.
WITH batches AS (
    SELECT account_id, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day
    FROM bank_transactions
    WHERE loaded_at IS NOT NULL
), touched AS (
    SELECT DISTINCT b.load_day, c.client_id
    FROM batches b
    JOIN bank_accounts a ON a.account_id = b.account_id
    JOIN bank_clients c ON c.acc_id = b.account_id
), sized AS (
    SELECT t.load_day, t.client_id, count(*) AS n
    FROM touched t
    JOIN bank_clients c ON c.client_id IS NOT DISTINCT FROM t.client_id
    LEFT JOIN bank_accounts a ON a.account_id = c.acc_id
    LEFT JOIN batches b ON b.account_id = a.account_id AND b.load_day <= t.load_day
    GROUP BY t.load_day, t.client_id
)
SELECT d.load_day, d.transaction_rows,
       CAST(coalesce(s.events, 0) AS BIGINT) AS events,
       CAST(coalesce(s.elements, 0) AS BIGINT) AS elements
FROM (SELECT load_day, count(*) AS transaction_rows FROM batches GROUP BY load_day) d
LEFT JOIN (SELECT load_day, count(*) AS events, sum(n) AS elements FROM sized GROUP BY load_day) s
    ON s.load_day = d.load_day
