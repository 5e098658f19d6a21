-- Rows loaded more than three days after a valid business day.
WITH days AS (
    SELECT trans_id, account_id, loaded_at,
           CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS business_day
    FROM bank_transactions
)
SELECT trans_id, account_id, business_day, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - business_day AS INTEGER) AS lag_days
FROM days
WHERE business_day IS NOT NULL
  AND CAST(timezone('UTC', loaded_at) AS DATE) - business_day > 3
