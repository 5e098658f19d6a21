-- Transaction rows per date-text category.
SELECT CASE WHEN date IS NULL THEN 'null'
            WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'wrong_pattern'
            WHEN try_strptime(date, '%Y-%m-%d') IS NULL THEN 'impossible_day'
            ELSE 'valid' END AS category,
       CAST(count(*) AS BIGINT) AS rows
FROM bank_transactions
GROUP BY 1
