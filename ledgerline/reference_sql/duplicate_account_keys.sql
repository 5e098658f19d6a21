-- Account ids on more than one row.
SELECT account_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions, count(*) > 1 AS conflicting
FROM (SELECT account_id, district_id, frequency, parseddate, year, month, day, date, count(*) AS n
      FROM bank_accounts WHERE account_id IS NOT NULL GROUP BY ALL)
GROUP BY account_id
HAVING sum(n) > 1
