-- Timestamp of a strict yyyy-MM-dd business day at the repaired clock, UTC;
-- null for invalid days and for clocks of 24 hours or more.
WITH parsed AS (
    SELECT trans_id, date, fulltime,
           regexp_full_match(fulltime, '[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*') AS ok,
           string_split(fulltime, ':') AS p,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS day
    FROM bank_transactions
), totals AS (
    SELECT trans_id, date, day,
           CASE WHEN ok THEN CAST(regexp_replace(p[1], '[ \t]', '', 'g') AS BIGINT) * 3600 + CAST(regexp_replace(p[2], '[ \t]', '', 'g') AS BIGINT) * 60
                             + CAST(regexp_replace(p[3], '[ \t]', '', 'g') AS BIGINT) END AS total
    FROM parsed
)
SELECT trans_id, date,
       CASE WHEN total IS NOT NULL
            THEN printf('%02d:%02d:%02d', total // 3600, (total % 3600) // 60, total % 60) END AS repaired,
       CASE WHEN total < 86400 THEN day + to_seconds(total) END AS transaction_ts
FROM totals
