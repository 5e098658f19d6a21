-- Transactions with their repaired clock text and derived timestamp (UTC;
-- null for invalid days and clocks of 24 hours or more).
WITH parsed AS (
    SELECT t.*,
           regexp_full_match(fulltime, '[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*') AS clock_ok,
           string_split(fulltime, ':') AS clock_parts,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS business_day
    FROM bank_transactions t
), totals AS (
    SELECT *, CASE WHEN clock_ok THEN CAST(regexp_replace(clock_parts[1], '[ \t]', '', 'g') AS BIGINT) * 3600
                                    + CAST(regexp_replace(clock_parts[2], '[ \t]', '', 'g') AS BIGINT) * 60
                                    + CAST(regexp_replace(clock_parts[3], '[ \t]', '', 'g') AS BIGINT) END AS clock_seconds
    FROM parsed
)
SELECT *,
       CASE WHEN clock_seconds IS NOT NULL
            THEN printf('%02d:%02d:%02d', clock_seconds // 3600, (clock_seconds % 3600) // 60, clock_seconds % 60) END AS repaired,
       CASE WHEN clock_seconds < 86400 THEN business_day + to_seconds(clock_seconds) END AS transaction_ts
FROM totals
