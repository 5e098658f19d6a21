-- Repaired clock text: three parts of 1-9 digits (spaces or tabs around),
-- total seconds re-split into hours (never wrapped), minutes and seconds.
WITH parsed AS (
    SELECT trans_id, fulltime,
           regexp_full_match(fulltime, '[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*') AS ok,
           string_split(fulltime, ':') AS p
    FROM bank_transactions
), totals AS (
    SELECT trans_id, fulltime,
           CASE WHEN ok THEN CAST(regexp_replace(p[1], '[ \t]', '', 'g') AS BIGINT) * 3600 + CAST(regexp_replace(p[2], '[ \t]', '', 'g') AS BIGINT) * 60
                             + CAST(regexp_replace(p[3], '[ \t]', '', 'g') AS BIGINT) END AS total
    FROM parsed
)
SELECT trans_id, fulltime,
       CASE WHEN total IS NOT NULL
            THEN printf('%02d:%02d:%02d', total // 3600, (total % 3600) // 60, total % 60) END AS repaired
FROM totals
