-- Transaction rows per clock category.
WITH parsed AS (
    SELECT fulltime,
           regexp_full_match(fulltime, '[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*') AS ok,
           string_split(fulltime, ':') AS p
    FROM bank_transactions
), parts AS (
    SELECT fulltime, ok,
           CASE WHEN ok THEN CAST(regexp_replace(p[1], '[ \t]', '', 'g') AS BIGINT) END AS h,
           CASE WHEN ok THEN CAST(regexp_replace(p[2], '[ \t]', '', 'g') AS BIGINT) END AS m,
           CASE WHEN ok THEN CAST(regexp_replace(p[3], '[ \t]', '', 'g') AS BIGINT) END AS s
    FROM parsed
)
SELECT CASE WHEN fulltime IS NULL THEN 'null'
            WHEN NOT ok THEN 'invalid'
            WHEN (h * 3600 + m * 60 + s) // 3600 >= 24 THEN 'beyond_day'
            WHEN m >= 60 OR s >= 60 THEN 'carried'
            ELSE 'in_range' END AS category,
       CAST(count(*) AS BIGINT) AS rows
FROM parts
GROUP BY 1
