-- Latest row per transaction id.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC, source_file DESC, column_a DESC) AS rn
      FROM bank_transactions)
WHERE rn = 1
