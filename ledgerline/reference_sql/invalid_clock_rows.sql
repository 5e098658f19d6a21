-- Rows whose clock text is present but not a well-formed clock.
SELECT trans_id, fulltime, source_file, column_a
FROM bank_transactions
WHERE fulltime IS NOT NULL
  AND NOT regexp_full_match(fulltime, '[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*:[ \t]*[0-9]{1,9}[ \t]*')
