-- Every non-key account column wrapped in an insert change record.
SELECT account_id,
       {'operation': 'INSERT', 'newValue': district_id, 'oldValue': CAST(NULL AS VARCHAR)} AS district_id,
       {'operation': 'INSERT', 'newValue': frequency, 'oldValue': CAST(NULL AS VARCHAR)} AS frequency,
       {'operation': 'INSERT', 'newValue': parseddate, 'oldValue': CAST(NULL AS DATE)} AS parseddate,
       {'operation': 'INSERT', 'newValue': year, 'oldValue': CAST(NULL AS INTEGER)} AS year,
       {'operation': 'INSERT', 'newValue': month, 'oldValue': CAST(NULL AS INTEGER)} AS month,
       {'operation': 'INSERT', 'newValue': day, 'oldValue': CAST(NULL AS INTEGER)} AS day,
       {'operation': 'INSERT', 'newValue': date, 'oldValue': CAST(NULL AS DATE)} AS date
FROM bank_accounts
