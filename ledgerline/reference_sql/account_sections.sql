-- Account rows as insert change records of district, frequency and opening day.
SELECT account_id,
       {'operation': 'INSERT', 'newValue': district_id, 'oldValue': CAST(NULL AS VARCHAR)} AS districtID,
       {'operation': 'INSERT', 'newValue': frequency, 'oldValue': CAST(NULL AS VARCHAR)} AS frequency,
       {'operation': 'INSERT', 'newValue': date, 'oldValue': CAST(NULL AS DATE)} AS parsedDate
FROM bank_accounts
