-- Client sections left-joined to account rows on the client's account id.
SELECT c.client_id, c.accountIdentifier, c.personalDetails, c.contactDetails, c.addressDetails,
       a.account_id, a.district_id AS districtID, a.frequency, a.date AS parsedDate,
       a.account_id IS NOT NULL AS has_account
FROM ({client_sections}) c
LEFT JOIN bank_accounts a ON c.accountIdentifier = a.account_id
