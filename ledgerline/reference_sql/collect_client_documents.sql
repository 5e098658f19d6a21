-- Document elements, one row per joined row, with each element's place in
-- its client's order: account id, transaction time, transaction id, then
-- the whole element field by field (a missing section before a present one),
-- nulls first at every level.
SELECT client_id,
       CAST(row_number() OVER (
           PARTITION BY client_id
           ORDER BY accountIdentifier NULLS FIRST,
                    transactionTime.transactionDatetime NULLS FIRST,
                    transactionDetails.trans_id NULLS FIRST,
                    accountIdentifier NULLS FIRST,
                    personalDetails.sex NULLS FIRST,
                    personalDetails.birthdate NULLS FIRST,
                    personalDetails.age NULLS FIRST,
                    personalDetails.social NULLS FIRST,
                    personalDetails.name.firstName NULLS FIRST,
                    personalDetails.name.middleName NULLS FIRST,
                    personalDetails.name.lastName NULLS FIRST,
                    contactDetails.phone NULLS FIRST,
                    contactDetails.email NULLS FIRST,
                    addressDetails.address_1 NULLS FIRST,
                    addressDetails.address_2 NULLS FIRST,
                    addressDetails.city NULLS FIRST,
                    addressDetails.state NULLS FIRST,
                    addressDetails.zipcode NULLS FIRST,
                    addressDetails.district_id NULLS FIRST,
                    has_account,
                    frequency NULLS FIRST,
                    has_account,
                    parsedDate NULLS FIRST,
                    has_transaction,
                    accountInformation.account_id NULLS FIRST,
                    accountInformation.accountBalance NULLS FIRST,
                    accountInformation.bank NULLS FIRST,
                    has_transaction,
                    transactionDetails.trans_id NULLS FIRST,
                    transactionDetails.transactionType NULLS FIRST,
                    transactionDetails.transactionOperation NULLS FIRST,
                    transactionDetails.transactionAmount NULLS FIRST,
                    transactionDetails.transactionPurpose NULLS FIRST,
                    has_transaction,
                    transactionTime.transactionTime NULLS FIRST,
                    transactionTime.transactionDate NULLS FIRST,
                    transactionTime.transactionDatetime NULLS FIRST
       ) - 1 AS INTEGER) AS pos,
       accountIdentifier, personalDetails, contactDetails, addressDetails,
       CASE WHEN has_account THEN frequency END AS frequency,
       CASE WHEN has_account THEN parsedDate END AS parsedDate,
       accountInformation, transactionDetails, transactionTime, has_account, has_transaction
FROM ({join_account_transactions})
