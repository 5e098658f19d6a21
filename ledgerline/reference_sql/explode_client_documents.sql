-- Flat view of documents: the element columns consumers read.
SELECT client_id, pos, accountIdentifier AS account_id, frequency, parsedDate AS parsed_date,
       transactionDetails.trans_id AS trans_id, transactionDetails.transactionAmount AS amount,
       accountInformation.accountBalance AS balance, transactionTime.transactionTime AS transaction_time,
       transactionTime.transactionDatetime AS transaction_ts
FROM ({collect_client_documents})
