-- Transaction rows packed into three sections, shown by their new values.
SELECT trans_id,
       {'account_id': account_id, 'accountBalance': balance, 'bank': bank} AS accountInformation,
       {'trans_id': trans_id, 'transactionType': type, 'transactionOperation': operation,
        'transactionAmount': amount, 'transactionPurpose': k_symbol} AS transactionDetails,
       {'transactionTime': repaired, 'transactionDate': date, 'transactionDatetime': transaction_ts} AS transactionTime
FROM ({transaction_clock})
