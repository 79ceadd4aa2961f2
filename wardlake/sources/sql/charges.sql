-- uses: typed_transactions
SELECT * FROM typed_transactions WHERE transactionid IS NOT NULL AND recency = 1
