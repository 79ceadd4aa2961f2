-- uses: transaction_deliveries
SELECT * FROM transaction_deliveries QUALIFY load_ts < max(load_ts) OVER ()
