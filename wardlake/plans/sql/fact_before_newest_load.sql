-- uses: earlier_transaction_deliveries AS deliveries, traced_deliveries, stamped_versions, fact_rows
SELECT * FROM fact_rows
