-- uses: transaction_deliveries AS deliveries, traced_deliveries, stamped_versions
SELECT * FROM stamped_versions
