-- uses: transaction_deliveries AS deliveries, traced_deliveries, stamped_versions, fact_rows
SELECT *, TIMESTAMP '2025-01-01' AS refreshed_at FROM fact_rows
