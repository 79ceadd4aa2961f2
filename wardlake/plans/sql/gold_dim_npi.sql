-- uses: silver_npi_extract
SELECT npi_id, first_name, last_name, position, organisation_name, last_updated,
       TIMESTAMP '2025-01-01' AS refreshed_at
FROM silver_npi_extract
WHERE is_current_flag
