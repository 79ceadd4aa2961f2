-- uses: npi_deliveries AS deliveries, traced_deliveries, stamped_versions
SELECT * RENAME (audit_insertdate AS inserted_date, audit_modifieddate AS updated_date, is_current AS is_current_flag)
FROM stamped_versions
