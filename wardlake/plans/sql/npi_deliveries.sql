-- uses: bronze_npi_extract
SELECT * RENAME (refreshed_at AS load_ts), npi_id AS merge_key,
       [first_name, last_name, position, organisation_name, last_updated] AS compared
FROM bronze_npi_extract
