-- uses: bronze_cpt_codes
SELECT *, TIMESTAMP '2025-01-01' AS refreshed_at
FROM bronze_cpt_codes
WHERE cpt_codes IS NOT NULL AND procedure_code_descriptions IS NOT NULL
