-- uses: bronze_cpt_codes
SELECT *, cpt_codes IS NULL OR procedure_code_descriptions IS NULL AS is_quarantined,
       TIMESTAMP '2025-01-01' AS audit_insertdate, TIMESTAMP '2025-01-01' AS audit_modifieddate, true AS is_current
FROM bronze_cpt_codes
