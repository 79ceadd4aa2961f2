-- uses: silver_icd_codes
SELECT DISTINCT icd_code, icd_code_type, code_description, TIMESTAMP '2025-01-01' AS refreshed_at
FROM silver_icd_codes
WHERE is_current_flag
