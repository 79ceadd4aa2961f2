-- uses: bronze_claims, bronze_cpt_codes, bronze_icd_codes, bronze_npi_extract
-- uses: silver_departments, silver_providers, silver_patients, silver_encounters, silver_transactions
-- uses: silver_cpt_codes, silver_icd_codes, silver_npi_extract
-- uses: gold_dim_department, gold_dim_provider, gold_dim_patient, gold_dim_cpt_code, gold_dim_icd, gold_dim_npi
-- uses: gold_fact_transactions
SELECT 'bronze_claims' AS job, count(*) AS row_count, NULL::BIGINT AS current_rows, NULL::BIGINT AS quarantined_rows
FROM bronze_claims
UNION ALL SELECT 'bronze_cpt_codes', count(*), NULL, NULL FROM bronze_cpt_codes
UNION ALL SELECT 'bronze_icd_codes', count(*), count(*) FILTER (is_current_flag), NULL FROM bronze_icd_codes
UNION ALL SELECT 'bronze_npi_extract', count(*), NULL, NULL FROM bronze_npi_extract
UNION ALL SELECT 'silver_departments', count(*), NULL, count(*) FILTER (is_quarantined) FROM silver_departments
UNION ALL SELECT 'silver_providers', count(*), NULL, count(*) FILTER (is_quarantined) FROM silver_providers
UNION ALL SELECT 'silver_patients', count(*), count(*) FILTER (is_current), count(*) FILTER (is_quarantined)
          FROM silver_patients
UNION ALL SELECT 'silver_encounters', count(*), count(*) FILTER (is_current), count(*) FILTER (is_quarantined)
          FROM silver_encounters
UNION ALL SELECT 'silver_transactions', count(*), count(*) FILTER (is_current), count(*) FILTER (is_quarantined)
          FROM silver_transactions
UNION ALL SELECT 'silver_cpt_codes', count(*), count(*) FILTER (is_current), count(*) FILTER (is_quarantined)
          FROM silver_cpt_codes
UNION ALL SELECT 'silver_icd_codes', count(*), count(*) FILTER (is_current_flag), NULL FROM silver_icd_codes
UNION ALL SELECT 'silver_npi_extract', count(*), count(*) FILTER (is_current_flag), NULL FROM silver_npi_extract
UNION ALL SELECT 'gold_dim_department', count(*), NULL, NULL FROM gold_dim_department
UNION ALL SELECT 'gold_dim_provider', count(*), NULL, NULL FROM gold_dim_provider
UNION ALL SELECT 'gold_dim_patient', count(*), NULL, NULL FROM gold_dim_patient
UNION ALL SELECT 'gold_dim_cpt_code', count(*), NULL, NULL FROM gold_dim_cpt_code
UNION ALL SELECT 'gold_dim_icd', count(*), NULL, NULL FROM gold_dim_icd
UNION ALL SELECT 'gold_dim_npi', count(*), NULL, NULL FROM gold_dim_npi
UNION ALL SELECT 'gold_fact_transactions', count(*), NULL, NULL FROM gold_fact_transactions
