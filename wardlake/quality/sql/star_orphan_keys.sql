-- uses: gold_fact_transactions, gold_dim_patient, gold_dim_provider, gold_dim_department
-- uses: gold_dim_cpt_code, gold_dim_icd
WITH used AS (
    SELECT fk_column, fk_value, count(*) AS fact_rows
    FROM gold_fact_transactions
    UNPIVOT INCLUDE NULLS (fk_value FOR fk_column IN (fk_patientid, fk_providerid, fk_deptid, procedurecode, icdcode))
    GROUP BY ALL
),
offered AS (
    SELECT 'fk_patientid' AS fk_column, patient_key AS fk_value FROM gold_dim_patient
    UNION ALL SELECT 'fk_providerid', providerid FROM gold_dim_provider
    UNION ALL SELECT 'fk_deptid', dept_id FROM gold_dim_department
    UNION ALL SELECT 'procedurecode', cpt_codes FROM gold_dim_cpt_code
    UNION ALL SELECT 'icdcode', icd_code FROM gold_dim_icd
)
SELECT fk_column, fk_value,
       CASE WHEN fk_value IS NULL THEN 'missing' WHEN matches IS NULL THEN 'orphan' ELSE 'ambiguous' END AS problem,
       coalesce(matches, 0) AS dimension_rows, fact_rows
FROM used LEFT JOIN (SELECT *, count(*) AS matches FROM offered GROUP BY ALL) USING (fk_column, fk_value)
WHERE matches IS DISTINCT FROM 1
