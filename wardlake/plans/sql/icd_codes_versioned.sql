-- uses: bronze_icd_codes
WITH listed AS (
    SELECT icd_code, inserted_date, min(code_description) AS code_description,
           dense_rank() OVER (ORDER BY inserted_date) AS step
    FROM bronze_icd_codes
    GROUP BY icd_code, inserted_date
),
runs AS (
    SELECT icd_code, code_description, min(inserted_date) AS valid_from, max(step) + 1 AS next_step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY icd_code, code_description ORDER BY step) AS run FROM listed)
    GROUP BY icd_code, code_description, run
)
SELECT icd_code, valid_from, valid_to, code_description, valid_to IS NULL AS is_current,
       CASE WHEN EXISTS (FROM listed WHERE icd_code = runs.icd_code AND step = next_step) THEN 'changed'
            WHEN valid_to IS NOT NULL THEN 'removed' END AS end_reason
FROM runs LEFT JOIN (SELECT DISTINCT step AS next_step, inserted_date AS valid_to FROM listed) USING (next_step)
