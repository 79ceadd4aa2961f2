-- uses: gold_dim_patient
WITH coarse AS (
    SELECT patient_key, datasource, year(dob) // 10 * 10 AS decade,
           CASE upper(trim(gender, ' '))[1] WHEN 'F' THEN 'F' WHEN 'M' THEN 'M' ELSE 'U' END AS code
    FROM gold_dim_patient
)
SELECT DISTINCT sha256('demo|' || patient_key) AS patient_token, datasource,
       if(suppressed, NULL, code) AS gender_code, if(suppressed, NULL, decade)::INT AS birth_decade, suppressed
FROM (SELECT *, count(DISTINCT patient_key) OVER (PARTITION BY datasource, code, decade) < 5 AS suppressed FROM coarse)
