-- uses: gold_fact_transactions, gold_dim_patient
WITH aged AS (
    SELECT *, year(servicedate) - year(dob) - (strftime(servicedate, '%m%d') < strftime(dob, '%m%d'))::INT AS years
    FROM gold_fact_transactions
    LEFT JOIN (SELECT patient_key, min(dob) AS dob, min(gender) AS gender FROM gold_dim_patient GROUP BY ALL)
        ON patient_key = fk_patientid
)
SELECT datasource,
       CASE WHEN years IS NULL OR dob > servicedate OR dob = '1900-01-01' THEN 'unknown' WHEN years <= 17 THEN '0-17'
            WHEN years <= 44 THEN '18-44' WHEN years <= 64 THEN '45-64' ELSE '65+' END AS age_band,
       CASE upper(trim(gender, ' '))[1] WHEN 'F' THEN 'F' WHEN 'M' THEN 'M' ELSE 'U' END AS gender_code,
       lower(trim(visittype, ' ')) AS visit_type, count(DISTINCT fk_patientid) AS patients,
       count(DISTINCT encounterid) AS encounters, coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS charged
FROM aged
GROUP BY ALL
