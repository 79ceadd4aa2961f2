-- uses: silver_patients
SELECT patient_key, count(*) AS version_count FROM silver_patients GROUP BY patient_key
