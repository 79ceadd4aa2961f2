-- uses: silver_encounters
SELECT src_encounterid, datasource, count(patientid) AS patient_count
FROM silver_encounters
GROUP BY src_encounterid, datasource
