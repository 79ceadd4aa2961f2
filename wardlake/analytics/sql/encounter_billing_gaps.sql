-- uses: charges, encounters
SELECT hospital, encounterid,
       CASE WHEN count(transactionid) = 0 THEN 'unbilled' WHEN count(encounters.recency) = 0 THEN 'no_encounter'
            WHEN bool_or(charges.patientid <> encounters.patientid) THEN 'patient_mismatch' END AS gap,
       encounterdate, count(transactionid) AS charge_lines, coalesce(sum(amount), 0)::DOUBLE AS charged
FROM encounters FULL JOIN charges USING (hospital, encounterid)
WHERE encounterid IS NOT NULL
GROUP BY ALL
HAVING gap IS NOT NULL
