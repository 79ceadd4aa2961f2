-- uses: patient_rows, typed_encounters, typed_transactions
WITH checked AS (
    SELECT 'patients' AS tablename, hospital, load_ts, patientid AS id,
           [if(patientid IS NULL, 'patientid', NULL), if(born_on IS NULL, 'dob', NULL),
            if(firstname IS NULL OR lower(firstname) = 'null', 'firstname', NULL)] AS failed
    FROM patient_rows
    UNION ALL
    SELECT 'encounters', hospital, load_ts, encounterid,
           [if(encounterid IS NULL, 'encounterid', NULL), if(patientid IS NULL, 'patientid', NULL)]
    FROM typed_encounters
    UNION ALL
    SELECT 'transactions', hospital, load_ts, transactionid,
           [if(transactionid IS NULL, 'transactionid', NULL), if(encounterid IS NULL, 'encounterid', NULL),
            if(patientid IS NULL, 'patientid', NULL), if(visitdate IS NULL, 'visitdate', NULL)]
    FROM typed_transactions
),
failures AS (
    SELECT *, unnest(failed) AS failed_column, EXISTS (
        FROM checked later
        WHERE later.tablename = checked.tablename AND later.hospital = checked.hospital AND later.id = checked.id
          AND later.load_ts > checked.load_ts AND list_count(later.failed) = 0) AS repaired
    FROM checked
)
SELECT tablename, hospital, load_ts, failed_column, count(*) AS failed_rows, count(*) FILTER (repaired) AS repaired_rows
FROM failures
WHERE failed_column IS NOT NULL
GROUP BY ALL
