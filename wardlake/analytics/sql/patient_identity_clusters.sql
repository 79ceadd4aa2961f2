-- uses: patient_rows
WITH RECURSIVE
evidence AS (
    SELECT DISTINCT patientid || if(hospital = 'hosa', '-hos-a', '-hos-b') AS patient_key, born_on,
           regexp_replace(ssn, '[^0-9]', '', 'g') AS number, regexp_replace(phonenumber, '[^0-9]', '', 'g') AS phone
    FROM patient_rows
    WHERE patientid IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.patient_key AS here, b.patient_key AS there FROM evidence a JOIN evidence b USING (number)
    WHERE length(number) = 9 AND number <> '000000000'
    UNION
    SELECT a.patient_key, b.patient_key FROM evidence a JOIN evidence b USING (phone, born_on)
    WHERE length(phone) = 10 AND born_on <> '1900-01-01'
),
reach AS (
    SELECT patient_key, patient_key AS other FROM evidence
    UNION
    SELECT patient_key, there FROM reach JOIN links ON here = other
)
SELECT patient_key, min(other) AS person_key, count(*) AS person_records FROM reach GROUP BY patient_key
