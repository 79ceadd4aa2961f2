-- uses: typed_encounters
WITH daily AS (
    SELECT *, [patientid, encountertype, providerid, departmentid, procedurecode] AS details
    FROM typed_encounters
    WHERE encounterid IS NOT NULL AND modifieddate IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY hospital, encounterid, modifieddate)
),
starts AS (
    SELECT * FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY hospital, encounterid ORDER BY modifieddate)
)
SELECT hospital, encounterid, (row_number() OVER in_order)::INT AS version_no, modifieddate AS valid_from,
       lead(modifieddate) OVER in_order AS valid_to, patientid, encountertype, providerid, departmentid, procedurecode
FROM starts
WINDOW in_order AS (PARTITION BY hospital, encounterid ORDER BY modifieddate)
