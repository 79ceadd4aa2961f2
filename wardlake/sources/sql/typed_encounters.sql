-- Every delivered encounter with dates parsed. `recency` is 1 for the last row of its id.
SELECT COLUMNS(lambda name: name NOT LIKE '%date'),
       CASE WHEN regexp_full_match(COLUMNS('.*date$'), '\d{4}-\d\d-\d\d') AND COLUMNS('.*date$') > '0001'
            THEN try_cast(COLUMNS('.*date$') AS DATE) END AS "\0"
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY hospital, encounterid
        ORDER BY load_ts DESC, patientid DESC, encounterdate DESC, encountertype DESC, providerid DESC,
                 departmentid DESC, procedurecode DESC, inserteddate DESC, modifieddate DESC) AS recency
    FROM emr_encounters
)
