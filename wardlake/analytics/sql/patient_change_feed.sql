-- uses: patient_rows
WITH kept AS (
    SELECT * FROM patient_rows
    WHERE patientid IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY hospital, patientid, load_ts)
)
SELECT hospital, patientid, load_ts, column_name, lag(load_ts) OVER in_order AS previous_load_ts,
       lag(new_value) OVER in_order AS old_value, new_value
FROM kept UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (firstname, lastname, middlename, ssn, phonenumber, gender, dob, address))
WINDOW in_order AS (PARTITION BY hospital, patientid, column_name ORDER BY load_ts)
QUALIFY previous_load_ts IS NOT NULL AND old_value IS DISTINCT FROM new_value
