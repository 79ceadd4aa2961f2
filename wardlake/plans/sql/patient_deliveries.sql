-- uses: patient_rows
SELECT *, patient_key AS merge_key, list_value(UNPACK(COLUMNS(* EXCLUDE (load_ts))::VARCHAR)) AS compared
FROM (
    SELECT patientid || if(hospital = 'hosa', '-hos-a', '-hos-b') AS patient_key, patientid AS src_patientid,
           firstname, lastname, middlename, ssn, phonenumber, gender, born_on AS dob, address,
           changed_on::TIMESTAMP AS src_modifieddate, if(hospital = 'hosa', 'hos-a', 'hos-b') AS datasource,
           patientid IS NULL OR born_on IS NULL OR firstname IS NULL OR lower(firstname) = 'null' AS is_quarantined,
           load_ts
    FROM patient_rows
)
