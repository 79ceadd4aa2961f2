-- uses: silver_patients
SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address,
       datasource, inserted_date AS valid_from, if(is_current, NULL, modified_date) AS valid_to
FROM silver_patients
WHERE NOT is_quarantined AND inserted_date <= '2024-08-15' AND (is_current OR modified_date > '2024-08-15')
