-- uses: charges, patient_rows
SELECT charges.hospital, transactionid, charges.patientid, servicedate, changed_on AS patient_as_of, lastname, address
FROM charges
LEFT JOIN patient_rows patients
    ON patients.hospital = charges.hospital AND patients.patientid = charges.patientid AND changed_on <= servicedate
QUALIFY row_number() OVER (PARTITION BY charges.hospital, transactionid ORDER BY changed_on DESC, patients.recency) = 1
