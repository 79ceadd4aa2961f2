-- uses: charges
SELECT hospital, transactionid, min(transactionid) OVER service AS first_transactionid, patientid, servicedate,
       procedurecode, amount::DOUBLE AS amount, count(*) OVER service AS times_billed
FROM charges
WHERE patientid IS NOT NULL AND servicedate IS NOT NULL AND procedurecode IS NOT NULL AND amount > 0
WINDOW service AS (PARTITION BY hospital, patientid, servicedate, procedurecode, amount)
QUALIFY transactionid <> first_transactionid
