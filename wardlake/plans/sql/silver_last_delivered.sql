SELECT hospital, * EXCLUDE (hospital, load_ts)
FROM emr_transactions
WHERE transactionid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hospital, transactionid
    ORDER BY load_ts DESC, encounterid DESC, patientid DESC, providerid DESC, deptid DESC, visitdate DESC,
             servicedate DESC, paiddate DESC, visittype DESC, amount DESC, amounttype DESC, paidamount DESC,
             claimid DESC, payorid DESC, procedurecode DESC, icdcode DESC, lineofbusiness DESC, medicaidid DESC,
             medicareid DESC, insertdate DESC, modifieddate DESC) = 1
