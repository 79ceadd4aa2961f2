-- uses: typed_transactions
SELECT *, transactionid AS merge_key, list_value(UNPACK(COLUMNS(* EXCLUDE (load_ts))::VARCHAR)) AS compared
FROM (
    SELECT transactionid || if(hospital = 'hosa', '-hos-a', '-hos-b') AS transactionid,
           transactionid AS src_transactionid, encounterid, patientid, providerid, deptid, visitdate, servicedate,
           paiddate, visittype, amount::DOUBLE AS amount, amounttype, paidamount::DOUBLE AS paidamount, claimid,
           payorid, procedurecode, icdcode, lineofbusiness, medicaidid, medicareid, insertdate AS src_insertdate,
           modifieddate AS src_modifieddate, if(hospital = 'hosa', 'hos-a', 'hos-b') AS datasource,
           transactionid IS NULL OR encounterid IS NULL OR patientid IS NULL OR visitdate IS NULL AS is_quarantined,
           load_ts
    FROM typed_transactions
)
