-- Every delivered charge line with dates and amounts parsed. `recency` is 1 for the last row of its id.
SELECT COLUMNS(lambda name: name NOT LIKE '%date' AND name NOT LIKE '%amount'),
       CASE WHEN regexp_full_match(COLUMNS('.*date$'), '\d{4}-\d\d-\d\d') AND COLUMNS('.*date$') > '0001'
            THEN try_cast(COLUMNS('.*date$') AS DATE) END AS "\0",
       CASE WHEN regexp_full_match(COLUMNS('.*amount$'), '-?\d{1,12}(\.\d\d?)?')
            THEN try_cast(COLUMNS('.*amount$') AS DECIMAL(18, 2)) END AS "\0"
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY hospital, transactionid
        ORDER BY load_ts DESC, encounterid DESC, patientid DESC, providerid DESC, deptid DESC, visitdate DESC,
                 servicedate DESC, paiddate DESC, visittype DESC, amount DESC, amounttype DESC, paidamount DESC,
                 claimid DESC, payorid DESC, procedurecode DESC, icdcode DESC, lineofbusiness DESC,
                 medicaidid DESC, medicareid DESC, insertdate DESC, modifieddate DESC) AS recency
    FROM emr_transactions
)
