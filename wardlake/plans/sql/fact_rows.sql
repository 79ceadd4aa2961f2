-- The fact rows of `stamped_versions`, which the using query provides.
SELECT transactionid, src_transactionid, encounterid, patientid || '-' || datasource AS fk_patientid,
       if(datasource = 'hos-a', 'H1-', 'H2-') || providerid AS fk_providerid,
       deptid || '-' || datasource AS fk_deptid, icdcode, procedurecode, visittype, servicedate, paiddate, amount,
       paidamount, amounttype, claimid, datasource
FROM stamped_versions
WHERE is_current AND NOT is_quarantined
