-- uses: claim_records
WITH named AS (
    SELECT load_ts, replace(datasource, 'hos', 'hos-') AS datasource, file_path, line_no,
           fields[list_position(names, 'Claim_ID')] AS src_claimid,
           fields[list_position(names, 'Claim_Status')] AS status,
           fields[list_position(names, 'Status_Date')] AS status_on,
           fields[list_position(names, 'Original_Claim_ID')] AS original_claimid,
           fields[list_position(names, 'Encounter_ID')] AS encounterid,
           fields[list_position(names, 'Patient_ID')] AS patientid,
           fields[list_position(names, 'Payor_ID')] AS payorid,
           fields[list_position(names, 'Procedure_Code')] AS procedurecode,
           fields[list_position(names, 'Service_Date')] AS served_on,
           fields[list_position(names, 'Claim_Date')] AS filed_on,
           fields[list_position(names, 'Claim_Amount')] AS claimed,
           fields[list_position(names, 'Paid_Amount')] AS paid,
           fields[list_position(names, 'Denial_Reason')] AS denial_reason,
           fields[list_position(names, 'Payor_Note')] AS payor_note
    FROM claim_records
),
typed AS (
    SELECT *, src_claimid || '-' || datasource AS claimid, lower(status) AS claimstatus,
           if(claimid IS NULL, line_no || ' ' || file_path, NULL) AS own_line,
           if(regexp_full_match(status_on, '\d{4}-\d\d-\d\d') AND status_on >= '0001',
              try_cast(status_on AS DATE), NULL) AS statusdate,
           if(regexp_full_match(served_on, '\d{4}-\d\d-\d\d') AND served_on >= '0001',
              try_cast(served_on AS DATE), NULL) AS servicedate,
           if(regexp_full_match(filed_on, '\d{4}-\d\d-\d\d') AND filed_on >= '0001',
              try_cast(filed_on AS DATE), NULL) AS claimdate,
           if(regexp_full_match(claimed, '-?\d{1,12}(\.\d\d?)?'), claimed, NULL)::DOUBLE AS claimamount,
           if(regexp_full_match(paid, '-?\d{1,12}(\.\d\d?)?'), paid, NULL)::DOUBLE AS paidamount
    FROM named
)
SELECT claimid, src_claimid, (row_number() OVER in_order)::INT AS version_no, claimstatus, statusdate,
       max(original_claimid) AS original_claimid, max(encounterid) AS encounterid, max(patientid) AS patientid,
       max(payorid) AS payorid, max(procedurecode) AS procedurecode, max(servicedate) AS servicedate,
       max(claimdate) AS claimdate, max(claimamount) AS claimamount, max(paidamount) AS paidamount,
       max(denial_reason) AS denial_reason, max(payor_note) AS payor_note, datasource,
       claimid IS NULL AS is_quarantined, cume_dist() OVER in_order = 1 AS is_current,
       min(load_ts) AS first_load_ts, count(*) AS deliveries
FROM typed
GROUP BY claimid, own_line, src_claimid, datasource, claimstatus, statusdate
WINDOW in_order AS (
    PARTITION BY claimid, own_line
    ORDER BY list_position(['submitted', 'pended', 'paid', 'denied'], claimstatus) NULLS FIRST,
             claimstatus NULLS FIRST, statusdate NULLS FIRST)
