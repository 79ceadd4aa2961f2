-- uses: bronze_claims
WITH records AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_(Date|Amount)$')),
           CASE WHEN regexp_full_match(COLUMNS('.*_Date$'), '\d{4}-\d\d-\d\d') AND COLUMNS('.*_Date$') > '0001'
                THEN try_cast(COLUMNS('.*_Date$') AS DATE) END AS "\0",
           CASE WHEN regexp_full_match(COLUMNS('.*_Amount$'), '-?\d{1,12}(\.\d\d?)?')
                THEN try_cast(COLUMNS('.*_Amount$') AS DECIMAL(18, 2)) END AS "\0"
    FROM bronze_claims
)
SELECT datasource, Claim_ID AS claim_id, max(Original_Claim_ID) AS original_claim_id,
       max(Encounter_ID) AS encounter_id, max(Patient_ID) AS patient_id, max(Payor_ID) AS payor_id,
       max(Procedure_Code) AS procedure_code, max(Service_Date) AS service_date, max(Claim_Date) AS claim_date,
       max(Claim_Amount) AS claim_amount, max(Paid_Amount) AS paid_amount, max(Denial_Reason) AS denial_reason,
       CASE WHEN 'denied' IN list(lower(Claim_Status)) THEN 'denied'
            WHEN 'paid' IN list(lower(Claim_Status)) THEN 'paid' ELSE 'open' END AS outcome,
       min(Status_Date) FILTER (lower(Claim_Status) = 'denied') AS denied_on,
       min(Status_Date) FILTER (lower(Claim_Status) = 'paid') AS paid_on
FROM records
WHERE datasource IS NOT NULL AND Claim_ID IS NOT NULL
GROUP BY datasource, Claim_ID
