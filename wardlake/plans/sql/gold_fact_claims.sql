-- uses: claims
SELECT claim_id || '-' || tag AS claim_key, claim_id AS claimid, original_claim_id || '-' || tag AS replaces_claim_key,
       encounter_id || '-' || tag AS fk_encounterid, patient_id || '-' || tag AS fk_patientid, payor_id AS payorid,
       if(length(procedure_code) < 5, lpad(procedure_code, 5, '0'), procedure_code) AS cpt_code,
       service_date, claim_date, outcome, if(outcome = 'denied', denied_on, paid_on) AS decided_on,
       (claim_date - service_date)::INTEGER AS days_to_file, (decided_on - claim_date)::INTEGER AS days_to_decide,
       claim_amount::DOUBLE AS claim_amount, paid_amount::DOUBLE AS paid_amount, denial_reason, tag AS datasource,
       TIMESTAMP '2025-01-01' AS refreshed_at
FROM (SELECT *, if(datasource = 'hosa', 'hos-a', 'hos-b') AS tag FROM claims)
