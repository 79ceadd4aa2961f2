-- uses: claim_records
SELECT fields[list_position(names, 'Claim_ID')] AS Claim_ID,
       fields[list_position(names, 'Original_Claim_ID')] AS Original_Claim_ID,
       fields[list_position(names, 'Encounter_ID')] AS Encounter_ID,
       fields[list_position(names, 'Patient_ID')] AS Patient_ID,
       fields[list_position(names, 'Payor_ID')] AS Payor_ID,
       fields[list_position(names, 'Procedure_Code')] AS Procedure_Code,
       fields[list_position(names, 'Service_Date')] AS Service_Date,
       fields[list_position(names, 'Claim_Date')] AS Claim_Date,
       fields[list_position(names, 'Claim_Amount')] AS Claim_Amount,
       fields[list_position(names, 'Paid_Amount')] AS Paid_Amount,
       fields[list_position(names, 'Claim_Status')] AS Claim_Status,
       fields[list_position(names, 'Status_Date')] AS Status_Date,
       fields[list_position(names, 'Payor_Note')] AS Payor_Note,
       fields[list_position(names, 'Batch_Ref')] AS Batch_Ref,
       fields[list_position(names, 'Denial_Reason')] AS Denial_Reason,
       datasource
FROM claim_records
