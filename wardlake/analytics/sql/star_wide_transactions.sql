-- uses: gold_fact_transactions, gold_dim_patient, gold_dim_provider, gold_dim_department
-- uses: gold_dim_cpt_code, gold_dim_icd
SELECT transactionid, servicedate, amount, paidamount,
       (SELECT min(gender) FROM gold_dim_patient WHERE patient_key = fk_patientid) AS gender,
       (SELECT min(dob) FROM gold_dim_patient WHERE patient_key = fk_patientid) AS dob,
       (SELECT min(npi) FROM gold_dim_provider WHERE providerid = fk_providerid) AS npi,
       (SELECT min(name) FROM gold_dim_department WHERE dept_id = fk_deptid) AS department_name,
       (SELECT min(procedure_code_category) FROM gold_dim_cpt_code WHERE cpt_codes = procedurecode)
           AS procedure_code_category,
       (SELECT min(code_description) FROM gold_dim_icd WHERE icd_code = icdcode) AS code_description
FROM gold_fact_transactions
