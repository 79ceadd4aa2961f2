-- Both hospitals' patient rows as text, with the two dates parsed beside them. `recency` is 1 for the last.
SELECT *,
       CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob > '0001'
            THEN try_cast(dob AS DATE) END AS born_on,
       CASE WHEN regexp_full_match(modifieddate, '\d{4}-\d\d-\d\d') AND modifieddate > '0001'
            THEN try_cast(modifieddate AS DATE) END AS changed_on,
       row_number() OVER (
           PARTITION BY hospital, patientid
           ORDER BY load_ts DESC, firstname DESC, lastname DESC, middlename DESC, ssn DESC, phonenumber DESC,
                    gender DESC, dob DESC, address DESC, modifieddate DESC) AS recency
FROM (SELECT *, 'hosa' AS hospital FROM emr_patients_a UNION ALL SELECT *, 'hosb' FROM emr_patients_b)
