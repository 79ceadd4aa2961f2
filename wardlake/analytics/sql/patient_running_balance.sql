-- uses: charges
WITH billed AS (SELECT * FROM charges WHERE patientid IS NOT NULL AND servicedate IS NOT NULL AND amount IS NOT NULL),
entries AS (
    SELECT hospital, patientid, transactionid, 'charge' AS entry_type, servicedate AS entry_date, amount FROM billed
    UNION ALL
    SELECT hospital, patientid, transactionid, 'payment', paiddate, -paidamount
    FROM billed WHERE paiddate IS NOT NULL AND paidamount <> 0
)
SELECT * EXCLUDE (amount), amount::DOUBLE AS entry_amount, (sum(amount) OVER statement)::DOUBLE AS balance
FROM entries
WINDOW statement AS (PARTITION BY hospital, patientid ORDER BY entry_date, entry_type, transactionid)
