-- Each charge is two ledger entries, a debit and a payment.
-- uses: charges
WITH ledger AS (
    SELECT * FROM (
        SELECT *, servicedate AS booked_on, NULL::DATE AS paid_on, amount AS debit, 0 AS payment FROM charges
        UNION ALL
        SELECT *, paiddate, paiddate, 0, coalesce(paidamount, 0) FROM charges)
    WHERE amount IS NOT NULL AND (booked_on IS NULL OR booked_on <= DATE '2024-12-31')
),
lines AS (
    SELECT hospital, patientid, payorid, transactionid AS line, sum(debit) AS debit, sum(payment) AS payment,
           max(paid_on) AS paid_on, max(booked_on) AS booked_on, sum(payment) > greatest(sum(debit), 0) AS is_overpaid
    FROM ledger
    GROUP BY hospital, patientid, payorid, transactionid
),
accounts AS (
    SELECT hospital, patientid, payorid, if(patientid IS NULL, line, NULL) AS transactionid,
           count(*) FILTER (is_overpaid) AS overpaid_charges,
           coalesce(sum(payment - debit) FILTER (is_overpaid), 0) AS beyond_charges,
           sum(payment - debit) AS credit, greatest(sum(payment) - greatest(sum(debit), 0), 0) AS unspent,
           coalesce(min(paid_on) FILTER (is_overpaid), max(booked_on)) AS held_since
    FROM lines
    GROUP BY 1, 2, 3, 4
)
SELECT hospital, patientid, payorid, transactionid, overpaid_charges,
       greatest(beyond_charges, credit)::DOUBLE AS overpaid, unspent::DOUBLE AS refundable,
       (DATE '2024-12-31' - held_since)::INTEGER AS days_held
FROM accounts
WHERE overpaid_charges > 0 OR credit > 0
