-- uses: charges
SELECT hospital, patientid, count(*) AS charge_lines, coalesce(sum(amount), 0)::DOUBLE AS charged,
       coalesce(sum(paidamount), 0)::DOUBLE AS paid,
       (coalesce(sum(amount), 0) - coalesce(sum(paidamount), 0))::DOUBLE AS balance
FROM charges
WHERE patientid IS NOT NULL
GROUP BY ALL
