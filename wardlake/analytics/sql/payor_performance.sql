-- uses: charges
SELECT payorid, lineofbusiness, count(*) AS charge_lines, coalesce(sum(amount), 0)::DOUBLE AS charged,
       coalesce(sum(paidamount), 0)::DOUBLE AS paid, CASE WHEN charged > 0 THEN paid / charged END AS collection_rate,
       list_sort(list(days))[(count(days) + 1) // 2]::INT AS median_days,
       list_sort(list(days))[(9 * count(days) + 9) // 10]::INT AS p90_days
FROM (SELECT *, CASE WHEN paiddate >= servicedate THEN paiddate - servicedate END AS days FROM charges)
GROUP BY payorid, lineofbusiness
