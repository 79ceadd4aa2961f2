-- uses: charges
WITH billed AS (
    SELECT *, date_trunc('month', servicedate)::DATE AS service_month,
           unnest(generate_series(0, greatest(date_diff('month', servicedate, DATE '2024-12-01'), 0)))::INT
               AS months_after
    FROM charges
    WHERE servicedate IS NOT NULL AND amount IS NOT NULL
)
SELECT hospital, service_month, months_after, sum(amount)::DOUBLE AS charged,
       coalesce(sum(paidamount) FILTER (paiddate < service_month + to_months(months_after + 1)), 0)::DOUBLE
           AS collected,
       CASE WHEN charged > 0 THEN collected / charged END AS collected_share
FROM billed
GROUP BY hospital, service_month, months_after
