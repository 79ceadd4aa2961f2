-- uses: charges
WITH billed AS (SELECT * FROM charges WHERE servicedate IS NOT NULL AND amount IS NOT NULL),
calendar AS (
    SELECT hospital, unnest(generate_series(
        min(least(servicedate, paiddate)), max(greatest(servicedate, paiddate)), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM billed
    GROUP BY hospital
),
days AS (
    SELECT hospital, calendar_date, coalesce(debit, 0) AS charged, coalesce(credit, 0) AS collected
    FROM calendar
    NATURAL LEFT JOIN (SELECT hospital, servicedate AS calendar_date, sum(amount) AS debit FROM billed GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT hospital, paiddate AS calendar_date, sum(paidamount) AS credit FROM billed GROUP BY ALL)
)
SELECT hospital, calendar_date, charged::DOUBLE AS charged, collected::DOUBLE AS collected,
       (sum(charged - collected) OVER by_date)::DOUBLE AS receivable,
       (sum(charged) OVER (by_date RANGE INTERVAL 89 DAYS PRECEDING))::DOUBLE AS charged_90d,
       CASE WHEN charged_90d > 0 THEN 90 * receivable / charged_90d END AS days_outstanding
FROM days
WINDOW by_date AS (PARTITION BY hospital ORDER BY calendar_date)
