-- uses: charges
WITH balances AS (
    SELECT *, amount - coalesce(paidamount, 0) AS balance, DATE '2024-12-31' - servicedate AS days FROM charges
)
SELECT hospital, payorid,
       CASE WHEN days > 120 THEN '121+' WHEN days > 90 THEN '91-120' WHEN days > 60 THEN '61-90'
            WHEN days > 30 THEN '31-60' WHEN days <= 30 THEN '0-30' ELSE 'undated' END AS age_band,
       count(*) AS open_charges, sum(balance)::DOUBLE AS open_balance,
       sum(balance)::DOUBLE / sum(sum(balance)) OVER (PARTITION BY hospital, payorid) AS balance_share
FROM balances
WHERE balance >= 0.01
GROUP BY hospital, payorid, age_band
