-- uses: gold_fact_transactions, gold_dim_provider
WITH collected AS (
    SELECT fk_deptid, year(servicedate)::INT AS service_year, fk_providerid, count(DISTINCT encounterid) AS encounters,
           coalesce(sum(paidamount::DECIMAL(18, 2)), 0)::DOUBLE AS paid
    FROM gold_fact_transactions
    WHERE fk_deptid IS NOT NULL AND fk_providerid IS NOT NULL AND servicedate IS NOT NULL
    GROUP BY ALL
)
SELECT fk_deptid, service_year,
       row_number() OVER (PARTITION BY fk_deptid, service_year ORDER BY paid DESC, fk_providerid)::INT AS provider_rank,
       fk_providerid, (SELECT min(lastname) FROM gold_dim_provider WHERE providerid = fk_providerid) AS lastname,
       encounters, paid
FROM collected
QUALIFY provider_rank <= 5
