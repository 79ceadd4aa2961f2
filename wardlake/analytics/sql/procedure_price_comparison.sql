-- uses: gold_fact_transactions, gold_dim_cpt_code
WITH prices AS (
    SELECT if(length(procedurecode) < 5, lpad(procedurecode, 5, '0'), procedurecode) AS cpt_code,
           count(*) FILTER (datasource = 'hos-a') AS lines_a, count(*) FILTER (datasource = 'hos-b') AS lines_b,
           avg(amount) FILTER (datasource = 'hos-a') AS mean_a, avg(amount) FILTER (datasource = 'hos-b') AS mean_b
    FROM gold_fact_transactions
    WHERE procedurecode IS NOT NULL AND amount > 0
    GROUP BY ALL
)
SELECT cpt_code,
       (SELECT min(procedure_code_descriptions) FROM gold_dim_cpt_code WHERE cpt_codes = cpt_code) AS description,
       lines_a, lines_b, mean_a, mean_b, mean_b / mean_a AS price_ratio
FROM prices
