-- uses: gold_fact_transactions, gold_dim_cpt_code, gold_dim_icd
WITH billed AS (
    SELECT fk_column, billed_code, count(*) AS charge_lines,
           coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS charged
    FROM (SELECT 'procedurecode' AS fk_column, procedurecode AS billed_code, amount FROM gold_fact_transactions
          UNION ALL SELECT 'icdcode', icdcode, amount FROM gold_fact_transactions)
    WHERE billed_code IS NOT NULL
    GROUP BY ALL
),
spellings AS (
    SELECT fk_column AS of_column, ltrim(regexp_replace(upper(code), '[ .]', '', 'g'), '0') AS spelling,
           list(code) AS codes
    FROM (SELECT 'procedurecode' AS fk_column, cpt_codes AS code FROM gold_dim_cpt_code
          UNION SELECT 'icdcode', icd_code FROM gold_dim_icd)
    GROUP BY ALL
)
SELECT fk_column, billed_code,
       CASE WHEN billed_code IN codes THEN billed_code WHEN len(codes) = 1 THEN codes[1] END AS code,
       CASE WHEN billed_code IN codes THEN 'exact' WHEN len(codes) = 1 THEN 'respelled'
            WHEN len(codes) > 1 THEN 'ambiguous' ELSE 'unknown' END AS verdict,
       charge_lines, charged
FROM billed LEFT JOIN spellings
    ON of_column = fk_column AND spelling = ltrim(regexp_replace(upper(billed_code), '[ .]', '', 'g'), '0')
