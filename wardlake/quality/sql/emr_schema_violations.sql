-- uses: extract_cells
WITH judged AS (
    SELECT *, CASE
        WHEN value IS NULL THEN 'missing'
        WHEN column_name = 'dob' OR column_name LIKE '%date' THEN if(
            regexp_full_match(value, '\d{4}-\d\d-\d\d') AND year(try_cast(value AS DATE)) > 0, NULL, 'malformed')
        WHEN column_name LIKE '%amount' THEN if(regexp_full_match(value, '-?\d{1,12}(\.\d\d?)?'), NULL, 'malformed')
        WHEN column_name IN ('procedurecode', 'npi') THEN if(regexp_full_match(value, '\d{1,18}'), NULL, 'malformed')
        WHEN length(value) > if(column_name = 'address', 100, 50) THEN 'too_long' END AS rule_name
    FROM extract_cells
    UNION ALL
    SELECT *, 'repeated_key' FROM extract_cells
    WHERE ordinal_position = 1 AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, hospital, load_ts, value) > 1
)
SELECT tablename, hospital, load_ts, column_name, rule_name, count(*) AS violations
FROM judged
WHERE rule_name IS NOT NULL
GROUP BY ALL
