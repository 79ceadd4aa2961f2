-- The table after each load, played through one load at a time.
-- uses: bronze_icd_codes
WITH RECURSIVE
incoming AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY inserted_date) AS step FROM bronze_icd_codes),
stored AS (
    (SELECT * FROM incoming QUALIFY step = min(step) OVER (PARTITION BY icd_code))
    UNION ALL
    SELECT icd_code, icd_code_type, coalesce(wording, code_description), inserted_date,
           coalesce(reworded_on, updated_date), is_current_flag AND wording IS NULL, step + 1
    FROM stored, LATERAL (
        SELECT min(code_description) AS wording, min(inserted_date) AS reworded_on
        FROM incoming
        WHERE step = stored.step + 1 AND icd_code = stored.icd_code AND code_description <> stored.code_description
    )
    WHERE step < (SELECT max(step) FROM incoming)
)
SELECT * EXCLUDE (step) FROM stored WHERE step = (SELECT max(step) FROM incoming)
