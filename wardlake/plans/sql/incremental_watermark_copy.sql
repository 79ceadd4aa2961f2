-- uses: patient_rows, typed_encounters, typed_transactions
WITH offered AS (
    SELECT 'patients' AS tablename, hospital, load_ts, changed_on FROM patient_rows
    UNION ALL SELECT 'encounters', hospital, load_ts, modifieddate FROM typed_encounters
    UNION ALL SELECT 'transactions', hospital, load_ts, modifieddate FROM typed_transactions
),
loads AS (
    SELECT *, lag(load_ts) OVER (PARTITION BY tablename, hospital ORDER BY load_ts) AS watermark
    FROM (SELECT DISTINCT tablename, hospital, load_ts FROM offered)
)
SELECT tablename, hospital, load_ts, watermark, count(*) AS rows_offered,
       count(*) FILTER (watermark IS NULL OR changed_on > watermark) AS rows_copied,
       count(*) FILTER (changed_on <= watermark) AS rows_behind,
       count(*) FILTER (watermark IS NOT NULL AND changed_on IS NULL) AS rows_undated
FROM offered JOIN loads USING (tablename, hospital, load_ts)
GROUP BY ALL
