-- uses: patient_deliveries
WITH delivered AS (SELECT DISTINCT * EXCLUDE (merge_key) FROM patient_deliveries WHERE patient_key IS NOT NULL),
states AS (
    SELECT patient_key, load_ts, list(compared ORDER BY compared) AS state FROM delivered GROUP BY ALL
),
changes AS (
    SELECT patient_key, load_ts FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_key ORDER BY load_ts)
)
SELECT delivered.* EXCLUDE (load_ts, compared), load_ts AS inserted_date,
       coalesce(closed_at, load_ts) AS modified_date, closed_at IS NULL AS is_current
FROM delivered
JOIN (SELECT *, lead(load_ts) OVER (PARTITION BY patient_key ORDER BY load_ts) AS closed_at FROM changes)
    USING (patient_key, load_ts)
