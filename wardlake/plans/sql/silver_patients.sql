-- uses: patient_deliveries AS deliveries, traced_deliveries
SELECT * EXCLUDE (load_ts, is_version, closed_at), load_ts AS inserted_date,
       coalesce(closed_at, load_ts) AS modified_date, closed_at IS NULL AS is_current
FROM traced_deliveries
WHERE is_version
