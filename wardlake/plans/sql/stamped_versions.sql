-- The versions among `traced_deliveries`, which the using query provides.
SELECT * EXCLUDE (load_ts, is_version, closed_at), load_ts AS audit_insertdate,
       coalesce(closed_at, load_ts) AS audit_modifieddate, closed_at IS NULL AS is_current
FROM traced_deliveries
WHERE is_version
