-- uses: silver_transactions
SELECT load_ts, rows_received, count(*) FILTER (audit_insertdate = load_ts) AS rows_inserted,
       count(*) FILTER (audit_modifieddate = load_ts AND NOT is_current) AS rows_closed,
       count(*) FILTER (audit_modifieddate > load_ts OR is_current) AS current_rows
FROM (SELECT load_ts, count(*) AS rows_received FROM emr_transactions GROUP BY ALL)
JOIN silver_transactions ON audit_insertdate <= load_ts
GROUP BY ALL
