-- uses: transaction_deliveries AS deliveries, traced_deliveries
WITH marked AS (
    SELECT *, is_version AND closed_at IS NULL AS is_current,
           load_ts = max(load_ts) OVER (PARTITION BY transactionid) AS is_newest,
           list_value(UNPACK(COLUMNS(* EXCLUDE (load_ts, is_version, closed_at))::VARCHAR)) AS content
    FROM traced_deliveries
    WHERE transactionid IS NOT NULL
)
SELECT transactionid, count(*) FILTER (is_current) AS current_rows,
       list_sort(list(DISTINCT content) FILTER (is_current))
           IS DISTINCT FROM list_sort(list(DISTINCT content) FILTER (is_newest)) AS missed_change,
       coalesce(max(src_modifieddate) FILTER (closed_at IS NOT NULL) > min(src_modifieddate) FILTER (is_current), false)
           AS fell_back
FROM marked
GROUP BY transactionid
HAVING current_rows > 1 OR missed_change OR fell_back
