-- uses: typed_transactions
WITH events AS (
    SELECT *, CASE WHEN modifieddate <= load_ts THEN modifieddate END AS event_date FROM typed_transactions
),
judged AS (
    SELECT *, coalesce(event_date < (SELECT max(event_date) - 30 FROM events earlier
                                     WHERE earlier.load_ts < events.load_ts),
                       false) AS late
    FROM events
)
SELECT hospital, date_trunc('week', event_date)::DATE AS week_start, count(*) FILTER (NOT late) AS on_time_rows,
       count(*) FILTER (late) AS late_rows,
       count(*) FILTER (NOT late AND (transactionid || encounterid || patientid || visitdate) IS NULL)
           AS quarantined_rows
FROM judged
GROUP BY ALL
