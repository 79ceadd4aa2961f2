-- uses: typed_encounters, typed_transactions
SELECT hospital, encounterid, transactionid, encounterdate, servicedate,
       min(greatest(visits.load_ts, lines.load_ts)) AS matched_load_ts
FROM typed_encounters visits JOIN typed_transactions lines USING (hospital, encounterid)
WHERE transactionid IS NOT NULL AND servicedate - encounterdate BETWEEN 0 AND 30
GROUP BY ALL
