-- uses: encounters, charges
WITH spaced AS (
    SELECT *, encounterdate - lag(encounterdate) OVER (PARTITION BY hospital, patientid ORDER BY encounterdate) AS pause
    FROM encounters
    WHERE patientid IS NOT NULL AND encounterdate IS NOT NULL
),
placed AS (
    SELECT *, max(if(pause <= 30, NULL, encounterdate)) OVER (PARTITION BY hospital, patientid ORDER BY encounterdate)
        AS start_date
    FROM spaced
)
SELECT hospital, placed.patientid, start_date, max(encounterdate) AS end_date,
       count(DISTINCT encounterid) AS encounters,
       coalesce(sum(amount), 0)::DOUBLE AS charged, coalesce(sum(paidamount), 0)::DOUBLE AS paid
FROM placed LEFT JOIN charges USING (hospital, encounterid)
GROUP BY ALL
