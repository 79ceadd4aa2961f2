-- uses: encounters
WITH RECURSIVE
visits AS (
    SELECT hospital, providerid,
           CASE WHEN encounterdate - lag(encounterdate) OVER in_order <= 30
                THEN nullif(lag(providerid) OVER in_order, providerid) END AS sender
    FROM encounters
    WHERE patientid IS NOT NULL AND providerid IS NOT NULL AND encounterdate IS NOT NULL
    WINDOW in_order AS (PARTITION BY hospital, patientid ORDER BY encounterdate, encounterid)
),
nodes AS MATERIALIZED (
    SELECT hospital, providerid, handovers_in, coalesce(sent, 0) AS handovers_out, count(*) OVER () AS n
    FROM (SELECT hospital, providerid, count(sender) AS handovers_in FROM visits GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT hospital, sender AS providerid, count(*) AS sent FROM visits GROUP BY ALL)
),
ranks AS (
    SELECT *, 1 / n AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT ranks.* EXCLUDE (score, iteration),
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(handovers_out = 0, score, 0)) OVER () / n), iteration + 1
    FROM ranks
    NATURAL LEFT JOIN (
        SELECT visits.hospital, visits.providerid, sum(score / handovers_out) AS received
        FROM visits JOIN ranks ON ranks.hospital = visits.hospital AND ranks.providerid = sender
        GROUP BY ALL)
    WHERE iteration < 20
)
SELECT hospital, providerid, handovers_in, handovers_out, score FROM ranks WHERE iteration = 20
