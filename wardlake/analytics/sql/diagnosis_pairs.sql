-- uses: charges
WITH diagnosed AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS visits
    FROM (SELECT DISTINCT hospital, encounterid, upper(trim(icdcode, ' ')) AS code FROM charges)
    WHERE encounterid IS NOT NULL AND code <> ''
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS visits_both, a.visits AS visits_a, b.visits AS visits_b,
       count(*) * (SELECT count(DISTINCT (hospital, encounterid)) FROM diagnosed) / (a.visits * b.visits) AS lift
FROM diagnosed a JOIN diagnosed b USING (hospital, encounterid)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.visits, b.visits
HAVING count(*) >= 3
