-- uses: charges
WITH drawn AS (
    SELECT hospital, transactionid, payorid, amount::DOUBLE AS amount, count(*) OVER stratum AS stratum_size
    FROM charges
    WINDOW stratum AS (PARTITION BY hospital, payorid)
    QUALIFY row_number() OVER (stratum ORDER BY sha256('audit|' || hospital || '|' || transactionid)) <= 30
)
SELECT *, stratum_size / count(*) OVER (PARTITION BY hospital, payorid) AS sample_weight FROM drawn
