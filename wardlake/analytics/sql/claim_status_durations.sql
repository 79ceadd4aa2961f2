-- uses: bronze_claims
WITH daily AS (
    SELECT DISTINCT datasource, Claim_ID, try_cast(Status_Date AS DATE) AS since, lower(Claim_Status) AS status
    FROM bronze_claims
    WHERE datasource IS NOT NULL AND Claim_ID IS NOT NULL AND Claim_Status IS NOT NULL
      AND regexp_full_match(Status_Date, '\d{4}-\d\d-\d\d') AND since BETWEEN '0001-01-01' AND '2024-12-31'
),
steps AS (
    SELECT *, row_number() OVER (
        ORDER BY since, list_position(['submitted', 'pended', 'paid', 'denied'], status) NULLS FIRST, status) AS step
    FROM daily
),
stays AS (
    SELECT * FROM steps
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY datasource, Claim_ID ORDER BY step)
),
moves AS (
    SELECT stay.datasource, stay.status, later.status AS next_status,
           coalesce(later.since, DATE '2024-12-31') - stay.since AS days
    FROM stays stay ASOF LEFT JOIN stays later
        ON later.datasource = stay.datasource AND later.Claim_ID = stay.Claim_ID AND stay.step < later.step
)
SELECT datasource AS hospital, status, next_status, count(*) AS stays, avg(days) AS mean_days,
       max(days)::INTEGER AS longest_days
FROM moves
WHERE next_status IS NOT NULL OR status NOT IN ('paid', 'denied')
GROUP BY ALL
