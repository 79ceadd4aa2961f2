-- uses: claims
WITH filed AS (
    SELECT *, date_trunc('month', claim_date)::DATE AS claim_month,
           count(denial_reason) OVER (PARTITION BY payor_id, claim_month, outcome, denial_reason) AS votes
    FROM claims
)
SELECT payor_id, claim_month, count(*) AS claim_count, count(*) FILTER (outcome = 'denied') AS denied_claims,
       count(*) FILTER (outcome = 'paid') AS paid_claims,
       denied_claims / nullif(denied_claims + paid_claims, 0) AS denial_rate,
       coalesce(sum(claim_amount) FILTER (outcome = 'denied'), 0)::DOUBLE AS denied_amount,
       first(denial_reason ORDER BY votes DESC, denial_reason) FILTER (outcome = 'denied') AS top_reason
FROM filed
GROUP BY payor_id, claim_month
