-- uses: claims, charges
WITH filed AS (
    SELECT datasource AS hospital, claim_id AS claimid, claim_amount, outcome
    FROM claims WHERE original_claim_id IS NULL
)
SELECT hospital, claimid, max(claim_amount)::DOUBLE AS claimed, count(transactionid) AS charge_lines,
       coalesce(sum(amount), 0)::DOUBLE AS charged,
       CASE WHEN count(outcome) = 0 THEN 'not_filed' WHEN charge_lines = 0 THEN 'no_charges'
            WHEN claimed IS NULL THEN 'no_amount' WHEN claimed = charged THEN 'balanced' ELSE 'differs' END AS verdict
FROM filed FULL JOIN charges USING (hospital, claimid)
WHERE claimid IS NOT NULL
GROUP BY 1, 2
