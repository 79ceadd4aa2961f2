-- Walks down from the first submissions; a claim that is never reached leads into a loop.
-- uses: claims
WITH RECURSIVE reached AS (
    SELECT datasource, claim_id, claim_id AS first_claim_id, 1 AS attempt_no, claim_date AS first_date
    FROM claims
    WHERE NOT EXISTS (
        FROM claims earlier
        WHERE earlier.datasource = claims.datasource AND earlier.claim_id = claims.original_claim_id)
    UNION ALL
    SELECT claims.datasource, claims.claim_id, first_claim_id, attempt_no + 1, first_date
    FROM reached JOIN claims ON claims.datasource = reached.datasource AND original_claim_id = reached.claim_id
)
SELECT datasource, claim_id, first_claim_id, attempt_no, (claim_date - first_date)::INT AS days_since_first,
       attempt_no IS NULL AS in_loop
FROM claims LEFT JOIN reached USING (datasource, claim_id)
