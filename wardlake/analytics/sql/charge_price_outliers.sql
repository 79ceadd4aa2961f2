-- uses: charges
WITH priced AS (SELECT * FROM charges WHERE procedurecode IS NOT NULL AND amount > 0),
peers AS (
    SELECT hospital, procedurecode, count(*) AS peer_count, list_sort(list(amount))[(count(*) + 1) // 2] AS middle
    FROM priced
    GROUP BY ALL
)
SELECT hospital, transactionid, procedurecode, amount::DOUBLE AS amount, middle::DOUBLE AS median_amount, peer_count,
       amount::DOUBLE / middle AS price_ratio
FROM priced JOIN peers USING (hospital, procedurecode)
WHERE peer_count >= 20 AND (amount > 3 * middle OR 3 * amount < middle)
