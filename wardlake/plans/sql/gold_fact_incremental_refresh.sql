-- uses: fact_before_newest_load, gold_fact_transactions
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS copies
FROM (SELECT *, -1 AS sign FROM fact_before_newest_load
      UNION ALL SELECT * EXCLUDE (refreshed_at), 1 FROM gold_fact_transactions)
GROUP BY ALL
HAVING copies <> 0
