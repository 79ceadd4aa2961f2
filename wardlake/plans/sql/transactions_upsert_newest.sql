-- uses: typed_transactions
SELECT hospital, transactionid, patientid, servicedate, paiddate, amount::DOUBLE AS amount,
       paidamount::DOUBLE AS paidamount, modifieddate, load_ts,
       min(load_ts) OVER same_id AS first_load_ts, count(*) OVER same_id AS deliveries
FROM typed_transactions
WHERE transactionid IS NOT NULL
WINDOW same_id AS (PARTITION BY hospital, transactionid)
QUALIFY row_number() OVER (same_id ORDER BY modifieddate DESC, recency) = 1
