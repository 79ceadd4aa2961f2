-- The whole fact table is laid out before and after every load.
-- uses: silver_transactions
WITH states AS (
    SELECT load_ts, transactionid, datasource, date_trunc('month', servicedate)::DATE AS service_month,
           coalesce(amount::DECIMAL(18, 2), 0) AS amount,
           audit_insertdate < load_ts AND (is_current OR audit_modifieddate >= load_ts) AS is_before,
           audit_insertdate <= load_ts AND (is_current OR audit_modifieddate > load_ts) AS is_after
    FROM silver_transactions, (SELECT DISTINCT load_ts FROM emr_transactions)
    WHERE NOT is_quarantined
),
compared AS (
    SELECT *, bool_or(is_before) OVER same_id AS id_before, bool_or(is_after) OVER same_id AS id_after
    FROM states
    WHERE is_before OR is_after
    WINDOW same_id AS (PARTITION BY load_ts, transactionid)
)
SELECT load_ts, datasource, service_month, sum(if(is_before, amount, 0))::DOUBLE AS opening,
       sum(if(NOT id_before, amount, 0))::DOUBLE AS added,
       sum(if(is_after AND id_before, amount, 0) - if(is_before AND id_after, amount, 0))::DOUBLE AS corrected,
       sum(if(NOT id_after, amount, 0))::DOUBLE AS withdrawn, sum(if(is_after, amount, 0))::DOUBLE AS closing
FROM compared
GROUP BY ALL
