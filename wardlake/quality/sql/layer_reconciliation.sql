-- uses: transaction_deliveries AS deliveries, traced_deliveries
SELECT datasource, load_ts,
       CASE WHEN NOT is_version THEN 'not_inserted' WHEN closed_at IS NOT NULL THEN 'closed'
            WHEN is_quarantined THEN 'quarantined' ELSE 'published' END AS fate,
       count(*) AS row_count, coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS charged,
       coalesce(sum(paidamount::DECIMAL(18, 2)), 0)::DOUBLE AS paid
FROM traced_deliveries
GROUP BY ALL
