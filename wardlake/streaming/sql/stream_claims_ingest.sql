-- uses: claim_records
SELECT file_path, lower(fields[list_position(names, 'Claim_Status')]) AS claim_status, datasource,
       count(*) AS record_count, count(fields[list_position(names, 'Denial_Reason')]) AS with_reason,
       coalesce(sum(try_cast(amount AS DECIMAL(18, 2))) FILTER (regexp_full_match(amount, '-?\d{1,12}(\.\d\d?)?')), 0)
           ::DOUBLE AS claimed
FROM (SELECT *, fields[list_position(names, 'Claim_Amount')] AS amount FROM claim_records)
GROUP BY ALL
