SELECT hospital, first_load_ts, deptid, count(*) AS version_count,
       coalesce(sum(try_cast(amount AS DECIMAL(18, 2))) FILTER (regexp_full_match(amount, '-?\d{1,12}(\.\d\d?)?')), 0)
           ::DOUBLE AS charged
FROM (SELECT * EXCLUDE (load_ts), min(load_ts) AS first_load_ts FROM emr_transactions GROUP BY ALL)
GROUP BY ALL
