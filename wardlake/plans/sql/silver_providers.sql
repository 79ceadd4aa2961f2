SELECT DISTINCT providerid, firstname, lastname, specialization, deptid,
       CASE WHEN regexp_full_match(npi, '\d{1,18}') THEN try_cast(npi AS BIGINT) END AS npi,
       if(hospital = 'hosa', 'hos-a', 'hos-b') AS datasource, providerid IS NULL OR deptid IS NULL AS is_quarantined
FROM emr_providers
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY hospital)
