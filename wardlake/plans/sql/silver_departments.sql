SELECT deptid || '-' || if(hospital = 'hosa', 'hos-a', 'hos-b') AS dept_id, deptid AS src_dept_id, name,
       if(hospital = 'hosa', 'hos-a', 'hos-b') AS datasource, deptid IS NULL OR name IS NULL AS is_quarantined
FROM emr_departments
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY hospital)
