-- uses: silver_encounters
SELECT encounterid, src_encounterid, patientid || '-' || datasource AS fk_patientid,
       if(datasource = 'hos-a', 'H1-', 'H2-') || providerid AS fk_providerid,
       departmentid || '-' || datasource AS fk_deptid,
       if(length(procedurecode) < 5, lpad(procedurecode, 5, '0'), procedurecode) AS cpt_code,
       encounterdate, encountertype, datasource, TIMESTAMP '2025-01-01' AS refreshed_at
FROM silver_encounters
WHERE is_current AND NOT is_quarantined
